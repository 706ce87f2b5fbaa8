-- The neighbours of each session.
SELECT own.icao24, own.session_start, count(other.icao24) AS neighbour_count,
    count(*) FILTER (other.session_start < own.session_start) AS ahead_count,
    count(*) FILTER (abs(other.avg_altitude_m - own.avg_altitude_m) < 150) AS same_level_count
FROM {neighbouring_sessions}
GROUP BY ALL
