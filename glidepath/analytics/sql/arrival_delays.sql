-- Every landing, timed from its track's last entry into the 74.08 km ring, against the 20th percentile of its sector.
WITH marks AS (
    SELECT icao24, polled_at_ts AS movement_at, if(prior IS NULL, 'track_start', 'entry') AS movement,
        degrees(atan2(sin(radians(longitude - 36.9275)), cos(radians(-1.319167)) * tan(radians(latitude))
            - sin(radians(-1.319167)) * cos(radians(longitude - 36.9275)))) AS bearing
    FROM {track_steps}
    WHERE prior IS NULL OR (on_ground IS NOT TRUE AND distance_km <= 74.08 AND prior.distance_km > 74.08
        AND (prior.distance_km - distance_km) * 1000 <= (poll_timestamp - prior.poll_timestamp) * 400)
), timed AS (
    SELECT icao24, movement_at AS landed_at, callsign,
        if(lag(movement) OVER flight = 'entry', lag(movement_at) OVER flight, NULL) AS entered_at,
        if(entered_at IS NULL, NULL,
            ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW'][1 + floor(lag(bearing) OVER flight / 45 + 8.5)::INT % 8])
            AS entry_sector,
        date_sub('second', entered_at, landed_at) AS transit_seconds,
        CASE lag(movement) OVER flight WHEN 'entry' THEN NULL WHEN 'track_start' THEN 'first_seen_inside'
            ELSE 'local_flight' END AS untimed_reason
    FROM (SELECT * FROM {runway_movements} UNION ALL BY NAME SELECT * FROM marks)
    WINDOW flight AS (PARTITION BY icao24 ORDER BY movement_at, bearing NULLS LAST)
    QUALIFY movement = 'landing'
)
SELECT *, quantile_cont(transit_seconds, 0.2) OVER (PARTITION BY entry_sector) AS unimpeded_seconds,
    greatest(transit_seconds, unimpeded_seconds) - unimpeded_seconds AS extra_seconds
FROM timed
