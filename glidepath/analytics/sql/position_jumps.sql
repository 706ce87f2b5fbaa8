-- Aircraft and days with a leg faster than 400 m/s.
SELECT icao24, leg_end::DATE AS leg_date, count(*) AS leg_count, count(*) FILTER (is_jump) AS jump_count,
    max(leg_km) FILTER (is_jump) AS longest_jump_km, min(leg_end) FILTER (is_jump) AS first_jump_at,
    jump_count / leg_count AS jump_share
FROM (SELECT *, round(leg_km * 1000) > 400 * leg_seconds AS is_jump FROM {track_legs})
GROUP BY icao24, leg_date
HAVING jump_count > 0
