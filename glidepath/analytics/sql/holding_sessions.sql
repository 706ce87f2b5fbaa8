-- Runs of at least three holding reports at most five minutes apart.
WITH spaced AS (
    SELECT *, epoch(polled_at_ts - lag(polled_at_ts) OVER (PARTITION BY icao24 ORDER BY polled_at_ts)) AS gap
    FROM {holding_candidates}
    WHERE is_holding_candidate AND polled_at_ts IS NOT NULL
), numbered AS (
    SELECT *, round(true_track)::BIGINT AS heading,
        count(*) FILTER (gap > 300) OVER (PARTITION BY icao24 ORDER BY polled_at_ts) AS number
    FROM spaced
), turned AS (
    SELECT *, heading - lag(heading IGNORE NULLS) OVER (PARTITION BY icao24, number ORDER BY polled_at_ts) AS turn
    FROM numbered
)
SELECT icao24, min(polled_at_ts) AS session_start, max(polled_at_ts) AS session_end,
    date_sub('minute', session_start, session_end) AS duration_minutes,
    count(*) AS observation_count,
    ['brief_hold', 'standard_hold', 'extended_hold', 'significant_delay_proxy'][
        1 + (duration_minutes >= 5)::INT + (duration_minutes >= 20)::INT + (duration_minutes >= 60)::INT]
        AS hold_classification,
    avg(latitude) AS centre_latitude, avg(longitude) AS centre_longitude, avg(baro_altitude) AS avg_altitude_m,
    coalesce(sum(turn - 360 * floor((turn + 180) / 360)), 0)::BIGINT AS net_turn_deg,
    abs(net_turn_deg) // 360 AS orbits
FROM turned
GROUP BY icao24, number
HAVING observation_count >= 3
