-- Holding events by class under eight settings.
WITH trials AS (
    SELECT *
    FROM unnest([3000, 4500]::BIGINT[]) AS ceilings (ceiling_m),
        unnest([220, 250]::BIGINT[]) AS limits (speed_limit_knots),
        unnest([60, 120]::BIGINT[]) AS radii (radius_km)
), classes (hold_classification, shortest, longest) AS (
    VALUES ('brief_hold', 0, 4), ('standard_hold', 5, 19), ('extended_hold', 20, 59),
        ('significant_delay_proxy', 60, 1440)
), held AS (
    SELECT trials AS trial, icao24, date_sub('minute', min(ingested_at), max(ingested_at)) AS duration
    FROM {staged_states} JOIN trials
        ON baro_altitude < ceiling_m AND coalesce(velocity_knots, 0) < speed_limit_knots
        AND distance_km <= radius_km
    WHERE NOT on_ground AND baro_altitude >= 1000 AND coalesce(abs(vertical_rate), 0) < 2
    GROUP BY trial, icao24, callsign_clean, origin_country, ingested_date
    HAVING count(*) >= 3
)
SELECT trials.*, hold_classification, count(icao24) AS event_count, count(DISTINCT icao24) AS unique_aircraft,
    coalesce(sum(duration), 0)::BIGINT AS total_minutes
FROM trials JOIN classes ON true LEFT JOIN held ON trial = trials AND duration BETWEEN shortest AND longest
GROUP BY ALL
