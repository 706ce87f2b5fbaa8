-- Per receiver, the staged reports that name it in their sensor list.
WITH sensor_lists AS (
    SELECT DISTINCT source_offset, list_distinct(try(from_json(sensors, '["BIGINT"]'))) AS receivers
    FROM aircraft_states
), heard AS (
    SELECT *, unnest(receivers) AS receiver FROM {staged_states} JOIN sensor_lists USING (source_offset)
)
SELECT receiver, count(*) AS report_count, count(*) FILTER (len(receivers) = 1) AS sole_reports,
    count(DISTINCT icao24) AS unique_aircraft, count(*) FILTER (distance_km <= 120) AS within_radius,
    min(ingested_at) AS first_heard_at, max(ingested_at) AS last_heard_at
FROM heard
GROUP BY receiver
