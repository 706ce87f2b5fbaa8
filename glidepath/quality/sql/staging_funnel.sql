-- The fate of every raw row, counted by day.
WITH fates AS (
    SELECT make_timestamp(epoch_us(raw.ingested_at))::DATE AS ingested_date, staged.distance_km, CASE
        WHEN raw.icao24 IS NULL THEN 'no_address'
        WHEN (abs(raw.longitude) <= 180 AND abs(raw.latitude) <= 90) IS NOT TRUE THEN 'bad_position'
        WHEN row_number() OVER (PARTITION BY raw.source_offset) > 1 THEN 'redelivered'
        WHEN staged.source_offset IS NULL THEN 'superseded'
        ELSE 'staged' END AS fate
    FROM aircraft_states AS raw LEFT JOIN {staged_states} AS staged ON raw.source_offset = staged.source_offset
)
SELECT ingested_date, count(*) AS raw_rows,
    count(*) FILTER (fate = 'no_address') AS no_address,
    count(*) FILTER (fate = 'bad_position') AS bad_position,
    count(*) FILTER (fate = 'redelivered') AS redelivered,
    count(*) FILTER (fate = 'superseded') AS superseded,
    count(*) FILTER (fate = 'staged') AS staged_rows,
    count(*) FILTER (fate = 'staged' AND distance_km <= 120) AS within_radius
FROM fates
GROUP BY ingested_date
