-- Offsets in the lake, in the raw table or in both, by day.
WITH lake AS (
    SELECT DISTINCT folder_date AS ingested_date, source_offset, true AS in_lake
    FROM {lake_scan}
    WHERE status = 'ok'
), raw AS (
    SELECT DISTINCT make_timestamp(epoch_us(ingested_at))::DATE AS ingested_date, source_offset, true AS in_raw
    FROM aircraft_states
)
SELECT ingested_date,
    count(*) FILTER (in_lake AND in_raw) AS in_both,
    count(*) - count(in_raw) AS lake_only,
    count(*) - count(in_lake) AS raw_only,
    CASE WHEN count(in_lake) = 0 THEN 'no_lake_data' WHEN raw_only > 0 THEN 'reload_loses_rows'
        WHEN lake_only > 0 THEN 'needs_reload' ELSE 'in_step' END AS verdict
FROM lake FULL JOIN raw USING (ingested_date, source_offset)
GROUP BY ingested_date
