-- The raw table after the days in `wanted_days` were loaded from the lake.
WITH scanned AS (SELECT * FROM {lake_scan} WHERE folder_date IN (SELECT load_date FROM wanted_days))
SELECT * REPLACE (make_timestamp(epoch_us(ingested_at)) AS ingested_at), NULL::BIGINT AS category
FROM aircraft_states
WHERE make_timestamp(epoch_us(ingested_at))::DATE NOT IN (SELECT folder_date FROM scanned)
UNION ALL
SELECT * EXCLUDE (object_name, folder_date, folder_hour, status) FROM scanned WHERE status = 'ok'
