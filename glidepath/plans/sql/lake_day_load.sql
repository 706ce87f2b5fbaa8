-- The raw table after 2025-03-01 was loaded from the lake.
WITH wanted_days AS (SELECT DATE '2025-03-01' AS load_date)
SELECT *, ingested_at::DATE AS ingested_date FROM {reloaded_raw}
