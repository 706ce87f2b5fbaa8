-- The outcome of loading each of the 100 days from 2025-01-01.
WITH wanted_days AS (
    SELECT DATE '2025-01-01' + unnest(range(100))::INT AS load_date
), stored AS (
    SELECT make_timestamp(epoch_us(ingested_at))::DATE AS load_date, count(*) AS row_count
    FROM aircraft_states
    GROUP BY load_date
)
SELECT load_date,
    if(count(object_name) = 0, 'skipped_no_files', 'loaded') AS status,
    count(DISTINCT object_name) AS file_count,
    count(*) FILTER (scanned.status = 'ok') AS rows_loaded,
    count(*) FILTER (scanned.status <> 'ok') AS rows_rejected,
    coalesce(max(row_count), 0) AS rows_before,
    if(file_count = 0, rows_before, rows_loaded) AS rows_after
FROM wanted_days LEFT JOIN stored USING (load_date) LEFT JOIN {lake_scan} AS scanned ON folder_date = load_date
GROUP BY load_date
