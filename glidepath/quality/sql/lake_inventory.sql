-- The bucket listing by day folder.
WITH located AS (
    SELECT *,
        try_strptime(
            regexp_extract(object_name, '^raw/aircraft_states/(year=\d{4}/month=\d\d/day=\d\d/hour=\d\d)/', 1),
            'year=%Y/month=%m/day=%d/hour=%H') AS folder_start,
        folder_start::DATE AS folder_date,
        folder_start IS NOT NULL AND ends_with(object_name, '.parquet') AS is_data
    FROM lake_objects
), days AS (
    SELECT folder_date,
        count(*) FILTER (is_data) AS data_files,
        sum(if(is_data, size_bytes, 0))::BIGINT AS data_bytes,
        count(*) FILTER (NOT is_data) AS other_objects,
        sum(if(is_data, 0, size_bytes))::BIGINT AS other_bytes,
        list(if(is_data, hour(folder_start), -1)) AS hours,
        make_timestamp(epoch_us(max(created_at))) AS last_created_at
    FROM located
    GROUP BY folder_date
)
SELECT folder_date, data_files, data_bytes, other_objects, other_bytes,
    if(folder_date IS NULL, NULL, list_filter(range(24), lambda h: NOT list_contains(hours, h)))::INT[]
        AS missing_hours,
    last_created_at
FROM days
