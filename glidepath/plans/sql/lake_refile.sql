-- The hour folders of the refiled lake, as long as no hour has more rows than one file takes.
SELECT date_trunc('hour', ingested_at) AS lake_hour, count(*) AS row_count,
    count(*) FILTER (status = 'wrong_day' OR folder_hour <> hour(ingested_at)) AS moved_in,
    count(*) FILTER (status = 'wrong_day') AS moved_across_days,
    count(DISTINCT object_name) AS source_files,
    1::BIGINT AS files_written
FROM {lake_scan}
WHERE ingested_at IS NOT NULL
GROUP BY lake_hour
