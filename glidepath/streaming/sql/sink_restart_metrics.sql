-- What three runs of the sink write, as long as no hour is busy enough to be split over files.
SELECT run, count(status) AS messages_read,
    count(ingested_at) AS records_written,
    messages_read - records_written AS records_rejected,
    count(DISTINCT date_trunc('hour', ingested_at)) AS hours_touched,
    hours_touched AS files_created
FROM range(1, 4) AS runs (run)
LEFT JOIN {decoded_messages} ON run = if(appended_at < TIMESTAMP '2025-04-09', 1, 2)
GROUP BY run
