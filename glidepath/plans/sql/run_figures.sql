-- The ledger without its targets, for runs up to 2025-04-10 00:05, after that, and with nothing new.
WITH records AS (
    SELECT if(ingested_at < TIMESTAMP '2025-04-10 00:05:00', 1, 2) AS run, ingested_at::DATE AS day, ingested_at, icao24
    FROM {polled_reports}
), runs AS (
    SELECT run, count(day) AS records, list(DISTINCT day) AS days, count(DISTINCT day) AS day_count,
        max(ingested_at) AS last_ingested_at
    FROM range(1, 4) AS numbers (run) LEFT JOIN records USING (run)
    GROUP BY run
)
SELECT run, step, if(records > 0, 'done', 'skipped') AS status,
    if(step = 'load', (SELECT count(icao24) FROM records AS r WHERE r.run <= runs.run AND r.day IN days), records)
        AS record_count,
    day_count, last_ingested_at
FROM runs, unnest(['produce', 'sink', 'load']) AS steps (step)
