-- Addressed rows per day around four passes, of which the third expires those received up to 2025-04-03 11:05.
WITH days AS (
    SELECT ingested_at::DATE AS ingested_date, count(*) AS raw_rows,
        count(*) FILTER (ingested_at <= TIMESTAMP '2025-04-03 11:05:00') AS old_rows
    FROM {polled_reports}
    WHERE icao24 IS NOT NULL
    GROUP BY ingested_date
)
SELECT expiry_pass, ingested_date, if(expiry_pass IN (2, 3), old_rows, 0) AS due_rows,
    raw_rows - if(expiry_pass >= 3, old_rows, 0) AS lake_rows, raw_rows
FROM days, range(1, 5) AS passes (expiry_pass)
