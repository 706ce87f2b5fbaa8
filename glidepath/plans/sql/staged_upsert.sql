-- The staged raw table after the staged messages were merged into it.
WITH arrivals AS {usable_reports}, stored AS {staged_states}, contenders AS (
    SELECT *, ingested_date AS stored_date FROM stored
    UNION ALL
    SELECT *, NULL FROM {staged_states: aircraft_states = arrivals}
)
SELECT * EXCLUDE (stored_date),
    if(stored_date IS NULL, if(count(*) OVER report = 1, 'inserted', 'updated'), 'unchanged') AS merge_action,
    if(stored_date IS NULL, max(stored_date) OVER report, NULL) AS previous_date
FROM contenders
WINDOW report AS (PARTITION BY icao24, poll_timestamp)
QUALIFY row_number() OVER (report ORDER BY ingested_at DESC, source_offset DESC, stored_date NULLS LAST) = 1
