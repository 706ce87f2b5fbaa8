-- Vectors received, dropped and produced per response.
WITH produced AS (
    SELECT snapshot_id, count(*) AS records, count(*) FILTER (coalesce(icao24, '') = '') AS unaddressed
    FROM {snapshot_parse}
    GROUP BY snapshot_id
)
SELECT snapshot_id, poll_timestamp,
    if(document IS NULL, 'unreadable', if(records IS NULL, 'empty', 'produced')) AS status,
    len(vectors) AS vector_count,
    len(vectors) - coalesce(records, 0) AS dropped_count,
    coalesce(records, 0) AS total_records,
    coalesce(unaddressed, 0) AS unknown_keys,
    if(records > 0, make_timestamp(epoch_us(received_at)), NULL) AS ingested_at
FROM {snapshot_documents} LEFT JOIN produced USING (snapshot_id)
