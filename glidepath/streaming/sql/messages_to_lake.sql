-- The usable messages as lake rows, with their folders.
SELECT * EXCLUDE (appended_at, ingested_text, ingested_at, status), ingested_text AS ingested_at,
    year(decoded.ingested_at)::INT AS year, month(decoded.ingested_at)::INT AS month,
    day(decoded.ingested_at)::INT AS day, hour(decoded.ingested_at)::INT AS hour
FROM {decoded_messages} AS decoded
WHERE status = 'ok'
