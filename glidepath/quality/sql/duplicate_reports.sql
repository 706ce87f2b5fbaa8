-- Report keys that occur more than once in the raw table.
SELECT icao24, poll_timestamp, count(*) AS row_count, count(DISTINCT source_offset) AS message_count,
    make_timestamp(epoch_us(min(ingested_at))) AS first_ingested_at,
    make_timestamp(epoch_us(max(ingested_at))) AS last_ingested_at,
    first_ingested_at::DATE <> last_ingested_at::DATE AS crosses_midnight,
    if(message_count = 1, 'redelivered', if(first_ingested_at = last_ingested_at, 'same_stamp', 'sent_again'))
        AS kind
FROM aircraft_states
WHERE icao24 IS NOT NULL AND poll_timestamp IS NOT NULL
GROUP BY icao24, poll_timestamp
HAVING row_count > 1
