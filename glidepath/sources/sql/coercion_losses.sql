-- Per typed field, the readable messages in which it is absent, kept or lost.
WITH fields AS (
    SELECT unnest(['time_position', 'last_contact', 'position_source', 'poll_timestamp']) AS field,
        'bigint' AS target_type
    UNION ALL
    SELECT unnest(['longitude', 'latitude', 'baro_altitude', 'velocity', 'true_track', 'vertical_rate',
        'geo_altitude']), 'double'
    UNION ALL
    SELECT unnest(['on_ground', 'spi']), 'boolean'
), readable AS (
    SELECT document AS sent, to_json(decoded) AS kept
    FROM {message_documents} JOIN {message_decode} AS decoded USING (source_offset)
    WHERE status <> 'bad_json'
)
SELECT field, target_type,
    count(sent) - count(sent ->> field) AS absent_count,
    count(kept ->> field) AS kept_count,
    count(sent ->> field) - kept_count AS lost_count
FROM fields LEFT JOIN readable ON true
GROUP BY field, target_type
