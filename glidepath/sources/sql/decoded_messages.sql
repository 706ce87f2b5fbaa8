-- Every message as a typed report, with its status, its arrival and the text of its time.
WITH report_texts AS (
    SELECT source_offset, make_timestamp(epoch_us(appended_at)) AS appended_at,
        document IS NOT NULL AS is_readable,
        document ->> 'icao24' AS icao24,
        document ->> 'callsign' AS callsign,
        document ->> 'origin_country' AS origin_country,
        document ->> 'time_position' AS time_position,
        document ->> 'last_contact' AS last_contact,
        document ->> 'longitude' AS longitude,
        document ->> 'latitude' AS latitude,
        document ->> 'baro_altitude' AS baro_altitude,
        document ->> 'on_ground' AS on_ground,
        document ->> 'velocity' AS velocity,
        document ->> 'true_track' AS true_track,
        document ->> 'vertical_rate' AS vertical_rate,
        document ->> 'sensors' AS sensors,
        document ->> 'geo_altitude' AS geo_altitude,
        document ->> 'squawk' AS squawk,
        document ->> 'spi' AS spi,
        document ->> 'position_source' AS position_source,
        document ->> 'poll_timestamp' AS poll_timestamp,
        document ->> 'ingested_at' AS ingested_text
    FROM {message_documents}
)
SELECT * EXCLUDE (is_readable),
    if(ingested_text SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)',
        make_timestamp(epoch_us(try_cast(ingested_text AS TIMESTAMPTZ))), NULL) AS ingested_at,
    if(is_readable, if(ingested_at IS NULL, 'bad_time', 'ok'), 'bad_json') AS status
FROM {typed_reports}
