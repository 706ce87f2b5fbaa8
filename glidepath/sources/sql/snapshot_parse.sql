-- The state vectors with at least 17 values, as named and typed reports.
WITH elements AS (
    SELECT snapshot_id, poll_timestamp, unnest(vectors) AS vector, unnest(range(len(vectors))) AS state_index
    FROM {snapshot_documents}
), report_texts AS (
    SELECT snapshot_id, state_index,
        vector ->> 0 AS icao24, vector ->> 1 AS callsign, vector ->> 2 AS origin_country,
        vector ->> 3 AS time_position, vector ->> 4 AS last_contact,
        vector ->> 5 AS longitude, vector ->> 6 AS latitude, vector ->> 7 AS baro_altitude,
        vector ->> 8 AS on_ground, vector ->> 9 AS velocity, vector ->> 10 AS true_track,
        vector ->> 11 AS vertical_rate,
        if(json_array_length(vector -> 12) > 0, replace(vector ->> 12, ',', ', '), NULL) AS sensors,
        vector ->> 13 AS geo_altitude, vector ->> 14 AS squawk, vector ->> 15 AS spi,
        vector ->> 16 AS position_source, poll_timestamp
    FROM elements
    WHERE json_array_length(vector) >= 17
)
SELECT * FROM {typed_reports}
