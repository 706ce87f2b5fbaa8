-- Each response's first three aircraft in the probe box, or one row of rank 0.
WITH sampled AS (
    SELECT * REPLACE (
            regexp_replace(coalesce(callsign, ''), '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')
                AS callsign),
        row_number() OVER (PARTITION BY snapshot_id ORDER BY state_index) AS place,
        count(*) OVER (PARTITION BY snapshot_id) AS found
    FROM {snapshot_parse}
    WHERE latitude BETWEEN -2.5 AND 0.5 AND longitude BETWEEN 35.8 AND 38.5
    QUALIFY place <= 3
)
SELECT snapshot_id, coalesce(place, 0) AS sample_rank, coalesce(found, 0) AS aircraft_found,
    icao24, callsign, origin_country, longitude, latitude, baro_altitude, velocity
FROM api_snapshots LEFT JOIN sampled USING (snapshot_id)
