-- The rows of `report_texts`, whose fields are all text, with each field in its type or else null.
SELECT * REPLACE (
    if(try_cast(time_position AS DOUBLE) % 1 = 0, try_cast(time_position AS BIGINT), NULL) AS time_position,
    if(try_cast(last_contact AS DOUBLE) % 1 = 0, try_cast(last_contact AS BIGINT), NULL) AS last_contact,
    if(isfinite(try_cast(longitude AS DOUBLE)), try_cast(longitude AS DOUBLE), NULL) AS longitude,
    if(isfinite(try_cast(latitude AS DOUBLE)), try_cast(latitude AS DOUBLE), NULL) AS latitude,
    if(isfinite(try_cast(baro_altitude AS DOUBLE)), try_cast(baro_altitude AS DOUBLE), NULL) AS baro_altitude,
    CASE on_ground WHEN 'true' THEN true WHEN 'false' THEN false END AS on_ground,
    if(isfinite(try_cast(velocity AS DOUBLE)), try_cast(velocity AS DOUBLE), NULL) AS velocity,
    if(isfinite(try_cast(true_track AS DOUBLE)), try_cast(true_track AS DOUBLE), NULL) AS true_track,
    if(isfinite(try_cast(vertical_rate AS DOUBLE)), try_cast(vertical_rate AS DOUBLE), NULL) AS vertical_rate,
    if(isfinite(try_cast(geo_altitude AS DOUBLE)), try_cast(geo_altitude AS DOUBLE), NULL) AS geo_altitude,
    CASE spi WHEN 'true' THEN true WHEN 'false' THEN false END AS spi,
    if(try_cast(position_source AS DOUBLE) % 1 = 0, try_cast(position_source AS BIGINT), NULL) AS position_source,
    if(try_cast(poll_timestamp AS DOUBLE) % 1 = 0, try_cast(poll_timestamp AS BIGINT), NULL) AS poll_timestamp)
FROM report_texts
