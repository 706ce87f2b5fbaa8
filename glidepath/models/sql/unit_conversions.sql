-- Staged reports in feet and knots.
SELECT source_offset, icao24,
    round(baro_altitude::DECIMAL(28, 9) * 3.28084)::DOUBLE AS baro_altitude_ft,
    round(geo_altitude::DECIMAL(28, 9) * 3.28084)::DOUBLE AS geo_altitude_ft,
    velocity_knots,
    list_contains(range(4, 11) || range(14, 23), hour_utc) AS is_peak_hour
FROM {staged_states}
