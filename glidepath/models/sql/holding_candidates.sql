-- Slow, low, airborne reports near the airport. The level ones below 3,000 m count as holding.
SELECT source_offset, icao24, callsign_clean, origin_country, ingested_at, ingested_date, polled_at_ts,
    latitude, longitude, baro_altitude, velocity_knots, true_track, distance_km, altitude_band,
    coalesce(abs(vertical_rate), 0) AS abs_vertical_rate,
    abs_vertical_rate < 2 AND baro_altitude < 3000 AS is_holding_candidate
FROM {staged_states}
WHERE distance_km <= 120 AND NOT on_ground AND baro_altitude BETWEEN 1000 AND 4500
    AND coalesce(velocity_knots, 0) < 250
