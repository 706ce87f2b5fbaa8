-- Days on which an aircraft sent at least three holding reports under one callsign and country.
SELECT icao24, callsign_clean, origin_country, ingested_date,
    min(ingested_at) AS holding_start,
    max(ingested_at) AS holding_end,
    (epoch_us(holding_end) - epoch_us(holding_start)) // 60000000 AS holding_duration_minutes,
    count(*) AS observation_count,
    round(favg(baro_altitude)::DECIMAL(28, 9), 1)::DOUBLE AS avg_altitude_m,
    round(favg(velocity_knots)::DECIMAL(28, 9), 1)::DOUBLE AS avg_velocity_knots,
    round(favg(distance_km)::DECIMAL(28, 9), 2)::DOUBLE AS avg_distance_km,
    round(favg(abs_vertical_rate)::DECIMAL(28, 9), 3)::DOUBLE AS avg_abs_vertical_rate,
    ['brief_hold', 'standard_hold', 'extended_hold', 'significant_delay_proxy'][
        1 + (holding_duration_minutes >= 5)::INT + (holding_duration_minutes >= 20)::INT
        + (holding_duration_minutes >= 60)::INT] AS hold_classification
FROM {holding_candidates}
WHERE is_holding_candidate
GROUP BY icao24, callsign_clean, origin_country, ingested_date
HAVING observation_count >= 3
