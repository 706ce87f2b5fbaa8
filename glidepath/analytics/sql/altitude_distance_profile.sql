-- Percentiles of altitude per 10 km ring and vertical trend.
SELECT least(floor(distance_km / 10) * 10, 110)::BIGINT AS ring_km,
    if(abs(vertical_rate) > 2, if(vertical_rate > 0, 'climbing', 'descending'), 'level') AS vertical_trend,
    count(*) AS observation_count,
    quantile_cont(baro_altitude, 0.1) AS altitude_p10,
    quantile_cont(baro_altitude, 0.5) AS altitude_p50,
    quantile_cont(baro_altitude, 0.9) AS altitude_p90,
    avg(velocity_knots) AS avg_velocity_knots
FROM {staged_states}
WHERE NOT on_ground AND baro_altitude IS NOT NULL AND distance_km <= 120
GROUP BY ALL
