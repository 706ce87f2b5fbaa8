-- Traffic within 120 km per UTC hour. Casting to a decimal first makes exact halves round away from zero.
SELECT date_trunc('hour', ingested_at) AS traffic_hour, ingested_date, hour_utc, day_of_week,
    count(DISTINCT icao24) AS unique_aircraft_count,
    count(*) AS total_observations,
    count(*) FILTER (on_ground) AS ground_aircraft_count,
    count(*) FILTER (NOT on_ground) AS airborne_aircraft_count,
    round(favg(baro_altitude)::DECIMAL(28, 9), 1)::DOUBLE AS avg_baro_altitude_m,
    round(favg(velocity_knots)::DECIMAL(28, 9), 1)::DOUBLE AS avg_velocity_knots,
    round(favg(distance_km)::DECIMAL(28, 9), 2)::DOUBLE AS avg_distance_km,
    min(distance_km) AS min_distance_km,
    count(DISTINCT origin_country) AS unique_countries_count,
    round(avg(if(altitude_band = 'approach_departure', 1000, 0))) / 10 AS pct_approach_departure,
    round(avg(if(altitude_band = 'cruise', 1000, 0))) / 10 AS pct_cruise,
    round(avg(if(altitude_band = 'ground', 1000, 0))) / 10 AS pct_ground,
    if(hour_utc IN range(4, 11), 'morning_peak', if(hour_utc IN range(14, 23), 'evening_peak', 'off_peak'))
        AS traffic_period,
    avg(count(DISTINCT icao24)) OVER same_weekday AS rolling_5h_avg_aircraft
FROM {staged_states}
WHERE distance_km <= 120
GROUP BY traffic_hour, ingested_date, hour_utc, day_of_week
WINDOW same_weekday AS (
    PARTITION BY day_of_week ORDER BY ingested_date, hour_utc ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
