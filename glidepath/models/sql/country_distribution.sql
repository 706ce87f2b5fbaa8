-- Traffic within 120 km per day and country, with rank and share of the day.
SELECT ingested_date, origin_country,
    count(DISTINCT icao24) AS unique_aircraft,
    count(*) AS total_observations,
    round(favg(baro_altitude)::DECIMAL(28, 9), 1)::DOUBLE AS avg_altitude_m,
    round(favg(velocity_knots)::DECIMAL(28, 9), 1)::DOUBLE AS avg_velocity_knots,
    round(favg(distance_km)::DECIMAL(28, 9), 2)::DOUBLE AS avg_distance_km,
    count(*) FILTER (on_ground) AS ground_observations,
    count(*) FILTER (NOT on_ground) AS airborne_observations,
    rank() OVER (same_day ORDER BY count(DISTINCT icao24) DESC) AS country_rank_by_aircraft,
    round(10000 * count(DISTINCT icao24) / sum(count(DISTINCT icao24)) OVER same_day) / 100
        AS pct_of_daily_traffic
FROM {staged_states}
WHERE distance_km <= 120 AND origin_country IS NOT NULL
GROUP BY ingested_date, origin_country
WINDOW same_day AS (PARTITION BY ingested_date)
