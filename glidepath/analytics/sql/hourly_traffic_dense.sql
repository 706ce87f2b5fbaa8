-- Every clock hour between the first and the last with traffic.
WITH hourly AS {hourly_traffic}, clock AS (
    SELECT unnest(generate_series(min(traffic_hour), max(traffic_hour), INTERVAL 1 HOUR)) AS traffic_hour
    FROM hourly
), filled AS (
    SELECT traffic_hour, hour_utc IS NOT NULL AS has_data,
        coalesce(unique_aircraft_count, 0) AS unique_aircraft_count
    FROM clock LEFT JOIN hourly USING (traffic_hour)
)
SELECT *,
    avg(unique_aircraft_count) OVER (ORDER BY traffic_hour ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
        AS centred_5h_avg,
    lag(unique_aircraft_count, 168) OVER (ORDER BY traffic_hour) AS week_ago_count
FROM filled
