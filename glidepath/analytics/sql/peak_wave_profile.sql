-- The hourly table by weekday and hour.
WITH hourly AS {hourly_traffic}
SELECT day_of_week, hour_utc, traffic_period, count(*) AS hours_observed,
    avg(unique_aircraft_count) AS avg_aircraft,
    max(unique_aircraft_count) AS max_aircraft,
    first(traffic_hour ORDER BY unique_aircraft_count DESC, traffic_hour) AS peak_hour,
    avg_aircraft / (SELECT avg(unique_aircraft_count) FROM hourly) AS load_index
FROM hourly
GROUP BY day_of_week, hour_utc, traffic_period
