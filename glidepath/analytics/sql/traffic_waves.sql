-- Runs of at least two consecutive hours above their day's mean.
WITH busy AS (
    SELECT traffic_hour, unique_aircraft_count AS aircraft
    FROM {hourly_traffic}
    QUALIFY aircraft > avg(aircraft) OVER (PARTITION BY ingested_date)
), numbered AS (
    SELECT *, traffic_hour - to_hours(row_number() OVER (ORDER BY traffic_hour)) AS wave FROM busy
)
SELECT min(traffic_hour) AS wave_start, max(traffic_hour) + INTERVAL 1 HOUR AS wave_end,
    count(*) AS hour_count, sum(aircraft)::BIGINT AS aircraft_hours, max(aircraft) AS peak_aircraft,
    first(traffic_hour ORDER BY aircraft DESC, traffic_hour) AS peak_hour
FROM numbered
GROUP BY wave
HAVING hour_count >= 2
