-- Traffic per grid cell at three zoom levels.
SELECT cells_per_degree,
    floor(latitude * cells_per_degree)::BIGINT AS cell_y,
    floor(longitude * cells_per_degree)::BIGINT AS cell_x,
    count(*) AS observation_count, count(DISTINCT icao24) AS unique_aircraft,
    count(*) FILTER (on_ground) AS ground_observations, avg(baro_altitude) AS avg_altitude_m
FROM (SELECT *, unnest([4, 16, 64])::BIGINT AS cells_per_degree FROM {staged_states})
GROUP BY ALL
