-- Runs of polls in which two airborne aircraft were within 5.556 km and 300 m of height of each other.
WITH airborne AS (
    SELECT icao24, polled_at_ts, latitude, longitude, round(baro_altitude) AS height
    FROM {staged_states}
    WHERE NOT on_ground AND isfinite(baro_altitude)
), pairs AS (
    SELECT a.icao24 AS icao24_a, b.icao24 AS icao24_b, polled_at_ts, abs(a.height - b.height) AS height_apart,
        round(2 * 6371.01 * asin(sqrt(least(1, sin(radians(a.latitude - b.latitude) / 2) ** 2
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * sin(radians(a.longitude - b.longitude) / 2) ** 2))), 3) AS km_apart
    FROM airborne AS a JOIN airborne AS b USING (polled_at_ts)
    WHERE a.icao24 < b.icao24 AND km_apart < 5.556 AND height_apart < 300
), paused AS (
    SELECT *, date_sub('second', lag(polled_at_ts) OVER pair, polled_at_ts) AS pause
    FROM pairs
    WINDOW pair AS (PARTITION BY icao24_a, icao24_b ORDER BY polled_at_ts)
), started AS (
    SELECT *, max(polled_at_ts) FILTER (pause IS NULL OR pause > 300) OVER pair AS encounter_start
    FROM paused
    WINDOW pair AS (PARTITION BY icao24_a, icao24_b ORDER BY polled_at_ts)
)
SELECT icao24_a, icao24_b, encounter_start, max(polled_at_ts) AS encounter_end, count(*) AS poll_count,
    first(polled_at_ts ORDER BY km_apart, polled_at_ts) AS closest_at, min(km_apart) AS separation_km,
    first(height_apart ORDER BY km_apart, polled_at_ts)::BIGINT AS height_difference_m
FROM started
GROUP BY icao24_a, icao24_b, encounter_start
