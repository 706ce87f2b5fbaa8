-- Every polled report with its track, and the step to it from the report before in that track.
WITH paired AS (
    SELECT *, if(poll_timestamp - lag(poll_timestamp) OVER flight <= 600, lag(staged) OVER flight, NULL) AS prior
    FROM {staged_states} AS staged
    WHERE poll_timestamp IS NOT NULL
    WINDOW flight AS (PARTITION BY icao24 ORDER BY poll_timestamp)
)
SELECT *,
    max(polled_at_ts) FILTER (prior IS NULL) OVER (PARTITION BY icao24 ORDER BY poll_timestamp) AS track_start,
    2 * 6371.01 * asin(sqrt(sin(radians(latitude - prior.latitude) / 2) ** 2 + cos(radians(latitude))
        * cos(radians(prior.latitude)) * sin(radians(longitude - prior.longitude) / 2) ** 2)) AS step_km
FROM paired
