-- Distinct aircraft in each ten-minute window that starts on a whole minute.
WITH spread AS (
    SELECT icao24, on_ground, date_trunc('minute', ingested_at) - to_minutes(unnest(range(10))) AS window_start
    FROM {decoded_messages}
    WHERE icao24 IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
        AND appended_at <= ingested_at + INTERVAL 24 HOURS
)
SELECT window_start, window_start + INTERVAL 10 MINUTES AS window_end,
    count(DISTINCT icao24) AS active_count,
    count(DISTINCT icao24) FILTER (NOT on_ground) AS airborne_count
FROM spread
GROUP BY window_start
