-- Addresses with at least half a percent of the addressed raw rows.
SELECT icao24, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM aircraft_states
WHERE icao24 IS NOT NULL
GROUP BY icao24
QUALIFY estimated_rows * 200 >= total_rows
