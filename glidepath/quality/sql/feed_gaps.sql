-- Neighbouring polls that are more than ten minutes apart.
SELECT make_timestamp(poll_timestamp * 1000000) AS gap_start,
    make_timestamp(lead(poll_timestamp) OVER polls * 1000000) AS gap_end,
    lead(poll_timestamp) OVER polls - poll_timestamp AS gap_seconds,
    count(DISTINCT icao24) AS aircraft_before,
    lead(count(DISTINCT icao24)) OVER polls AS aircraft_after
FROM aircraft_states
WHERE poll_timestamp IS NOT NULL
GROUP BY poll_timestamp
WINDOW polls AS (ORDER BY poll_timestamp)
QUALIFY gap_seconds > 600
