-- One row per aircraft over all history.
WITH staged AS {staged_states}, usual AS (
    SELECT DISTINCT ON (icao24) icao24, callsign_clean AS main_callsign
    FROM staged
    WHERE callsign_clean IS NOT NULL
    GROUP BY icao24, callsign_clean
    ORDER BY count(*) DESC, callsign_clean
), held AS (
    SELECT icao24, count(*) AS events, sum(holding_duration_minutes)::BIGINT AS total_minutes
    FROM {holding_events}
    GROUP BY icao24
)
SELECT icao24, min(ingested_at) AS first_seen_at, max(ingested_at) AS last_seen_at,
    count(*) AS observation_count, count(DISTINCT ingested_date) AS days_seen,
    count(DISTINCT callsign_clean) AS callsign_count, main_callsign, min(distance_km) AS min_distance_km,
    coalesce(events, 0) AS hold_count, coalesce(total_minutes, 0) AS hold_minutes
FROM staged LEFT JOIN usual USING (icao24) LEFT JOIN held USING (icao24)
GROUP BY ALL
