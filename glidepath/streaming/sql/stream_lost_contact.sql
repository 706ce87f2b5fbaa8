-- Airborne reports within 60 km after which the aircraft stayed silent for over ten minutes.
SELECT icao24, polled_at_ts AS last_polled_at, callsign_clean, latitude, longitude, baro_altitude, distance_km,
    lead(polled_at_ts) OVER (PARTITION BY icao24 ORDER BY polled_at_ts) AS resumed_at
FROM {stream_dedup}
WHERE poll_timestamp IS NOT NULL
QUALIFY NOT on_ground AND distance_km <= 60
    AND coalesce(resumed_at, max(polled_at_ts) OVER ()) > polled_at_ts + INTERVAL 600 SECONDS
