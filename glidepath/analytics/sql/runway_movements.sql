-- Changes of the ground flag within five minutes and 10 km of the airport.
SELECT icao24, polled_at_ts AS movement_at, if(on_ground, 'landing', 'takeoff') AS movement,
    coalesce(callsign_clean, lag(callsign_clean) OVER flight) AS callsign,
    if(hour(movement_at) IN range(4, 11), 'morning_peak',
        if(hour(movement_at) IN range(14, 23), 'evening_peak', 'off_peak')) AS traffic_period
FROM {staged_states}
WHERE poll_timestamp IS NOT NULL AND on_ground IS NOT NULL
WINDOW flight AS (PARTITION BY icao24 ORDER BY poll_timestamp)
QUALIFY on_ground <> lag(on_ground) OVER flight AND poll_timestamp - lag(poll_timestamp) OVER flight <= 300
    AND if(on_ground, distance_km, lag(distance_km) OVER flight) <= 10
