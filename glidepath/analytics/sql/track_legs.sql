-- Successive reports of an aircraft at most ten minutes apart.
SELECT icao24, prior.polled_at_ts AS leg_start, polled_at_ts AS leg_end,
    poll_timestamp - prior.poll_timestamp AS leg_seconds, round(step_km, 3) AS leg_km,
    prior.altitude_band AS from_band, altitude_band AS to_band, baro_altitude - prior.baro_altitude AS climb_m
FROM {track_steps}
WHERE prior IS NOT NULL
