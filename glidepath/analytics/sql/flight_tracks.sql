-- One row per track.
SELECT icao24, track_start, max(polled_at_ts) AS track_end, count(*) AS point_count,
    arg_min(callsign_clean, poll_timestamp) AS callsign,
    coalesce(sum(step_km), 0) AS length_km,
    min(distance_km) AS min_distance_km,
    max(baro_altitude) AS max_altitude_m,
    coalesce(['airborne', 'arrival', 'departure', 'ground'][
        1 + 2 * arg_min(on_ground, poll_timestamp)::INT + arg_max(on_ground, poll_timestamp)::INT], 'unknown')
        AS kind
FROM {track_steps}
GROUP BY icao24, track_start
