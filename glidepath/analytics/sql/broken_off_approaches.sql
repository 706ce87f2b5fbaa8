-- Tracks of the raw and the recovered reports that came aloft again from final, with what each did next.
WITH all_states AS (
    SELECT * FROM aircraft_states UNION ALL BY NAME SELECT * FROM recovered_states
), phases AS (
    SELECT icao24, polled_at_ts, callsign_clean, baro_altitude, distance_km,
        poll_timestamp - prior.poll_timestamp AS seconds,
        abs(baro_altitude - prior.baro_altitude) <= seconds * 15 AS is_steady,
        CASE WHEN prior IS NULL THEN 'lost'
            WHEN on_ground THEN if(distance_km <= 10, 'landed', NULL)
            WHEN step_km * 1000 > seconds * 400 THEN NULL
            WHEN distance_km > greatest(74.08, prior.distance_km) THEN 'diverted'
            WHEN is_steady AND baro_altitude < prior.baro_altitude AND baro_altitude <= 500 AND distance_km <= 15
                AND distance_km < prior.distance_km THEN 'final'
            WHEN is_steady AND baro_altitude >= 700 AND distance_km <= 30 THEN 'aloft' END AS phase
    FROM {track_steps: aircraft_states = all_states}
), paired AS (
    SELECT *, lag(phases) OVER (PARTITION BY icao24 ORDER BY polled_at_ts) AS low
    FROM phases
    WHERE phase IS NOT NULL
), steps AS (
    SELECT *,
        if(low.phase = 'final' AND phase = 'aloft' AND (upper(low.callsign_clean) = upper(callsign_clean)) IS NOT FALSE,
            'went_around_again', phase) AS step,
        if(step = phase, polled_at_ts, low.polled_at_ts) AS step_at
    FROM paired
)
SELECT icao24, step_at AS broken_off_at, coalesce(low.callsign_clean, callsign_clean) AS callsign,
    low.baro_altitude AS altitude_m, low.distance_km AS distance_km,
    lead(step, 1, 'lost') OVER flight AS outcome,
    if(outcome = 'lost', NULL, lead(step_at) OVER flight) AS outcome_at,
    date_sub('second', step_at, outcome_at) AS seconds_to_outcome
FROM steps
WHERE step NOT IN ('final', 'aloft')
WINDOW flight AS (PARTITION BY icao24 ORDER BY polled_at_ts)
QUALIFY step = 'went_around_again'
