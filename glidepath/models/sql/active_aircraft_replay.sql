-- The live map at every five minutes. Giving each message its own poll keeps all sendings through staging.
WITH all_sendings AS (
    SELECT * REPLACE (dense_rank() OVER (ORDER BY source_offset) AS poll_timestamp) FROM aircraft_states
), frames AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTES, ingested_at) + to_minutes(unnest([0, 5, 10])) AS as_of
    FROM {staged_states: aircraft_states = all_sendings}
)
SELECT DISTINCT ON (as_of, icao24)
    as_of, icao24, source_offset, callsign_clean AS callsign, latitude, longitude, altitude_band,
    date_sub('second', ingested_at, as_of) AS staleness_seconds,
    if(abs(vertical_rate) > 2, if(vertical_rate > 0, 'climbing', 'descending'), 'level') AS vertical_trend
FROM frames
WHERE ingested_at BETWEEN as_of - INTERVAL 10 MINUTES AND as_of
ORDER BY ingested_at DESC, source_offset DESC
