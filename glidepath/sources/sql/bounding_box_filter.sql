-- The polled reports in the monitored box.
SELECT snapshot_id, state_index, icao24, poll_timestamp, latitude, longitude, baro_altitude
FROM {snapshot_parse}
WHERE latitude BETWEEN -2.5 AND 1.5 AND longitude BETWEEN 35.5 AND 38.5
