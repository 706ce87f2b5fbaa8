-- Broken, incomplete and late messages by hour of arrival.
SELECT date_trunc('hour', appended_at) AS arrival_hour, count(*) AS message_count,
    count(*) FILTER (status = 'bad_json') AS bad_json,
    count(*) FILTER (status = 'bad_time') AS bad_time,
    count(ingested_at) FILTER (icao24 IS NULL) AS no_address,
    count(ingested_at) FILTER ((abs(latitude) <= 90 AND abs(longitude) <= 180) IS NOT TRUE) AS bad_position,
    count(*) FILTER (appended_at > ingested_at + INTERVAL 600 SECONDS) AS late_count,
    floor(max(epoch_us(appended_at) - epoch_us(ingested_at)) / 1000)::BIGINT AS max_delay_ms
FROM {decoded_messages}
GROUP BY arrival_hour
