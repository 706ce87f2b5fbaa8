-- The usable messages that reached the log within 24 hours of their poll, or have no poll.
SELECT * EXCLUDE (appended_at, ingested_text, status)
FROM {decoded_messages}
WHERE status = 'ok' AND (epoch_us(appended_at) > (poll_timestamp + 86400) * 1000000) IS NOT TRUE
