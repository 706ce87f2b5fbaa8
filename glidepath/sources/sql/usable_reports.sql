-- The usable messages, shaped like rows of the raw table.
SELECT * EXCLUDE (status) FROM {message_decode} WHERE status = 'ok'
