-- Every message as a typed report with its status.
SELECT source_offset, status, * EXCLUDE (source_offset, status, appended_at, ingested_text)
FROM {decoded_messages}
