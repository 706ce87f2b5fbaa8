-- The raw table plus the usable messages. Offsets are doubled so that the stored row wins a tie.
SELECT * REPLACE (2 * source_offset + 1 AS source_offset, make_timestamp(epoch_us(ingested_at)) AS ingested_at)
FROM aircraft_states
UNION ALL
SELECT * REPLACE (2 * source_offset AS source_offset) FROM {usable_reports}
