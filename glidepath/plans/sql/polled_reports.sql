-- The reports of all poll responses as raw rows, published when their response was received.
SELECT row_number() OVER (ORDER BY snapshot_id, state_index) AS source_offset,
    parsed.* EXCLUDE (snapshot_id, state_index), make_timestamp(epoch_us(received_at)) AS ingested_at
FROM {snapshot_parse} AS parsed JOIN api_snapshots USING (snapshot_id)
