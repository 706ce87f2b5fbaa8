-- Every object with its age at 2025-04-10 16:00 UTC, and its rows before and after expiry.
SELECT object_name, size_bytes,
    greatest(0, (epoch_us(TIMESTAMP '2025-04-10 16:00:00') - epoch_us(created_at)) // 86400000000) AS age_days,
    age_days >= 90 AS expired,
    count(source_offset) AS rows_before,
    if(expired, 0, rows_before) AS rows_after
FROM lake_objects LEFT JOIN lake_states USING (object_name)
GROUP BY object_name, size_bytes, created_at
