-- Seconds from poll to publication, by day of the poll.
WITH lags AS (
    SELECT DISTINCT source_offset, make_timestamp(poll_timestamp * 1000000)::DATE AS poll_date,
        make_timestamp(epoch_us(ingested_at))::DATE AS ingested_date,
        (epoch_us(ingested_at) - poll_timestamp * 1000000) / 1e6 AS seconds
    FROM aircraft_states
    WHERE poll_timestamp IS NOT NULL
)
SELECT poll_date, count(*) AS message_count,
    quantile_cont(seconds, 0.5) AS lag_p50,
    quantile_cont(seconds, 0.95) AS lag_p95,
    quantile_cont(seconds, 0.99) AS lag_p99,
    max(seconds) AS lag_max,
    count(*) FILTER (seconds > 600) AS late_count,
    count(*) FILTER (ingested_date > poll_date) AS next_day_count
FROM lags
GROUP BY poll_date
