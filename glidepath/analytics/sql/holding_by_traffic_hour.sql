-- Each traffic hour with the parts of sessions that lie in it.
WITH hourly AS {hourly_traffic}, parts AS (
    SELECT traffic_hour, greatest(session_start, traffic_hour) AS since,
        least(session_end, traffic_hour + INTERVAL 1 HOUR) AS until
    FROM hourly JOIN {holding_sessions}
        ON session_start < traffic_hour + INTERVAL 1 HOUR AND session_end > traffic_hour
), queued AS (
    SELECT *, (
        SELECT count(*) FROM parts AS other
        WHERE other.traffic_hour = own.traffic_hour AND other.since <= own.since AND own.since < other.until
    ) AS depth
    FROM parts AS own
)
SELECT traffic_hour, traffic_period, unique_aircraft_count, count(since) AS session_count,
    coalesce(sum(epoch(until - since)), 0)::BIGINT AS hold_seconds, coalesce(max(depth), 0) AS max_concurrent
FROM hourly LEFT JOIN queued USING (traffic_hour)
GROUP BY ALL
