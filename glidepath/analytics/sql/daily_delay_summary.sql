-- Aircraft seen and holding events per day.
WITH seen AS (
    SELECT ingested_date, count(DISTINCT icao24) AS aircraft_seen
    FROM {staged_states}
    WHERE distance_km <= 120
    GROUP BY ingested_date
)
SELECT ingested_date, aircraft_seen, count(DISTINCT icao24) AS aircraft_held,
    100 * aircraft_held / aircraft_seen AS pct_held,
    count(*) FILTER (hold_classification = 'brief_hold') AS brief_holds,
    count(*) FILTER (hold_classification = 'standard_hold') AS standard_holds,
    count(*) FILTER (hold_classification = 'extended_hold') AS extended_holds,
    count(*) FILTER (hold_classification = 'significant_delay_proxy') AS significant_delays,
    coalesce(sum(holding_duration_minutes), 0)::BIGINT AS total_hold_minutes,
    median(holding_duration_minutes) AS median_hold_minutes
FROM seen LEFT JOIN {holding_events} USING (ingested_date)
GROUP BY ingested_date, aircraft_seen
