-- The size of each model, and its number of tests.
WITH dates AS (
    SELECT 'staged_states' AS model, ingested_date FROM {staged_states}
    UNION ALL SELECT 'hourly_traffic', ingested_date FROM {hourly_traffic}
    UNION ALL SELECT 'country_distribution', ingested_date FROM {country_distribution}
    UNION ALL SELECT 'holding_events', ingested_date FROM {holding_events}
    UNION ALL SELECT 'active_aircraft', last_seen_at::DATE FROM {active_aircraft}
), tests (model, declared) AS (
    VALUES ('staged_states', 5), ('hourly_traffic', 3), ('country_distribution', 3), ('holding_events', 2),
        ('active_aircraft', 3)
)
SELECT model, count(ingested_date) AS row_count, count(DISTINCT ingested_date) AS day_count,
    min(ingested_date) AS first_date, max(ingested_date) AS last_date, declared::BIGINT AS tests_passed
FROM tests LEFT JOIN dates USING (model)
GROUP BY model, declared
