-- Traffic by month and country, with all subtotals.
SELECT ['month_country', 'month', 'country', 'total'][1 + grouping(month_start, origin_country)] AS grain,
    month_start, origin_country,
    count(DISTINCT icao24) AS unique_aircraft,
    count(*) AS total_observations,
    count(DISTINCT ingested_date) AS active_days
FROM (SELECT *, date_trunc('month', ingested_date)::DATE AS month_start FROM {staged_states})
WHERE distance_km <= 120 AND origin_country IS NOT NULL
GROUP BY CUBE (month_start, origin_country)
HAVING total_observations > 0
