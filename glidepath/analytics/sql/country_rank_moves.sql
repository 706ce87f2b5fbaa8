-- Each day's top ten countries against the calendar day before.
WITH ranked AS {country_distribution}
SELECT today.ingested_date, today.origin_country, today.unique_aircraft, today.country_rank_by_aircraft,
    yesterday.country_rank_by_aircraft AS previous_rank,
    previous_rank - today.country_rank_by_aircraft AS rank_gain,
    today.unique_aircraft - coalesce(yesterday.unique_aircraft, 0) AS aircraft_change
FROM ranked AS today LEFT JOIN ranked AS yesterday
    ON yesterday.origin_country = today.origin_country AND yesterday.ingested_date = today.ingested_date - 1
WHERE today.country_rank_by_aircraft <= 10
