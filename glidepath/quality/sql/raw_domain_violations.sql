-- One row per message and failed domain test.
WITH tested AS (
    SELECT source_offset, make_timestamp(epoch_us(ingested_at))::DATE AS ingested_date, unnest([
        ('icao24', 'not_null', icao24 IS NULL),
        ('longitude', 'not_null', longitude IS NULL),
        ('latitude', 'not_null', latitude IS NULL),
        ('poll_timestamp', 'not_null', poll_timestamp IS NULL),
        ('icao24', 'accepted_values', icao24 NOT SIMILAR TO '[0-9a-fA-F]{6}'),
        ('squawk', 'accepted_values', squawk NOT SIMILAR TO '[0-7]{4}'),
        ('position_source', 'accepted_values', position_source NOT BETWEEN 0 AND 2),
        ('longitude', 'accepted_values', abs(longitude) > 180),
        ('latitude', 'accepted_values', abs(latitude) > 90),
        ('true_track', 'accepted_values', true_track NOT BETWEEN 0 AND 360)]) AS test
    FROM aircraft_states
)
SELECT source_offset, test[1] AS column_name, test[2] AS test_name, ingested_date, count(*) AS copies
FROM tested
WHERE test[3]
GROUP BY ALL
