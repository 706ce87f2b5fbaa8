-- The country table after the 100 days from 2025-01-01 were loaded from the lake.
WITH wanted_days AS (SELECT DATE '2025-01-01' + unnest(range(100))::INT AS load_date),
    backfilled AS {reloaded_raw}
SELECT * FROM {country_distribution: aircraft_states = backfilled}
