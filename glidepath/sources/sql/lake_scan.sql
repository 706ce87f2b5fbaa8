-- The rows of the lake's data files, normalised and checked against their folder's day.
WITH located AS (
    SELECT * REPLACE (
            nullif(sensors, '') AS sensors,
            nullif(squawk, '') AS squawk,
            if(ingested_at SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)',
                make_timestamp(epoch_us(try_cast(ingested_at AS TIMESTAMPTZ))), NULL) AS ingested_at),
        try_strptime(
            regexp_extract(object_name, '^raw/aircraft_states/(year=\d{4}/month=\d\d/day=\d\d/hour=\d\d)/', 1),
            'year=%Y/month=%m/day=%d/hour=%H') AS folder_start
    FROM lake_states
)
SELECT * EXCLUDE (folder_start),
    folder_start::DATE AS folder_date,
    hour(folder_start) AS folder_hour,
    if(ingested_at IS NULL, 'bad_time', if(ingested_at::DATE = folder_date, 'ok', 'wrong_day')) AS status
FROM located
WHERE folder_start IS NOT NULL AND ends_with(object_name, '.parquet')
