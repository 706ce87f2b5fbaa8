-- The failures of the 17 declared tests.
WITH staged AS {staged_states}, hourly AS {hourly_traffic}, countries AS {country_distribution},
    holding AS {holding_events}, active AS {active_aircraft}
SELECT *, failures = 0 AS passed
FROM (VALUES
    ('aircraft_states', 'icao24', 'not_null', (SELECT count(*) FROM aircraft_states WHERE icao24 IS NULL)),
    ('staged_states', 'icao24', 'not_null', (SELECT count(*) - count(icao24) FROM staged)),
    ('staged_states', 'longitude', 'not_null', (SELECT count(*) - count(longitude) FROM staged)),
    ('staged_states', 'latitude', 'not_null', (SELECT count(*) - count(latitude) FROM staged)),
    ('staged_states', 'ingested_at', 'not_null', (SELECT count(*) - count(ingested_at) FROM staged)),
    ('staged_states', 'altitude_band', 'accepted_values', (
        SELECT count(DISTINCT altitude_band) FROM staged
        WHERE altitude_band NOT IN (
            'ground', 'approach_departure', 'low_altitude', 'mid_altitude', 'cruise', 'unknown'))),
    ('hourly_traffic', 'traffic_hour', 'not_null', (SELECT count(*) - count(traffic_hour) FROM hourly)),
    ('hourly_traffic', 'unique_aircraft_count', 'not_null', (
        SELECT count(*) - count(unique_aircraft_count) FROM hourly)),
    ('hourly_traffic', 'traffic_period', 'accepted_values', (
        SELECT count(DISTINCT traffic_period) FROM hourly
        WHERE traffic_period NOT IN ('morning_peak', 'evening_peak', 'off_peak'))),
    ('country_distribution', 'ingested_date', 'not_null', (
        SELECT count(*) - count(ingested_date) FROM countries)),
    ('country_distribution', 'origin_country', 'not_null', (
        SELECT count(*) - count(origin_country) FROM countries)),
    ('country_distribution', 'unique_aircraft', 'not_null', (
        SELECT count(*) - count(unique_aircraft) FROM countries)),
    ('holding_events', 'icao24', 'not_null', (SELECT count(*) - count(icao24) FROM holding)),
    ('holding_events', 'hold_classification', 'accepted_values', (
        SELECT count(DISTINCT hold_classification) FROM holding
        WHERE hold_classification NOT IN (
            'brief_hold', 'standard_hold', 'extended_hold', 'significant_delay_proxy'))),
    ('active_aircraft', 'icao24', 'not_null', (SELECT count(*) - count(icao24) FROM active)),
    ('active_aircraft', 'icao24', 'unique', (
        SELECT count(icao24) FROM (SELECT icao24 FROM active GROUP BY icao24 HAVING count(*) > 1))),
    ('active_aircraft', 'last_seen_at', 'not_null', (SELECT count(*) - count(last_seen_at) FROM active))
) AS tests (model, column_name, test_name, failures)
