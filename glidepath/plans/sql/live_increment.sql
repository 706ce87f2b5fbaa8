-- Hourly traffic over the reports of all poll responses.
WITH polled_reports AS {polled_reports}
SELECT * FROM {hourly_traffic: aircraft_states = polled_reports}
