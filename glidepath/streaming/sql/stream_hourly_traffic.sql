-- The hourly figures of the timely reports.
WITH arrivals AS {timely_reports}
SELECT * EXCLUDE (rolling_5h_avg_aircraft) FROM {hourly_traffic: aircraft_states = arrivals}
