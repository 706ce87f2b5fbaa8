-- The holding sessions of the timely reports.
WITH arrivals AS {timely_reports}
SELECT * FROM {holding_sessions: aircraft_states = arrivals}
