-- The timely reports, staged.
WITH arrivals AS {timely_reports}
SELECT * FROM {staged_states: aircraft_states = arrivals}
