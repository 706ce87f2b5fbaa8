-- Hourly traffic over all usable messages.
WITH arrivals AS {usable_reports}
SELECT * FROM {hourly_traffic: aircraft_states = arrivals}
