-- The live map over all usable messages.
WITH arrivals AS {usable_reports}
SELECT * FROM {active_aircraft: aircraft_states = arrivals}
