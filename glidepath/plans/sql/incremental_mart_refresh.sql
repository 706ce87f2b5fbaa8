-- The holding table, rebuilt in full from the raw table and the messages.
WITH grown_raw AS {raw_with_messages}
SELECT * FROM {holding_events: aircraft_states = grown_raw}
