"""The staging model and the result tables, each defined as a DataFrame-to-DataFrame transformation."""

RAW = "aircraft_states"
STAGED = "staged_states"
HOURLY = "hourly_traffic"
COUNTRIES = "country_distribution"
HOLDING = "holding_events"

DAILY_TABLES = (HOURLY, COUNTRIES, HOLDING)
RESULT_TABLES = (*DAILY_TABLES,)
