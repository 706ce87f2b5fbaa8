"""Aircraft history summarised as one row per aircraft."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glidepath.functions.numbers import sum_or_zero
from glidepath.models.holding import EVENT_KEY, event_minutes, is_holding
from glidepath.settings import DEFAULTS, Settings


def profile_aircraft(staged: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Summarise when and how often each aircraft was seen, its most frequent callsign and its holding totals.

    Reports are pre-aggregated to the holding event grain. Grouping sets then aggregate by callsign and by day in
    a single pass, which avoids a second scan and a join.
    """
    flights = staged.groupBy(*EVENT_KEY).agg(
        F.min("ingested_at").alias("first_seen_at"),
        F.max("ingested_at").alias("last_seen_at"),
        F.count("*").alias("reports"),
        F.min("distance_km").alias("min_distance_km"),
        event_minutes(is_holding(settings), settings).alias("minutes"),
    )
    first_seen = F.min("first_seen_at").alias("first_seen_at")
    last_seen = F.max("last_seen_at").alias("last_seen_at")
    min_distance = F.min("min_distance_km").alias("min_distance_km")
    by_callsign_and_by_day = flights.groupingSets(
        [["icao24", "callsign_clean"], ["icao24", "ingested_date"]],
        "icao24",
        "callsign_clean",
        "ingested_date",
    ).agg(
        first_seen,
        last_seen,
        min_distance,
        F.sum("reports").alias("reports"),
        F.count("minutes").alias("holds"),
        F.sum("minutes").alias("minutes"),
    )
    is_daily_row = F.isnotnull("ingested_date")
    has_callsign = F.isnotnull("callsign_clean")
    callsign_sort_key = F.when(
        has_callsign, F.struct(-F.col("reports"), "callsign_clean")
    )
    return by_callsign_and_by_day.groupBy("icao24").agg(
        first_seen,
        last_seen,
        F.sum(F.when(is_daily_row, F.col("reports"))).alias("observation_count"),
        F.count_if(is_daily_row).alias("days_seen"),
        F.count_if(has_callsign).alias("callsign_count"),
        F.min_by("callsign_clean", callsign_sort_key).alias("main_callsign"),
        min_distance,
        sum_or_zero(F.when(is_daily_row, F.col("holds"))).alias("hold_count"),
        sum_or_zero(F.when(is_daily_row, F.col("minutes"))).alias("hold_minutes"),
    )
