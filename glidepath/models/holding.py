"""Holding detection: slow, low, level flight near the airport, used as a proxy for delay."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glidepath.functions import utc
from glidepath.functions.aviation import hold_class
from glidepath.models.staging import abs_vertical_rate, is_near_airport
from glidepath.models.totals import mean_from_totals, compute_nearby_totals
from glidepath.settings import DEFAULTS, Settings

EVENT_KEY = ("icao24", "callsign_clean", "origin_country", "ingested_date")


def _is_slow_and_low(settings: Settings) -> Column:
    return (
        ~F.col("on_ground")
        & F.col("baro_altitude").between(
            settings.holding_floor_m, settings.holding_ceiling_m
        )
        & (
            F.isnull("velocity_knots")
            | (F.col("velocity_knots") < settings.holding_speed_limit_knots)
        )
        & is_near_airport(settings)
    )


def _is_level_in_holding_band(settings: Settings) -> Column:
    is_level = abs_vertical_rate() < settings.holding_vertical_rate_limit
    return is_level & F.col("altitude_band").isin(*settings.holding_bands)


@cache
def is_holding(settings: Settings = DEFAULTS) -> Column:
    """Return whether a staged row meets the holding criteria.

    The default `holding_bands` end at 3,000 m. Add 'mid_altitude' to include reports up to the holding ceiling.
    """
    return _is_level_in_holding_band(settings) & _is_slow_and_low(settings)


def find_holding_candidates(
    staged: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return slow, low, airborne reports near the airport, flagging those that meet the holding criteria."""
    return staged.where(_is_slow_and_low(settings)).select(
        "source_offset",
        "icao24",
        "callsign_clean",
        "origin_country",
        "ingested_at",
        "ingested_date",
        "polled_at_ts",
        "latitude",
        "longitude",
        "baro_altitude",
        "velocity_knots",
        "true_track",
        "distance_km",
        "altitude_band",
        abs_vertical_rate().alias("abs_vertical_rate"),
        _is_level_in_holding_band(settings).alias("is_holding_candidate"),
    )


def event_minutes(condition: Column, settings: Settings = DEFAULTS) -> Column:
    """Return an aggregate over `EVENT_KEY` for the minutes spanned by the reports matching `condition`.

    The result is null if fewer than `min_holding_reports` match.
    """
    timestamp = F.when(condition, F.col("ingested_at"))
    minutes = utc.periods_between(F.min(timestamp), F.max(timestamp), utc.MINUTE)
    return F.when(F.count(timestamp) >= settings.min_holding_reports, minutes)


@cache
def _event_aggregates() -> tuple[Column, ...]:
    start = F.min("first_ingested_at")
    end = F.max("last_ingested_at")
    minutes = utc.periods_between(start, end, utc.MINUTE)
    return (
        start.alias("holding_start"),
        end.alias("holding_end"),
        minutes.alias("holding_duration_minutes"),
        F.sum("reports").alias("observation_count"),
        mean_from_totals("baro_altitude").alias("avg_altitude_m"),
        mean_from_totals("velocity_knots").alias("avg_velocity_knots"),
        mean_from_totals("distance_km").alias("avg_distance_km"),
        mean_from_totals("abs_vertical_rate").alias("avg_abs_vertical_rate"),
        hold_class(minutes).alias("hold_classification"),
    )


def events_from_totals(totals: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute `holding_events` from totals of holding reports grouped by `EVENT_KEY` or a finer-grained key."""
    events = totals.groupBy(*EVENT_KEY).agg(*_event_aggregates())
    return events.where(F.col("observation_count") >= settings.min_holding_reports)


def holding_events(staged: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one event per aircraft, callsign, country and day with enough holding reports, classified by duration.

    An event spans the day's first to last holding report, so two holds hours apart are merged into one long
    event. `glidepath.analytics.holds.build_holding_sessions` treats them as separate sessions.
    """
    return events_from_totals(
        compute_nearby_totals(staged.where(is_holding(settings)), EVENT_KEY, settings),
        settings,
    )
