"""Sessionization of holding reports, and delay metrics from daily holding events."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glidepath.analytics.tracks import TRACK_KEY, filter_polled_reports
from glidepath.functions import utc
from glidepath.functions.aviation import ALTITUDE_BANDS, HOLD_CLASSES, hold_class
from glidepath.functions.geo import turn_degrees
from glidepath.functions.numbers import round_half_away, sum_or_zero
from glidepath.models.holding import EVENT_KEY, event_minutes, is_holding
from glidepath.models.staging import is_near_airport
from glidepath.operators.rows import create_literal_df
from glidepath.operators.sequences import (
    Sessionizer,
    first_non_null,
    last_non_null,
    previous_non_null,
)
from glidepath.settings import DEFAULTS, Settings

# Staged columns needed to build sessions, in addition to the aircraft address and poll timestamp.
HOLD_INPUT_COLUMNS = (
    "latitude",
    "longitude",
    "distance_km",
    "on_ground",
    "baro_altitude",
    "altitude_band",
    "vertical_rate",
    "velocity_knots",
    "true_track",
)

_AIRCRAFT_KEY = ("icao24",)
_MEAN_COLUMN_ALIASES = {
    "latitude": "centre_latitude",
    "longitude": "centre_longitude",
    "baro_altitude": "avg_altitude_m",
}
_CLASS_COUNT_COLUMNS = dict(
    zip(
        HOLD_CLASSES,
        ("brief_holds", "standard_holds", "extended_holds", "significant_delays"),
    )
)


def build_hold_session_spec(
    settings: Settings = DEFAULTS,
    key: tuple[str, ...] = _AIRCRAFT_KEY,
    slab_seconds: int = utc.DAY,
) -> Sessionizer:
    """Return the `Sessionizer` that groups holding reports into sessions per aircraft or per track."""
    return Sessionizer(key, "poll_timestamp", settings.hold_gap_seconds, slab_seconds)


def build_partial_sessions(
    staged: DataFrame, sessionizer: Sessionizer, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build partial holding sessions within each time bucket of `sessionizer`, using only that bucket's reports."""
    heading = F.pmod(round_half_away(F.col("true_track")), 360).try_cast("bigint")
    reports = sessionizer.cut(
        filter_polled_reports(staged)
        .where(is_holding(settings))
        .withColumn("heading", heading)
    )
    return sessionizer.pieces(
        reports.withColumn(
            "turn",
            turn_degrees(
                previous_non_null("heading", sessionizer.in_piece), F.col("heading")
            ),
        ),
        F.count("*").alias("reports"),
        *(F.sum(name).alias(f"{name}_total") for name in _MEAN_COLUMN_ALIASES),
        sum_or_zero("turn").alias("turn"),
        first_non_null("heading", sessionizer.time).alias("first_heading"),
        last_non_null("heading", sessionizer.time).alias("last_heading"),
    )


def merge_partial_sessions(
    partial_sessions: DataFrame, sessionizer: Sessionizer, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge the `build_partial_sessions` output across time buckets and keep the sessions with enough reports."""
    boundary_turn = turn_degrees(
        previous_non_null("last_heading", sessionizer.in_run), F.col("first_heading")
    )
    minutes = F.floor((F.max("piece_end") - F.col("run_start")) / utc.MINUTE)
    net_turn = F.sum("turn") + sum_or_zero("turn_between")
    return sessionizer.merge(
        sessionizer.link(partial_sessions).withColumn("turn_between", boundary_turn),
        F.timestamp_seconds("run_start").alias("session_start"),
        F.timestamp_seconds(F.max("piece_end")).alias("session_end"),
        minutes.alias("duration_minutes"),
        F.sum("reports").alias("observation_count"),
        hold_class(minutes).alias("hold_classification"),
        *(
            (F.sum(f"{name}_total") / F.sum("reports")).alias(alias)
            for name, alias in _MEAN_COLUMN_ALIASES.items()
        ),
        net_turn.alias("net_turn_deg"),
        F.floor(F.abs(net_turn) / 360).alias("orbits"),
    ).where(F.col("observation_count") >= settings.min_holding_reports)


def build_holding_sessions(
    staged: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per continuous hold, with its centre and orbit count. Sessions can span midnight."""
    sessionizer = build_hold_session_spec(settings)
    return merge_partial_sessions(
        build_partial_sessions(staged, sessionizer, settings), sessionizer, settings
    )


def compute_hold_intervals(
    polls: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each session's `start` and `end` in epoch seconds, using only the key columns of the holding reports."""
    sessionizer = build_hold_session_spec(settings)
    intervals = sessionizer.merge(
        sessionizer.link(
            sessionizer.pieces(sessionizer.cut(polls), F.count("*").alias("reports"))
        ),
        F.min("piece_start").alias("start"),
        F.max("piece_end").alias("end"),
        F.sum("reports").alias("reports"),
    )
    return intervals.where(F.col("reports") >= settings.min_holding_reports)


def aggregate_holds_by_track(
    points: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute `hold_minutes` and `longest_hold` for each track with at least one hold.

    `points` is the output of `build_track_points` and must include `HOLD_INPUT_COLUMNS`.
    """
    sessionizer = build_hold_session_spec(settings, TRACK_KEY)
    sessions = merge_partial_sessions(
        build_partial_sessions(points, sessionizer, settings), sessionizer, settings
    )
    return sessions.groupBy(*TRACK_KEY).agg(
        F.sum("duration_minutes").alias("hold_minutes"),
        F.max("duration_minutes").alias("longest_hold"),
    )


def summarise_delays(staged: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Summarise delays per day: the percentage of aircraft that held, event counts by class and hold durations.

    Durations are whole minutes within a single day, so the exact median needs at most 1,440 counters per day.
    """
    minutes = F.col("minutes")
    has_hold = minutes.isNotNull()
    aircraft_seen = F.count_distinct("icao24")
    aircraft_held = F.count_distinct(F.when(has_hold, F.col("icao24")))
    return (
        staged.where(is_near_airport(settings))
        .groupBy(*EVENT_KEY)
        .agg(event_minutes(is_holding(settings), settings).alias("minutes"))
        .withColumn("hold_class", F.when(has_hold, hold_class(minutes)))
        .groupBy("ingested_date")
        .agg(
            aircraft_seen.alias("aircraft_seen"),
            aircraft_held.alias("aircraft_held"),
            (100 * aircraft_held / aircraft_seen).alias("pct_held"),
            *(
                F.count_if(F.col("hold_class") == label).alias(name)
                for label, name in _CLASS_COUNT_COLUMNS.items()
            ),
            sum_or_zero(minutes).alias("total_hold_minutes"),
            F.median(minutes).alias("median_hold_minutes"),
        )
    )


def sweep_thresholds(
    staged: DataFrame,
    ceilings_m: Sequence[int] = (3000, 4500),
    speed_limits_knots: Sequence[int] = (220, 250),
    radii_km: Sequence[int] = (60, 120),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Aggregate holding events by class for every combination of thresholds, in a single pass over the reports.

    Each ceiling is an exclusive upper bound and replaces the altitude band filter.
    """

    def meets_thresholds(ceiling: int, speed_limit: int, radius: int) -> Column:
        trial_settings = replace(
            settings,
            holding_bands=ALTITUDE_BANDS,
            holding_ceiling_m=ceiling,
            holding_speed_limit_knots=speed_limit,
            radius_km=radius,
        )
        return is_holding(trial_settings) & (F.col("baro_altitude") < ceiling)

    trials = list(product(ceilings_m, speed_limits_knots, radii_km))
    trial_metrics = (
        staged.where(
            meets_thresholds(max(ceilings_m), max(speed_limits_knots), max(radii_km))
        )
        .groupBy(*EVENT_KEY)
        .agg(
            F.array(
                *(event_minutes(meets_thresholds(*trial), settings) for trial in trials)
            ).alias("per_trial")
        )
        .select("icao24", F.posexplode("per_trial").alias("trial", "minutes"))
        .where("minutes IS NOT NULL")
        .groupBy("trial", hold_class(F.col("minutes")).alias("hold_classification"))
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("icao24").alias("unique_aircraft"),
            F.sum("minutes").alias("total_minutes"),
        )
    )
    param_grid = create_literal_df(
        staged.sparkSession,
        (
            (trial_id, *trial, label)
            for trial_id, trial in enumerate(trials)
            for label in HOLD_CLASSES
        ),
        "trial int, ceiling_m bigint, speed_limit_knots bigint, radius_km bigint, hold_classification string",
    )
    results = param_grid.join(
        trial_metrics, ["trial", "hold_classification"], "left"
    ).fillna(0)
    return results.select(*param_grid.columns[1:], *trial_metrics.columns[2:])
