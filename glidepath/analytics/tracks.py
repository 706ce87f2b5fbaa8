"""Sessionize aircraft reports into tracks and compute the legs between consecutive positions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glidepath.functions import utc
from glidepath.functions.geo import great_circle_km
from glidepath.functions.numbers import round_half_away, sum_or_zero
from glidepath.operators.polylines import simplify
from glidepath.operators.sequences import (
    Sessionizer,
    first_non_null,
    last_non_null,
    with_previous,
)
from glidepath.settings import DEFAULTS, Settings

TRACK_KEY = ("icao24", "track_start")

# Upper bound on airliner ground speed, in m/s.
MAX_PLAUSIBLE_SPEED = 400

# About 500 m on the ground.
MAP_TOLERANCE_DEGREES = 0.00455


def filter_polled_reports(staged_df: DataFrame) -> DataFrame:
    """Return reports with a non-null poll time. Staging guarantees at most one per aircraft per second."""
    return staged_df.where("polled_at_ts IS NOT NULL")


def _build_track_session_spec(settings: Settings) -> Sessionizer:
    return Sessionizer(("icao24",), "poll_timestamp", settings.track_gap_seconds)


def position_struct() -> Column:
    """Return a struct of the `latitude` and `longitude` columns."""
    return F.struct("latitude", "longitude")


def km_between(start: Column, end: Column) -> Column:
    """Return the unrounded great-circle distance in km between two position structs."""
    return great_circle_km(
        start["latitude"], start["longitude"], end["latitude"], end["longitude"]
    )


def with_legs(
    staged_df: DataFrame, lag_columns: Sequence[str] = (), settings: Settings = DEFAULTS
) -> DataFrame:
    """Add `leg_seconds`, `leg_km` and `climb_m` to each polled report, relative to the previous one in its track.

    The `previous` struct includes that report's `lag_columns`. All four columns are null at the start of a track.
    """
    columns = ("poll_timestamp", "latitude", "longitude", "baro_altitude", *lag_columns)
    lagged_df = with_previous(
        filter_polled_reports(staged_df),
        ["icao24"],
        "poll_timestamp",
        settings.track_gap_seconds,
        columns,
    )
    return lagged_df.withColumns(
        {
            "leg_seconds": F.col("poll_timestamp") - F.col("previous.poll_timestamp"),
            "leg_km": km_between(F.col("previous"), position_struct()),
            "climb_m": F.col("baro_altitude") - F.col("previous.baro_altitude"),
        }
    )


def compute_leg_metrics(
    staged_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the duration, distance and altitude change between consecutive reports in each track."""
    reports_df = with_legs(staged_df, ["polled_at_ts", "altitude_band"], settings)
    return reports_df.where("previous IS NOT NULL").select(
        "icao24",
        F.col("previous.polled_at_ts").alias("leg_start"),
        F.col("polled_at_ts").alias("leg_end"),
        "leg_seconds",
        round_half_away(F.col("leg_km"), 3).alias("leg_km"),
        F.col("previous.altitude_band").alias("from_band"),
        F.col("altitude_band").alias("to_band"),
        "climb_m",
    )


def find_position_jumps(
    legs_df: DataFrame, max_speed: int = MAX_PLAUSIBLE_SPEED
) -> DataFrame:
    """Return one row per ICAO address and UTC date with at least one leg faster than `max_speed` (m/s).

    These jumps suggest an address shared by several aircraft, or bad position data.
    """
    is_jump = F.rint(F.col("leg_km") * 1000) > F.col("leg_seconds") * max_speed
    return (
        legs_df.groupBy("icao24", utc.date_of("leg_end").alias("leg_date"))
        .agg(
            F.count("*").alias("leg_count"),
            F.count_if(is_jump).alias("jump_count"),
            F.max(F.when(is_jump, F.col("leg_km"))).alias("longest_jump_km"),
            F.min(F.when(is_jump, F.col("leg_end"))).alias("first_jump_at"),
        )
        .where("jump_count > 0")
        .withColumn("jump_share", F.col("jump_count") / F.col("leg_count"))
    )


def classify_track(starts_on_ground: Column, ends_on_ground: Column) -> Column:
    """Classify a track by its first and last reported on-ground flags."""
    return (
        F.when(
            starts_on_ground, F.when(ends_on_ground, "ground").otherwise("departure")
        )
        .when(
            ~starts_on_ground, F.when(ends_on_ground, "arrival").otherwise("airborne")
        )
        .otherwise("unknown")
    )


def summarise_tracks(staged_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per track. A track ends at an inactivity gap and can span midnight and callsign changes."""
    sessionizer = _build_track_session_spec(settings)
    points_df = sessionizer.cut(filter_polled_reports(staged_df)).withColumn(
        "previous", F.lag(position_struct()).over(sessionizer.in_piece)
    )
    partial_sessions_df = sessionizer.pieces(
        points_df,
        F.count("*").alias("points"),
        first_non_null("callsign_clean", sessionizer.time).alias("callsign"),
        sum_or_zero(km_between(F.col("previous"), position_struct())).alias("km"),
        F.min("distance_km").alias("nearest"),
        F.max("baro_altitude").alias("highest"),
        first_non_null("on_ground", sessionizer.time).alias("starts_on_ground"),
        last_non_null("on_ground", sessionizer.time).alias("ends_on_ground"),
        F.min_by(position_struct(), sessionizer.time).alias("entry"),
        F.max_by(position_struct(), sessionizer.time).alias("exit"),
    )
    kind = classify_track(
        first_non_null("starts_on_ground", "piece_start"),
        last_non_null("ends_on_ground", "piece_start"),
    )
    return sessionizer.merge(
        sessionizer.link(partial_sessions_df).withColumn(
            "previous", F.lag("exit").over(sessionizer.in_run)
        ),
        F.timestamp_seconds("run_start").alias("track_start"),
        F.timestamp_seconds(F.max("piece_end")).alias("track_end"),
        F.sum("points").alias("point_count"),
        first_non_null("callsign", "piece_start").alias("callsign"),
        (
            F.sum("km") + sum_or_zero(km_between(F.col("previous"), F.col("entry")))
        ).alias("length_km"),
        F.min("nearest").alias("min_distance_km"),
        F.max("highest").alias("max_altitude_m"),
        kind.alias("kind"),
    )


def build_track_points(
    staged_df: DataFrame, columns: Sequence[str], settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the poll time and `columns` of each polled report, labelled with `track_start` and `point_index`."""
    points_df = _build_track_session_spec(settings).label(
        filter_polled_reports(staged_df).select("icao24", "poll_timestamp", *columns)
    )
    return points_df.select(
        "icao24",
        F.timestamp_seconds("run_start").alias("track_start"),
        F.col("run_index").alias("point_index"),
        "poll_timestamp",
        F.timestamp_seconds("poll_timestamp").alias("polled_at_ts"),
        *columns,
    )


def simplify_tracks(
    staged_df: DataFrame,
    tolerance: float = MAP_TOLERANCE_DEGREES,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Simplify each track's polyline for map rendering. `tolerance` is a planar distance in degrees."""
    points_df = build_track_points(staged_df, ["latitude", "longitude"], settings).drop(
        "poll_timestamp"
    )
    simplified_df = simplify(points_df, TRACK_KEY, "longitude", "latitude", tolerance)
    return simplified_df.select(
        "icao24", "polled_at_ts", "track_start", "point_index", "latitude", "longitude"
    )
