"""Detect close approaches between pairs of airborne aircraft."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glidepath.analytics.tracks import km_between, filter_polled_reports
from glidepath.functions.geo import EARTH_RADIUS_KM
from glidepath.functions.numbers import non_finite_to_null, round_half_away
from glidepath.operators.sequences import Sessionizer
from glidepath.storage.scratch import materialise

# Defaults: 3 nautical miles horizontally, about 1,000 ft vertically, and the maximum gap within an encounter.
SEPARATION_KM = 5.556
SEPARATION_HEIGHT_M = 300
ENCOUNTER_GAP_SECONDS = 300

# Cell width as a multiple of the separation threshold. At this width, each report is replicated to about three cells.
_CELL_WIDTH_FACTOR = 6
_CELL_COLUMNS = ("cell_x", "cell_y", "cell_z", "cell_height")
_PAIR_KEY = ("icao24_a", "icao24_b")


def _scaled_coordinates(separation_km: float, height_m: float) -> list[Column]:
    """Return a report's Cartesian coordinates and altitude, scaled by the separation thresholds.

    Unlike latitude and longitude, these need no special handling at the poles or the antimeridian.
    """
    latitude = F.radians("report.latitude")
    longitude = F.radians("report.longitude")
    unit_vector = (
        F.cos(latitude) * F.cos(longitude),
        F.cos(latitude) * F.sin(longitude),
        F.sin(latitude),
    )
    # Pad the threshold by one metre to allow for distance rounding.
    return [
        *(axis * EARTH_RADIUS_KM / (separation_km + 0.001) for axis in unit_vector),
        F.col("report.height") / height_m,
    ]


def find_close_pairs(
    staged_df: DataFrame, separation_km: float, height_m: float
) -> DataFrame:
    """Return pairs of airborne aircraft that are within both separation thresholds in the same poll.

    The self-join is keyed on poll and grid cell, so its cost scales with the number of nearby pairs rather than
    quadratically with poll size. Both sides read a materialised table, which lets adaptive query execution
    split skewed cells.
    """
    height = round_half_away(F.col("baro_altitude")).alias("height")
    airborne_df = filter_polled_reports(staged_df).where(
        ~F.col("on_ground") & non_finite_to_null(F.col("baro_altitude")).isNotNull()
    )
    report = F.struct("icao24", "latitude", "longitude", height).alias("report")
    reports_df = materialise(airborne_df.select("poll_timestamp", report))
    binned_df = replicated_df = reports_df
    for name, coordinate in zip(
        _CELL_COLUMNS, _scaled_coordinates(separation_km, height_m)
    ):
        min_cell, cell, max_cell = (
            F.floor((coordinate + offset) / _CELL_WIDTH_FACTOR) for offset in (-1, 0, 1)
        )
        binned_df = binned_df.withColumn(name, cell)
        replicated_df = replicated_df.withColumn(
            name, F.explode(F.sequence(min_cell, max_cell))
        )
    a, b = F.col("a"), F.col("b")
    return (
        binned_df.withColumnRenamed("report", "a")
        .join(
            replicated_df.withColumnRenamed("report", "b"),
            ["poll_timestamp", *_CELL_COLUMNS],
        )
        .where(
            (a["icao24"] < b["icao24"]) & (F.abs(a["height"] - b["height"]) < height_m)
        )
        .select(
            a["icao24"].alias("icao24_a"),
            b["icao24"].alias("icao24_b"),
            "poll_timestamp",
            round_half_away(km_between(a, b), 3).alias("separation_km"),
            F.abs(a["height"] - b["height"])
            .cast("bigint")
            .alias("height_difference_m"),
        )
        .where(F.col("separation_km") < separation_km)
    )


def find_close_approaches(
    staged_df: DataFrame,
    separation_km: float = SEPARATION_KM,
    height_m: float = SEPARATION_HEIGHT_M,
    gap_seconds: int = ENCOUNTER_GAP_SECONDS,
) -> DataFrame:
    """Sessionize close pairs into one row per encounter, including the poll with the minimum separation."""
    sessionizer = Sessionizer(_PAIR_KEY, "poll_timestamp", gap_seconds)
    partial_sessions_df = sessionizer.pieces(
        sessionizer.cut(find_close_pairs(staged_df, separation_km, height_m)),
        F.count("*").alias("polls"),
        F.min(F.struct("separation_km", "poll_timestamp", "height_difference_m")).alias(
            "closest"
        ),
    )
    closest = F.min("closest")
    return sessionizer.merge(
        sessionizer.link(partial_sessions_df),
        F.timestamp_seconds("run_start").alias("encounter_start"),
        F.timestamp_seconds(F.max("piece_end")).alias("encounter_end"),
        F.sum("polls").alias("poll_count"),
        F.timestamp_seconds(closest["poll_timestamp"]).alias("closest_at"),
        closest["separation_km"].alias("separation_km"),
        closest["height_difference_m"].alias("height_difference_m"),
    )
