"""Airspace usage: heat maps, vertical profiles and holding zones."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glidepath.functions.aviation import vertical_trend
from glidepath.models.holding import is_holding
from glidepath.models.staging import is_near_airport
from glidepath.operators.components import with_components
from glidepath.operators.percentiles import compute_exact_percentiles
from glidepath.settings import DEFAULTS, Settings
from glidepath.storage.scratch import checkpoint

ZOOM_LEVELS = (4, 16, 64)
ALTITUDE_PERCENTILES = {"altitude_p10": 0.1, "altitude_p50": 0.5, "altitude_p90": 0.9}


def _grid_cell_columns(cells_per_degree: int) -> list[Column]:
    return [
        F.floor(F.col("latitude") * cells_per_degree).alias("cell_y"),
        F.floor(F.col("longitude") * cells_per_degree).alias("cell_x"),
    ]


def build_density_grid(
    staged: DataFrame, levels: Sequence[int] = ZOOM_LEVELS
) -> DataFrame:
    """Build heat-map cells at each zoom level, given in cells per degree. Coarser levels roll up from the finest."""
    finest_level = max(levels)
    if any(finest_level % level for level in levels):
        raise ValueError(f"each of {levels} must divide the finest")
    scaled_coords = [
        F.floor(F.col(axis) * F.col("cells_per_degree") / finest_level).alias(axis)
        for axis in ("cell_y", "cell_x")
    ]
    return (
        staged.groupBy(*_grid_cell_columns(finest_level), "icao24")
        .agg(
            F.count("*").alias("reports"),
            F.count_if("on_ground").alias("on_ground"),
            F.sum("baro_altitude").alias("altitude_total"),
            F.count("baro_altitude").alias("altitudes"),
        )
        .withColumn(
            "cells_per_degree", F.explode(F.lit(list(levels)).cast("array<bigint>"))
        )
        .groupBy("cells_per_degree", *scaled_coords)
        .agg(
            F.sum("reports").alias("observation_count"),
            F.count_distinct("icao24").alias("unique_aircraft"),
            F.sum("on_ground").alias("ground_observations"),
            F.try_divide(F.sum("altitude_total"), F.sum("altitudes")).alias(
                "avg_altitude_m"
            ),
        )
    )


def compute_altitude_profile(
    staged: DataFrame, ring_km: int = 10, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute exact altitude percentiles per distance ring around the airport for climbs, descents and level flight."""
    max_ring_index = -(-settings.radius_km // ring_km) - 1
    ring = (
        F.least(F.floor(F.col("distance_km") / ring_km), F.lit(int(max_ring_index)))
        * ring_km
    )
    counts = (
        staged.where(
            ~F.col("on_ground")
            & F.isnotnull("baro_altitude")
            & is_near_airport(settings)
        )
        .groupBy(
            ring.alias("ring_km"),
            vertical_trend(F.col("vertical_rate")).alias("vertical_trend"),
            "baro_altitude",
        )
        .agg(
            F.count("*").alias("count"),
            F.sum("velocity_knots").alias("speed_total"),
            F.count("velocity_knots").alias("speeds"),
        )
    )
    return compute_exact_percentiles(
        counts, ["ring_km", "vertical_trend"], "baro_altitude", ALTITUDE_PERCENTILES
    ).select(
        "ring_km",
        "vertical_trend",
        F.col("count").alias("observation_count"),
        *ALTITUDE_PERCENTILES,
        F.try_divide("speed_total", "speeds").alias("avg_velocity_knots"),
    )


def find_holding_zones(
    staged: DataFrame,
    cells_per_degree: int = 64,
    min_reports: int = 3,
    share_denominator: int = 1000,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Cluster cells with many holding reports into zones: connected components of cells sharing a side or corner.

    A dense cell has at least `min_reports` reports and at least 1 / `share_denominator` of all holding reports, so
    there are at most `share_denominator` dense cells. A zone is identified by its southernmost cell, with ties
    broken by the westernmost.
    """
    report_count = F.col("observation_count")
    holding_reports = staged.where(is_holding(settings))
    cells = checkpoint(
        holding_reports.groupBy(*_grid_cell_columns(cells_per_degree)).agg(
            F.count("*").alias("observation_count")
        )
    )
    total_reports = cells.select(F.sum(report_count)).scalar()

    row_stride = 360 * cells_per_degree + 2
    dense_cells = cells.where(
        (report_count >= min_reports)
        & (report_count * share_denominator >= total_reports)
    ).withColumn("cell", F.col("cell_y") * row_stride + F.col("cell_x"))
    forward_neighbours = F.array(
        *(
            F.col("cell") + offset
            for offset in (1, row_stride - 1, row_stride, row_stride + 1)
        )
    )
    edges = dense_cells.select(
        F.col("cell").alias("source"), F.explode(forward_neighbours).alias("target")
    ).join(dense_cells.select(F.col("cell").alias("target")), "target")
    zone_window = Window.partitionBy("component")
    return with_components(dense_cells, "cell", edges).select(
        "cell_y",
        "cell_x",
        report_count,
        F.min_by("cell_y", "cell").over(zone_window).alias("zone_y"),
        F.min_by("cell_x", "cell").over(zone_window).alias("zone_x"),
        F.count("*").over(zone_window).alias("zone_cells"),
        F.sum(report_count).over(zone_window).alias("zone_observations"),
    )
