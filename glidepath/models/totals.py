"""Partial aggregates of the reports near the airport, from which the daily result tables are derived.

Totals roll up exactly, so re-aggregating fine-grained totals gives the same tables as aggregating the reports.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glidepath.functions import utc
from glidepath.functions.numbers import mean_of_millionths, sum_millionths
from glidepath.models.staging import abs_vertical_rate, is_near_airport
from glidepath.settings import DEFAULTS, Settings

BANDS_WITH_SHARE = ("approach_departure", "cruise", "ground")

# Measurements to average, mapped to the number of decimal places in each mean.
_MEAN_DECIMALS = {
    "baro_altitude": 1,
    "velocity_knots": 1,
    "distance_km": 2,
    "abs_vertical_rate": 3,
}


@cache
def _derived_columns() -> dict[str, Column]:
    return {
        "traffic_hour": utc.floor_to("ingested_at", utc.HOUR),
        "abs_vertical_rate": abs_vertical_rate(),
    }


@cache
def _total_aggregates() -> tuple[Column, ...]:
    return (
        F.count("*").alias("reports"),
        F.count_if("on_ground").alias("on_ground"),
        F.count_if(~F.col("on_ground")).alias("airborne"),
        F.min("distance_km").alias("min_distance_km"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        *(sum_millionths(name).alias(f"{name}_total") for name in _MEAN_DECIMALS),
        *(F.count(name).alias(f"{name}_count") for name in _MEAN_DECIMALS),
        *(
            F.count_if(F.col("altitude_band") == band).alias(band)
            for band in BANDS_WITH_SHARE
        ),
    )


def compute_nearby_totals(
    staged: DataFrame, group_cols: Sequence[str], settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate reports near the airport by `group_cols`, which may include staged columns and `traffic_hour`."""
    return (
        staged.where(is_near_airport(settings))
        .withColumns(_derived_columns())
        .groupBy(*group_cols)
        .agg(*_total_aggregates())
    )


@cache
def mean_from_totals(measurement: str) -> Column:
    """Return an aggregate over totals for a measurement's rounded mean, which is null if no report has a value."""
    return mean_of_millionths(
        F.sum(f"{measurement}_total"),
        F.sum(f"{measurement}_count"),
        _MEAN_DECIMALS[measurement],
    )
