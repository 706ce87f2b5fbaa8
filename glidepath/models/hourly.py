"""Hourly traffic near the airport."""

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glidepath.functions import utc
from glidepath.functions.aviation import traffic_period
from glidepath.functions.numbers import percent
from glidepath.models.totals import (
    BANDS_WITH_SHARE,
    mean_from_totals,
    compute_nearby_totals,
)
from glidepath.settings import DEFAULTS, Settings

MOVING_AVERAGE = "rolling_5h_avg_aircraft"


@cache
def _hourly_aggregates() -> tuple[Column, ...]:
    hour = utc.hour_of("traffic_hour")
    return (
        utc.date_of("traffic_hour").alias("ingested_date"),
        hour.alias("hour_utc"),
        utc.weekday_of("traffic_hour").alias("day_of_week"),
        F.count_distinct("icao24").alias("unique_aircraft_count"),
        F.sum("reports").alias("total_observations"),
        F.sum("on_ground").alias("ground_aircraft_count"),
        F.sum("airborne").alias("airborne_aircraft_count"),
        mean_from_totals("baro_altitude").alias("avg_baro_altitude_m"),
        mean_from_totals("velocity_knots").alias("avg_velocity_knots"),
        mean_from_totals("distance_km").alias("avg_distance_km"),
        F.min("min_distance_km").alias("min_distance_km"),
        F.count_distinct("origin_country").alias("unique_countries_count"),
        *(
            percent(F.sum(band), F.sum("reports"), 1).alias(f"pct_{band}")
            for band in BANDS_WITH_SHARE
        ),
        traffic_period(hour).alias("traffic_period"),
    )


def metrics_from_totals(totals: DataFrame) -> DataFrame:
    """Compute the hourly metrics from totals grouped by hour, aircraft and country, or a finer-grained key."""
    return totals.groupBy("traffic_hour").agg(*_hourly_aggregates())


def compute_hourly_metrics(
    staged: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute counts, means and percentages for each UTC hour with traffic.

    Each hour depends only on its own reports. Reports are pre-aggregated per aircraft, so the two exact
    distinct counts expand those totals rather than every report row.
    """
    return metrics_from_totals(
        compute_nearby_totals(
            staged, ("traffic_hour", "icao24", "origin_country"), settings
        )
    )


def with_moving_average(metrics: DataFrame) -> DataFrame:
    """Add a centred five-row moving average of the aircraft count, partitioned by weekday.

    The frame is row-based rather than time-based, so it spans hours without traffic and crosses week
    boundaries. Each window partition grows by at most 24 rows a week, regardless of traffic volume.
    """
    window = (
        Window.partitionBy("day_of_week").orderBy("traffic_hour").rowsBetween(-2, 2)
    )
    return metrics.withColumn(
        MOVING_AVERAGE, F.avg("unique_aircraft_count").over(window)
    )


def hourly_traffic(staged: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build the hourly result table from the hourly metrics and their moving average."""
    return with_moving_average(compute_hourly_metrics(staged, settings))
