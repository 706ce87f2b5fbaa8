"""Daily traffic near the airport by country of origin."""

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glidepath.functions.numbers import percent
from glidepath.models.totals import mean_from_totals, compute_nearby_totals
from glidepath.settings import DEFAULTS, Settings

AIRCRAFT_DAY_KEY = ("ingested_date", "origin_country", "icao24")


@cache
def _country_aggregates() -> tuple[Column, ...]:
    return (
        F.count_distinct("icao24").alias("unique_aircraft"),
        F.sum("reports").alias("total_observations"),
        mean_from_totals("baro_altitude").alias("avg_altitude_m"),
        mean_from_totals("velocity_knots").alias("avg_velocity_knots"),
        mean_from_totals("distance_km").alias("avg_distance_km"),
        F.sum("on_ground").alias("ground_observations"),
        F.sum("airborne").alias("airborne_observations"),
    )


@cache
def _ranking_columns() -> tuple[Column, ...]:
    day_window = Window.partitionBy("ingested_date")
    aircraft_count = F.col("unique_aircraft")
    return (
        F.rank()
        .over(day_window.orderBy(aircraft_count.desc()))
        .cast("bigint")
        .alias("country_rank_by_aircraft"),
        percent(aircraft_count, F.sum(aircraft_count).over(day_window), 2).alias(
            "pct_of_daily_traffic"
        ),
    )


def distribution_from_totals(totals: DataFrame) -> DataFrame:
    """Compute `country_distribution` from totals grouped by `AIRCRAFT_DAY_KEY` or a finer-grained key."""
    with_country = totals.where("origin_country IS NOT NULL")
    return (
        with_country.groupBy("ingested_date", "origin_country")
        .agg(*_country_aggregates())
        .select("*", *_ranking_columns())
    )


def country_distribution(staged: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per day and country, with its rank and its share of that day's aircraft.

    An empty string counts as a country.
    """
    return distribution_from_totals(
        compute_nearby_totals(staged, AIRCRAFT_DAY_KEY, settings)
    )
