"""Monthly rollups and day-over-day rank changes by country of origin."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glidepath.models.countries import AIRCRAFT_DAY_KEY
from glidepath.models.totals import compute_nearby_totals
from glidepath.settings import DEFAULTS, Settings

# Indexed by the grouping id of a cube over month and country.
GRAINS = ("month_country", "month", "country", "total")


def roll_up_by_month_and_country(
    staged: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute exact distinct counts of aircraft and days by month and country, with all subtotals.

    The cube replicates its input rows, so reports are pre-aggregated to one row per aircraft and day.
    """
    return (
        compute_nearby_totals(staged, AIRCRAFT_DAY_KEY, settings)
        .where("origin_country IS NOT NULL")
        .withColumn("month_start", F.trunc("ingested_date", "month"))
        .cube("month_start", "origin_country")
        .agg(
            F.get(F.lit(list(GRAINS)), F.grouping_id().cast("int")).alias("grain"),
            F.count_distinct("icao24").alias("unique_aircraft"),
            F.sum("reports").alias("total_observations"),
            F.count_distinct("ingested_date").alias("active_days"),
        )
        .select(
            "grain",
            "month_start",
            "origin_country",
            "unique_aircraft",
            "total_observations",
            "active_days",
        )
    )


def compute_rank_changes(distribution: DataFrame, top_n: int = 10) -> DataFrame:
    """Compare each day's `top_n` countries, including ties, with their rank and count on the previous calendar day."""
    country_window = Window.partitionBy("origin_country").orderBy("ingested_date")
    has_previous_day = F.lag("ingested_date").over(country_window) == F.date_sub(
        "ingested_date", 1
    )
    rank = F.col("country_rank_by_aircraft")
    aircraft_count = F.col("unique_aircraft")
    previous_rank = F.when(has_previous_day, F.lag(rank).over(country_window))
    previous_aircraft_count = F.when(
        has_previous_day, F.lag(aircraft_count).over(country_window)
    ).otherwise(0)
    return distribution.select(
        "ingested_date",
        "origin_country",
        aircraft_count,
        rank,
        previous_rank.alias("previous_rank"),
        (previous_rank - rank).alias("rank_gain"),
        (aircraft_count - previous_aircraft_count).alias("aircraft_change"),
    ).where(rank <= top_n)
