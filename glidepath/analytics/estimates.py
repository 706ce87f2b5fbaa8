"""Low-cost aggregations over the full history, using mergeable sketches and summaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glidepath.models.staging import is_near_airport
from glidepath.settings import DEFAULTS, Settings

# 2**14 registers take about 8 KB per day and give a standard error of 0.8%.
SKETCH_LOG_REGISTERS = 14

# The relative rank error of a percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def build_daily_sketches(staged: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the daily count of reports near the airport and a HyperLogLog sketch of their aircraft."""
    # Hash the address first: the sketch ignores empty strings, which count as an address here.
    sketch = F.hll_sketch_agg(F.xxhash64("icao24"), SKETCH_LOG_REGISTERS)
    nearby_reports = staged.where(is_near_airport(settings))
    return nearby_reports.groupBy("ingested_date").agg(
        F.count("*").alias("observation_count"), sketch.alias("sketch")
    )


def estimate_rolling_unique_aircraft(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct aircraft over rolling windows ending on each day, using only `build_daily_sketches` output."""
    age = F.col("age")
    return (
        sketches.withColumn("age", F.explode(F.lit(list(range(max(window_days))))))
        .groupBy(F.date_add("ingested_date", age).alias("ingested_date"))
        .agg(
            F.sum(F.when(age == 0, F.col("observation_count"))).alias(
                "observation_count"
            ),
            *(
                F.hll_sketch_estimate(
                    F.hll_union_agg(F.when(age < days, F.col("sketch")))
                ).alias(f"aircraft_{days}d")
                for days in window_days
            ),
        )
        .where("observation_count IS NOT NULL")
    )


def estimate_band_quantiles(
    staged: DataFrame,
    measures: Sequence[str] = ("velocity_knots", "distance_km"),
    percentiles: Sequence[int] = (5, 50, 95, 99),
) -> DataFrame:
    """Estimate percentiles of each measure per altitude band, using one quantile summary per band and measure."""
    estimates = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    estimates_by_percentile = F.map_from_arrays(
        F.lit(list(percentiles)).cast("array<bigint>"), "estimates"
    )
    return (
        staged.unpivot("altitude_band", list(measures), "measure", "value")
        .where("value IS NOT NULL")
        .groupBy("altitude_band", "measure")
        .agg(F.count("*").alias("value_count"), estimates.alias("estimates"))
        .select("*", F.explode(estimates_by_percentile).alias("percentile", "estimate"))
        .select("altitude_band", "measure", "percentile", "value_count", "estimate")
    )


def find_frequent_addresses(raw: DataFrame, share_denominator: int = 200) -> DataFrame:
    """Find heavy hitters: addresses with at least 1 / `share_denominator` of the raw rows that have an `icao24`.

    Partial aggregation shuffles one counter per address and task. That is as cheap as a sketch, so counts are exact.
    """
    counts = (
        raw.where("icao24 IS NOT NULL")
        .groupBy("icao24")
        .agg(F.count("*").alias("estimated_rows"))
    )
    with_total = counts.withColumn(
        "total_rows", counts.select(F.sum("estimated_rows")).scalar()
    )
    return with_total.where(
        F.col("estimated_rows") * share_denominator >= F.col("total_rows")
    )
