"""Exact percentiles for arbitrarily large groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glidepath.storage.scratch import materialise


def compute_exact_percentiles(
    value_counts: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
) -> DataFrame:
    """Compute each group's percentiles by linear interpolation at `fraction * (count - 1)` in its sorted values.

    `value_counts` has one row per group and value, both non-null, with the `count` of that value. The result has
    the group columns, one column per fraction, and the group's sums of `count` and of any additional columns.

    Spark's built-in `percentile` collects all of a group's values in one task. This range-partitions them
    instead, and ranks only the few partitions that contain a required position.
    """
    sum_cols = [
        name for name in value_counts.columns if name not in (*group_cols, value_col)
    ]
    partitioned = materialise(
        value_counts.repartitionByRange(*group_cols, value_col).withColumn(
            "_range", F.spark_partition_id()
        )
    )

    def percentile_position(fraction: float, group_size: Column) -> Column:
        return (group_size - 1) * float(fraction)

    def contains_index(start: Column, length: Column, index: Column) -> Column:
        return (start <= index) & (index < start + length)

    group_window = Window.partitionBy(*group_cols)
    range_totals = partitioned.groupBy(*group_cols, "_range").agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    range_extents = range_totals.select(
        *group_cols,
        "_range",
        (F.sum("count").over(group_window.orderBy("_range")) - F.col("count")).alias(
            "_offset"
        ),
        F.col("count").alias("_length"),
        F.struct(
            *(F.sum(name).over(group_window).alias(name) for name in sum_cols)
        ).alias("_sums"),
    )
    group_size = F.col("_sums.count")
    target_indices = F.array(
        *(
            round_fn(percentile_position(fraction, group_size))
            for fraction in fractions.values()
            for round_fn in (F.floor, F.ceil)
        )
    )
    target_ranges = range_extents.where(
        F.exists(
            target_indices,
            lambda index: contains_index(F.col("_offset"), F.col("_length"), index),
        )
    )

    range_window = Window.partitionBy(*group_cols, "_range").orderBy(value_col)
    ranked = partitioned.join(
        materialise(target_ranges), [*group_cols, "_range"]
    ).withColumn(
        "_first", F.col("_offset") + F.sum("count").over(range_window) - F.col("count")
    )

    def interpolate(fraction: float) -> Column:
        position = percentile_position(fraction, group_size)
        lower, upper = (
            F.max(
                F.when(
                    contains_index(F.col("_first"), F.col("count"), index),
                    F.col(value_col),
                )
            )
            for index in (F.floor(position), F.ceil(position))
        )
        weight = F.max(position - F.floor(position))
        return F.when(lower == upper, lower).otherwise(
            lower * (1 - weight) + upper * weight
        )

    return ranked.groupBy(*group_cols).agg(
        *(F.max(f"_sums.{name}").alias(name) for name in sum_cols),
        *(interpolate(fraction).alias(name) for name, fraction in fractions.items()),
    )
