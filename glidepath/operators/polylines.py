"""Douglas-Peucker simplification for polylines of any length."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glidepath.operators.rows import not_matching, union_by_name
from glidepath.operators.workers import register_pickle_by_value
from glidepath.storage.scratch import materialise

register_pickle_by_value(__name__)

POINTS_PER_TASK = 250_000

# Distances are quantised to this resolution so that floating-point error cannot break ties between equidistant points.
_RESOLUTION = 1e-11


def _douglas_peucker_mask(
    x: np.ndarray, y: np.ndarray, offsets: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of the points to keep in concatenated polylines. Each iteration splits all pending segments."""
    keep_mask = np.zeros(len(x), bool)
    first, last = offsets[:-1], offsets[1:] - 1
    keep_mask[first] = keep_mask[last] = True
    while (has_interior := last - first > 1).any():
        first = first[has_interior]
        last = last[has_interior]
        sizes = last - first - 1
        segment_offsets = np.cumsum(sizes) - sizes
        a = np.repeat(first, sizes)
        b = np.repeat(last, sizes)
        interior = np.arange(sizes.sum()) - np.repeat(segment_offsets, sizes) + a + 1

        dx = x[b] - x[a]
        dy = y[b] - y[a]
        px = x[interior] - x[a]
        py = y[interior] - y[a]
        squared_length = dx * dx + dy * dy
        projection = np.clip(
            (px * dx + py * dy) / np.where(squared_length > 0, squared_length, 1), 0, 1
        )
        distances = np.rint(
            np.hypot(px - projection * dx, py - projection * dy) / _RESOLUTION
        )

        max_distances = np.maximum.reduceat(distances, segment_offsets)
        farthest = np.minimum.reduceat(
            np.where(distances == np.repeat(max_distances, sizes), interior, len(x)),
            segment_offsets,
        )
        should_split = max_distances > round(tolerance / _RESOLUTION)
        keep_mask[farthest[should_split]] = True
        first = np.append(first[should_split], farthest[should_split])
        last = np.append(farthest[should_split], last[should_split])
    return keep_mask


def _quantised_segment_distance(x: str, y: str) -> Column:
    """Return a row's distance to the segment from `_a` to `_b`, quantised as in `_douglas_peucker_mask`."""
    dx, dy = (F.col(f"_b.{axis}") - F.col(f"_a.{axis}") for axis in (x, y))
    px, py = (F.col(axis) - F.col(f"_a.{axis}") for axis in (x, y))
    projection = F.least(
        F.greatest(F.try_divide(px * dx + py * dy, dx * dx + dy * dy), F.lit(0.0)),
        F.lit(1.0),
    )
    return F.rint(F.hypot(px - projection * dx, py - projection * dy) / _RESOLUTION)


def _split_once(
    spans: DataFrame, line_key: Sequence[str], x: str, y: str, tolerance: float
) -> DataFrame:
    """Split each span at its farthest point, or reduce it to its endpoints, using only aggregations and joins."""
    span_key = [*line_key, "_first"]
    index, first, last, farthest = (
        F.col(name) for name in ("point_index", "_first", "_last", "_farthest")
    )
    is_endpoint = index.isin(first, last)
    endpoints = spans.where(is_endpoint).groupBy(*span_key)
    with_distances = spans.join(
        materialise(
            endpoints.agg(
                F.min_by(F.struct(x, y), index).alias("_a"),
                F.max_by(F.struct(x, y), index).alias("_b"),
            )
        ),
        span_key,
    ).withColumn("_steps", _quantised_segment_distance(x, y))
    out_of_tolerance = with_distances.where(
        F.col("_steps") > round(tolerance / _RESOLUTION)
    )
    split_points = materialise(
        out_of_tolerance.groupBy(*span_key).agg(
            F.max_by(index, F.struct("_steps", -index)).alias("_farthest")
        )
    )

    def build_subspan(
        condition: Column, start: Column, end: Column, size: Column
    ) -> Column:
        return F.when(
            condition,
            F.struct(start.alias("_first"), end.alias("_last"), size.alias("_size")),
        )

    subspans = F.array(
        build_subspan(index <= farthest, first, farthest, farthest - first + 1),
        build_subspan(index >= farthest, farthest, last, last - farthest + 1),
        build_subspan(
            farthest.isNull() & is_endpoint, first, last, F.lit(2).cast("bigint")
        ),
    )
    payload_cols = spans.drop("_first", "_last", "_size").columns
    return spans.join(split_points, span_key, "left").select(
        *payload_cols, F.inline(F.array_compact(subspans))
    )


def _split_into_spans(
    points: DataFrame,
    line_key: Sequence[str],
    x: str,
    y: str,
    tolerance: float,
    points_per_task: int,
) -> DataFrame:
    """Return the candidate points in spans that each fit in one task, keyed by the index of their `_first` point."""
    initial_spans = points.withColumn("_first", F.lit(0).cast("bigint"))
    overflow_points = points.where(F.col("point_index") >= points_per_task)
    if overflow_points.isEmpty():
        return initial_spans

    long_lines = materialise(
        overflow_points.groupBy(*line_key).agg(F.max("point_index").alias("_last"))
    )
    final_spans = [not_matching(initial_spans, long_lines, line_key)]
    oversized_spans = initial_spans.join(long_lines, list(line_key))
    fits_in_task = F.col("_size") <= points_per_task
    while not oversized_spans.isEmpty():
        spans = materialise(_split_once(oversized_spans, line_key, x, y, tolerance))
        final_spans.append(spans.where(fits_in_task))
        oversized_spans = spans.where(~fits_in_task)
    return union_by_name(final_spans)


def simplify(
    points: DataFrame,
    line_key: Sequence[str],
    x: str,
    y: str,
    tolerance: float,
    points_per_task: int = POINTS_PER_TASK,
) -> DataFrame:
    """Simplify each polyline so that every dropped point is within `tolerance` of the simplified line.

    `points` must have a zero-based `point_index` and is read more than once. Ties between equidistant points
    go to the earliest. A polyline too long for one task is split across the cluster until each span fits,
    which does not change the result.
    """
    if points_per_task < 2:
        raise ValueError("a task must take both ends of a span")

    @F.arrow_udf("array<boolean>")
    def compute_keep_mask(xs: pa.Array, ys: pa.Array) -> pa.Array:
        offsets = np.append(0, np.cumsum(xs.value_lengths()))
        keep_mask = _douglas_peucker_mask(
            xs.flatten().to_numpy(), ys.flatten().to_numpy(), offsets, tolerance
        )
        return pa.ListArray.from_arrays(offsets, keep_mask)

    payload_cols = points.drop(*line_key, "point_index").columns
    return (
        _split_into_spans(points, line_key, x, y, tolerance, points_per_task)
        .groupBy(*line_key, "_first")
        .agg(
            F.sort_array(F.collect_list(F.struct("point_index", *payload_cols))).alias(
                "_points"
            )
        )
        .withColumn("_kept", compute_keep_mask(f"_points.{x}", f"_points.{y}"))
        .select(
            *line_key,
            "_first",
            F.inline(F.filter("_points", lambda _, position: F.col("_kept")[position])),
        )
        # Deduplicate boundary points: each span starts with the last point of the previous span.
        .where("point_index > _first OR _first = 0")
        .select(*points.columns)
    )
