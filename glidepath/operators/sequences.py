"""Window operations on per-key time series that avoid sending a key's full history to a single task.

The time column holds whole seconds, with at most one row per key and second. Each series is split into time
buckets (`slab`) of one UTC day, which bounds the window partition size. Bucket boundaries are handled either
by replicating a small overlap or by a second pass over two rows per key and day.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from glidepath.functions.utc import DAY
from glidepath.storage.scratch import materialise


def first_non_null(column: str, order_by: str) -> Column:
    """Return an aggregate expression for the earliest non-null value."""
    return F.min_by(column, F.when(F.isnotnull(column), F.col(order_by)))


def last_non_null(column: str, order_by: str) -> Column:
    """Return an aggregate expression for the latest non-null value."""
    return F.max_by(column, F.when(F.isnotnull(column), F.col(order_by)))


def previous_non_null(column: str, window: WindowSpec) -> Column:
    """Return the last non-null value before the current row in the window."""
    return F.last(column, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_neighbour(
    df: DataFrame,
    key: Sequence[str],
    time_expr: Column,
    reach: int,
    columns: Sequence[str],
    output_col: str,
) -> DataFrame:
    bucket_seconds = max(DAY, 8 * reach)
    original_bucket = F.floor(F.col("_clock") / bucket_seconds)
    bucket_window = Window.partitionBy(*key, "_slab").orderBy("_clock")
    is_in_range = F.col("_clock") - F.lag("_clock").over(bucket_window) <= reach
    return (
        df.withColumn("_clock", time_expr)
        .withColumn(
            "_slab",
            F.explode(
                F.sequence(
                    original_bucket, F.floor((F.col("_clock") + reach) / bucket_seconds)
                )
            ),
        )
        .withColumn(
            output_col,
            F.when(is_in_range, F.lag(F.struct(*columns)).over(bucket_window)),
        )
        .where(F.col("_slab") == original_bucket)
        .drop("_clock", "_slab")
    )


def with_previous(
    df: DataFrame, key: Sequence[str], time_col: str, reach: int, columns: Sequence[str]
) -> DataFrame:
    """Add `previous`, a struct of the preceding row's columns, or null if it is more than `reach` seconds earlier."""
    return _with_neighbour(df, key, F.col(time_col), reach, columns, "previous")


def with_next(
    df: DataFrame, key: Sequence[str], time_col: str, reach: int, columns: Sequence[str]
) -> DataFrame:
    """Add `next`, a struct of the following row's columns, or null if it is more than `reach` seconds later."""
    return _with_neighbour(df, key, -F.col(time_col), reach, columns, "next")


def with_previous_unbounded(
    df: DataFrame, key: Sequence[str], time_col: str, columns: Sequence[str]
) -> DataFrame:
    """Add `previous`, a struct of the preceding row's columns with no lookback limit, or null for a key's first row."""
    event_time = F.col(time_col)
    row_struct = F.struct(*columns)
    bucket_window = Window.partitionBy(*key, F.floor(event_time / DAY)).orderBy(
        time_col
    )
    is_boundary = F.isnull("previous") | F.col("_closes_slab")
    boundary_window = Window.partitionBy(
        *key, F.when(~is_boundary, event_time)
    ).orderBy(time_col)
    return (
        df.withColumns(
            {
                "previous": F.lag(row_struct).over(bucket_window),
                "_closes_slab": F.lead(time_col).over(bucket_window).isNull(),
            }
        )
        .withColumn(
            "previous", F.coalesce("previous", F.lag(row_struct).over(boundary_window))
        )
        .drop("_closes_slab")
    )


def find_gap_starts(
    df: DataFrame, key: Sequence[str], time_col: str, threshold_seconds: int
) -> DataFrame:
    """Return the rows followed by a gap longer than `threshold_seconds`, with the next row's time as `resumed`.

    The lookahead is unbounded. The last row of each series is also returned, with a null `resumed`.
    """
    event_time = F.col(time_col)
    bucket_window = Window.partitionBy(*key, F.floor(event_time / DAY)).orderBy(
        time_col
    )
    is_boundary = F.col("_opens_slab") | F.isnull("resumed")
    is_gap_start = F.isnull("resumed") | (
        F.col("resumed") - event_time > threshold_seconds
    )
    boundary_window = Window.partitionBy(
        *key, F.when(~is_boundary, event_time)
    ).orderBy(time_col)
    return (
        df.withColumns(
            {
                "resumed": F.lead(time_col).over(bucket_window),
                "_opens_slab": F.lag(time_col).over(bucket_window).isNull(),
            }
        )
        .where(is_boundary | is_gap_start)
        .withColumn(
            "resumed", F.coalesce("resumed", F.lead(time_col).over(boundary_window))
        )
        .where(is_gap_start)
        .drop("_opens_slab")
    )


@dataclass(frozen=True)
class Sessionizer:
    """Splits each series into sessions (runs) of rows at most `max_gap` seconds apart, and aggregates them.

    A partial session (piece) is the part of a session within one time bucket (slab). Call the four steps in
    order: `cut` assigns rows to partial sessions, `pieces` aggregates those, `link` assigns them to sessions,
    and `merge` aggregates each session. The `in_piece` window is usable after `cut`, and `in_run` after
    `link`. The four steps take two shuffles in total. To keep the individual rows, use `label` instead.
    """

    key: tuple[str, ...]
    time: str
    max_gap: int
    slab_seconds: int = DAY

    @property
    def in_piece(self) -> WindowSpec:
        """Window over the rows of a partial session, ordered by time."""
        return Window.partitionBy(*self.key, "slab", "piece_start").orderBy(self.time)

    @property
    def in_run(self) -> WindowSpec:
        """Window over the partial sessions that make up a session, ordered by time."""
        return Window.partitionBy(*self.key, "_lane", "run_start").orderBy(
            "piece_start"
        )

    def cut(self, df: DataFrame) -> DataFrame:
        """Add `slab`, the bucket index since the Unix epoch, and `piece_start`, the partial session's start time."""
        bucket_window = Window.partitionBy(*self.key, "slab").orderBy(self.time)
        bucketed_df = df.withColumn(
            "slab", F.floor(F.col(self.time) / self.slab_seconds)
        )
        return self._with_start(
            bucketed_df, "piece_start", self.time, self.time, bucket_window
        )

    def pieces(self, bucketed_df: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate to one row per partial session, with its end time as `piece_end`."""
        grouped = bucketed_df.groupBy(*self.key, "slab", "piece_start")
        return grouped.agg(F.max(self.time).alias("piece_end"), *aggregates)

    def near_slab_start(self) -> Column:
        """Return whether a partial session could continue one from the previous bucket."""
        return F.pmod("piece_start", self.slab_seconds) < self.max_gap

    def near_slab_end(self) -> Column:
        """Return whether a partial session could continue into the next bucket."""
        return (
            F.pmod("piece_end", self.slab_seconds) >= self.slab_seconds - self.max_gap
        )

    def link(self, partials_df: DataFrame) -> DataFrame:
        """Add `run_start` to each partial session. Only those near a bucket boundary share a window partition."""
        salt = F.when(
            ~self.near_slab_start() & ~self.near_slab_end(), F.col("piece_start")
        )
        boundary_window = Window.partitionBy(*self.key, "_lane").orderBy("piece_start")
        return self._with_start(
            partials_df.withColumn("_lane", salt),
            "run_start",
            "piece_start",
            "piece_end",
            boundary_window,
        )

    def merge(self, linked_df: DataFrame, *aggregates: Column) -> DataFrame:
        """Return one row per session with its key and the aggregates, which may reference `run_start`."""
        return (
            linked_df.groupBy(*self.key, "_lane", "run_start")
            .agg(*aggregates)
            .drop("_lane", "run_start")
        )

    def label(self, df: DataFrame) -> DataFrame:
        """Add each row's `run_start` and zero-based `run_index`. The result is materialised and cheap to reread.

        Only the row counts of partial sessions are linked, so even an unbounded session stays partitioned by day.
        Only the rows of partial sessions that begin near the start of a bucket are joined to the linked result.
        """
        row_index = F.col("run_index").cast("bigint")
        row_count = F.col("_size")
        may_be_continuation = self.near_slab_start()
        bucketed_df = materialise(
            self.cut(df).withColumn("run_index", F.row_number().over(self.in_piece) - 1)
        )
        linked_df = self.link(self.pieces(bucketed_df, F.count("*").alias("_size")))
        offsets_df = linked_df.withColumn(
            "_earlier", F.sum(row_count).over(self.in_run) - row_count
        ).where(may_be_continuation)
        join_keys = [*self.key, "piece_start"]
        continuations_df = bucketed_df.where(may_be_continuation).join(
            materialise(offsets_df.select(*join_keys, "run_start", "_earlier")),
            join_keys,
        )
        return (
            bucketed_df.where(~may_be_continuation)
            .select(*df.columns, F.col("piece_start").alias("run_start"), row_index)
            .union(
                continuations_df.select(
                    *df.columns, "run_start", row_index + F.col("_earlier")
                )
            )
        )

    def _with_start(
        self,
        df: DataFrame,
        output_col: str,
        start_col: str,
        end_col: str,
        window: WindowSpec,
    ) -> DataFrame:
        is_continuation = F.col(start_col) - F.lag(end_col).over(window) <= self.max_gap
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        starts_df = df.withColumn(
            output_col, F.when(is_continuation, None).otherwise(F.col(start_col))
        )
        return starts_df.withColumn(
            output_col, F.max(output_col).over(cumulative_window)
        )
