"""Encounters between sessions that overlap in time (endpoints inclusive) and lie within a radius of each other.

A session has a unique `id`, a `start` and an `end` in whole seconds, a `latitude`, a `longitude` and a `height`.
In dense data nearly every pair matches, so pairs are never enumerated. Sessions are bucketed by hour, and dense
hours are sorted by location and height into blocks of bounded size. Block pairs whose result depends only on time
overlap are resolved from per-second counts. Only block pairs that straddle the radius or height threshold are
replicated into a tile. Within a tile, a session is matched in bulk against any group entirely within its radius,
and compared pairwise with the rest.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from glidepath.functions.geo import EARTH_RADIUS_KM
from glidepath.functions.utc import HOUR
from glidepath.operators.components import EDGE_SCHEMA, to_star_edges
from glidepath.operators.rows import latest, union_by_name
from glidepath.operators.workers import register_pickle_by_value
from glidepath.storage.scratch import materialise

register_pickle_by_value(__name__)

BLOCK_SIZE = 25_000

_AXES = ("x", "y", "z")
_MIN_GROUP_SIZE = 256


def _squared_chord(radius_km: float) -> float:
    """Convert a great-circle distance to the squared chord length on the unit sphere."""
    return (2 * math.sin(radius_km / EARTH_RADIUS_KM / 2)) ** 2


def _grid_cell(radius_km: float) -> Column:
    """Return a row's grid cell, sized so that two adjacent cells fit entirely within the radius."""
    cell_degrees = math.degrees(radius_km / EARTH_RADIUS_KM) / 4
    return F.array(
        F.floor(F.col("latitude") / cell_degrees),
        F.floor(F.col("longitude") / cell_degrees),
    )


def _explode_by_hour(sessions: DataFrame, radius_km: float) -> DataFrame:
    """Explode each session into one row per `hour` it overlaps, with its Cartesian position on the unit sphere."""
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    unit_vector = (
        F.cos(latitude) * F.cos(longitude),
        F.cos(latitude) * F.sin(longitude),
        F.sin(latitude),
    )
    return sessions.select(
        "id",
        "start",
        "end",
        "height",
        *(coordinate.alias(axis) for axis, coordinate in zip(_AXES, unit_vector)),
        _grid_cell(radius_km).alias("cell"),
        F.explode(
            F.sequence(F.floor(F.col("start") / HOUR), F.floor(F.col("end") / HOUR))
        ).alias("hour"),
    )


def _assign_blocks(
    sessions: DataFrame, radius_km: float, block_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the sessions with `hour` and `block` columns, and the candidate block pairs from `_within_reach`.

    The pairs are None if every hour fits in a single block.
    """
    hourly = _explode_by_hour(sessions, radius_km)
    if hourly.groupBy("hour").count().where(F.col("count") > block_size).isEmpty():
        return hourly.drop("cell").withColumn("block", F.lit(0)), None
    sort_cols = ("hour", "cell", "height", "id")
    sorted_sessions = (
        hourly.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .drop("cell")
    )
    blocks = materialise(
        sorted_sessions.withColumn(
            "block", F.expr(f"monotonically_increasing_id() div {block_size}")
        )
    )
    return blocks, materialise(_within_reach(blocks, radius_km))


def _within_reach(blocks: DataFrame, radius_km: float) -> DataFrame:
    """Pair each `block` with itself and every `other` block in its hour whose bounding box is within the radius.

    `is_inside` marks two distinct blocks whose combined bounding box fits within the radius. `least_climb` and
    `most_climb` are the lower and upper bounds on their height difference.
    """

    def axis_distances(name: str) -> tuple[Column, Column, Column]:
        """Return the minimum and maximum distance between the two blocks along an axis, and their combined extent."""
        own = F.col(f"own.{name}")
        other = F.col(f"other.{name}")
        return (
            F.greatest(
                own["low"] - other["high"], other["low"] - own["high"], F.lit(0)
            ),
            F.greatest(own["high"] - other["low"], other["high"] - own["low"]),
            F.greatest(own["high"], other["high"]) - F.least(own["low"], other["low"]),
        )

    bounds = (
        F.struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(name)
        for name in (*_AXES, "height")
    )
    bounding_boxes = blocks.groupBy("hour", "block").agg(*bounds)
    squared_gap, _, squared_extent = (
        sum(length**2 for length in lengths)
        for lengths in zip(*map(axis_distances, _AXES))
    )
    is_inside = (squared_extent <= _squared_chord(radius_km)) & (
        F.col("own.block") != F.col("other.block")
    )
    return (
        bounding_boxes.alias("own")
        .join(bounding_boxes.alias("other"), "hour")
        .where(squared_gap <= _squared_chord(radius_km))
        .select(
            "hour", "own.block", "other.block", is_inside, *axis_distances("height")[:2]
        )
        .toDF("hour", "block", "other", "is_inside", "least_climb", "most_climb")
    )


def _into_tiles(sessions: DataFrame, block_pairs: DataFrame) -> DataFrame:
    """Replicate each session to every tile (block pair) that includes its block."""
    tiles = block_pairs.select(
        "hour", "block", F.sort_array(F.array("block", "other")).alias("tile")
    )
    return sessions.join(tiles, ["hour", "block"])


def _second_of_hour(time: str) -> Column:
    """Return a time as seconds into the row's hour, clamping earlier times to -1 and later ones to the last second."""
    return F.least(
        F.greatest(F.col(time) - F.col("hour") * HOUR, F.lit(-1)), F.lit(HOUR - 1)
    )


def _count_by_time(sessions: DataFrame, block_pairs: DataFrame) -> DataFrame:
    """Compute the equivalent of `_Tile.counts` for block pairs whose result depends only on time overlap.

    Each pair must be entirely within the radius, and entirely within (`is_level`) or outside the height limit.
    A session's overlap count is the number of sessions started by its end, minus those that ended before its start.
    Encounters between two sessions that both started before this hour were already counted in an earlier hour.
    """
    endpoints = F.array(
        *(
            F.struct(_second_of_hour(time).alias("second"), F.lit(time).alias("mark"))
            for time in ("start", "end")
        )
    )
    events = sessions.select("hour", "block", "id", F.inline(endpoints))
    is_end = F.col("mark") == "end"
    is_level = F.col("is_level")
    starts_in_hour = F.col("starts_here")
    count_conditions = {
        "started": ~is_end,
        "ended": is_end,
        "level_started": ~is_end & is_level,
        "level_ended": is_end & is_level,
    }
    counts_per_second = (
        events.groupBy("hour", F.col("block").alias("other"), "second", "mark")
        .count()
        .join(block_pairs, ["hour", "other"])
        .groupBy("hour", "block", "second")
        .agg(
            *(
                F.sum(F.when(condition, F.col("count"))).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    lookup_second = F.when(is_end, F.col("second")).otherwise(
        F.greatest(F.col("second") - 1, F.lit(-1))
    )
    lookups = events.withColumns(
        {"starts_here": F.col("second") >= 0, "second": lookup_second}
    )
    running_window = Window.partitionBy("hour", "block").orderBy("second")
    running_totals = union_by_name([counts_per_second, lookups]).withColumns(
        {name: F.sum(name).over(running_window) for name in count_conditions}
    )
    encounter_count, level_count = (
        F.when(is_end, F.col(started))
        .when(starts_in_hour, -F.col(ended))
        .otherwise(-F.col(started))
        for started, ended in (("started", "ended"), ("level_started", "level_ended"))
    )
    ahead_count = F.when(
        ~is_end & starts_in_hour, F.col("started") - F.col("ended")
    ).otherwise(0)
    return (
        running_totals.where("id IS NOT NULL")
        .fillna(0)
        .select("id", encounter_count, ahead_count, level_count)
    )


def _count_below(
    values: np.ndarray, prefix_lengths: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """For each prefix length and limit, count the values in that prefix that are below the limit.

    Uses a wavelet matrix: the value ranks are partitioned one bit at a time, and each query range follows
    the partition selected by the corresponding bit of its limit.
    """
    distinct_values, ranks = np.unique(values, return_inverse=True)
    limits = np.searchsorted(distinct_values, limits)
    range_start, range_end, counts = (
        np.zeros_like(limits),
        prefix_lengths,
        np.zeros_like(prefix_lengths),
    )
    for bit in reversed(range(len(distinct_values).bit_length())):
        is_zero_bit, limit_bit_set = (ranks >> bit) & 1 == 0, (limits >> bit) & 1 == 1
        zero_counts = np.append(0, np.cumsum(is_zero_bit))
        counts += limit_bit_set * (zero_counts[range_end] - zero_counts[range_start])
        range_start, range_end = (
            np.where(
                limit_bit_set,
                zero_counts[-1] + bound - zero_counts[bound],
                zero_counts[bound],
            )
            for bound in (range_start, range_end)
        )
        ranks = np.append(ranks[is_zero_bit], ranks[~is_zero_bit])
    return counts


def _level_bounds(
    ascending: np.ndarray, heights: np.ndarray, limit: float
) -> np.ndarray:
    """For each height, return the index range of the `ascending` values that differ from it by less than `limit`.

    The binary search compares the differences directly, because searching for `height + limit` would round differently.
    """
    bounds = np.zeros((2, len(heights)), np.int64)
    for bit in reversed(range(len(ascending).bit_length())):
        candidate_bounds = np.minimum(bounds + (1 << bit), len(ascending))
        height_diff = ascending[candidate_bounds - 1] - heights
        bounds = np.where(
            [height_diff[0] <= -limit, height_diff[1] < limit], candidate_bounds, bounds
        )
    return bounds


class _Tile:
    """The sessions of one tile as NumPy arrays. Groups of sessions are arrays of row indices."""

    def __init__(self, table: pa.Table, radius_km: float):
        self.id, self.start, self.end, self.height, self.block = (
            table[name].to_numpy() for name in ("id", "start", "end", "height", "block")
        )
        self.place = np.stack([table[axis].to_numpy() for axis in _AXES])
        self.starts_here = self.start // HOUR == table["hour"][0].as_py()
        self.reach = _squared_chord(radius_km)

    def nearby_groups(
        self,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray | None]]:
        """Yield pairs of groups with their encounter adjacency matrix, or None if all pairs are within the radius.

        Each encounter appears once in each direction, in the hour in which the later session starts.
        """
        block_masks = [self.block == block for block in np.unique(self.block)]
        for left_mask, right_mask in zip(block_masks, reversed(block_masks)):
            yield from self._narrow(
                np.flatnonzero(left_mask & self.starts_here), np.flatnonzero(right_mask)
            )
            yield from self._narrow(
                np.flatnonzero(left_mask & ~self.starts_here),
                np.flatnonzero(right_mask & self.starts_here),
            )

    def counts(self, height_limit: float) -> pa.Table:
        """Count each session's encounters: in total (`met`), starting earlier (`ahead`) and at its height (`level`).

        `met` and `level` include the session itself.
        """
        encounter_count, ahead_count, level_count = np.zeros(
            (3, len(self.id)), np.int64
        )
        for left, right, adjacency in self.nearby_groups():
            start = self.start[left]
            end = self.end[left]
            height = self.height[left]
            if adjacency is not None:
                encounter_count[left] += adjacency.sum(axis=1)
                ahead_count[left] += (
                    adjacency & (self.start[right] < start[:, None])
                ).sum(axis=1)
                level_count[left] += (
                    adjacency
                    & (abs(self.height[right] - height[:, None]) < height_limit)
                ).sum(axis=1)
                continue
            # Overlap count: sessions started by this session's end, minus those that ended before its start.
            sorted_starts = np.sort(self.start[right])
            ended_count = np.searchsorted(np.sort(self.end[right]), start)
            encounter_count[left] += (
                np.searchsorted(sorted_starts, end + 1) - ended_count
            )
            ahead_count[left] += np.searchsorted(sorted_starts, start) - ended_count
            by_height = right[np.argsort(self.height[right])]
            bounds = _level_bounds(self.height[by_height], height, height_limit)
            overlaps_below = _count_below(
                self.start[by_height], bounds, end + 1
            ) - _count_below(self.end[by_height], bounds, start)
            level_count[left] += overlaps_below[1] - overlaps_below[0]
        return pa.table(
            {
                "id": self.id,
                "met": encounter_count,
                "ahead": ahead_count,
                "level": level_count,
            }
        )

    def links(self) -> pa.Table:
        """Return at most one edge per session, preserving the connected components of the full encounter graph."""
        edges = [np.empty((2, 0), np.int64)]
        for left, right, adjacency in self.nearby_groups():
            edges += (
                self._link_by_time(left, right)
                if adjacency is None
                else _link_by_matrix(left, right, adjacency)
            )
        return pa.table(
            list(self.id[to_star_edges(np.hstack(edges))]), ["source", "target"]
        )

    def _narrow(self, left: np.ndarray, right: np.ndarray) -> Iterator[tuple]:
        """Recursively bisect `right` while its bounding box is only partly within the radius of a `left` session."""
        if not len(left) or not len(right):
            return
        right_xyz = self.place[:, right]
        half_size = np.ptp(right_xyz, axis=1, keepdims=True) / 2
        centre = right_xyz.min(axis=1, keepdims=True) + half_size
        left_xyz = self.place[:, left] - centre
        right_xyz = right_xyz - centre
        if len(right) <= _MIN_GROUP_SIZE:
            is_near = (left_xyz**2).sum(axis=0)[
                :, None
            ] - self.reach <= 2 * left_xyz.T @ right_xyz - (right_xyz**2).sum(axis=0)
            overlaps = (self.start[left, None] <= self.end[right]) & (
                self.start[right] <= self.end[left, None]
            )
            yield left, right, is_near & overlaps
            return

        contains_box = ((abs(left_xyz) + half_size) ** 2).sum(axis=0) <= self.reach
        intersects_box = (np.maximum(abs(left_xyz) - half_size, 0) ** 2).sum(
            axis=0
        ) <= self.reach
        if contains_box.any():
            yield left[contains_box], right, None
        for half in np.array_split(right[np.argsort(right_xyz[half_size.argmax()])], 2):
            yield from self._narrow(left[intersects_box & ~contains_box], half)

    def _link_by_time(self, left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
        """Build edges from time overlap alone.

        Sorted by start, the `left` sessions that start during a `right` session are consecutive, so it is enough
        to link that session to the first of them, and each of them to the next.
        """
        left = left[np.argsort(self.start[left])]
        first = np.searchsorted(self.start[left], self.start[right], "left")
        last = np.searchsorted(self.start[left], self.end[right], "right") - 1
        has_match = first <= last
        range_ends = np.zeros(len(left), np.int64)
        np.maximum.at(range_ends, first[has_match], last[has_match])
        linked_to_next = np.flatnonzero(
            np.maximum.accumulate(range_ends) > np.arange(len(left))
        )
        return [
            np.stack([right[has_match], left[first[has_match]]]),
            left[np.stack([linked_to_next, linked_to_next + 1])],
        ]


def _link_by_matrix(
    left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
) -> list[np.ndarray]:
    """Link each `left` session to its first match in `right` (its hub), and that hub to the session's other matches."""
    matched_rows = np.flatnonzero(adjacency.any(axis=1))
    first_match = adjacency.argmax(axis=1)
    matched_rows = matched_rows[np.argsort(first_match[matched_rows])]
    hubs, hub_offsets = np.unique(first_match[matched_rows], return_index=True)
    hub_adjacency = np.bitwise_or.reduceat(
        np.packbits(adjacency, axis=1)[matched_rows], hub_offsets
    )
    hub_indices, neighbours = np.nonzero(np.unpackbits(hub_adjacency, axis=1))
    return [
        np.stack([left[matched_rows], right[first_match[matched_rows]]]),
        right[to_star_edges(np.stack([hubs[hub_indices], neighbours]))],
    ]


def count_encounters(
    sessions: DataFrame,
    radius_km: float,
    height_limit: float,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Count the other sessions that each `id` encounters.

    `met` is the total, `ahead` counts those that started earlier, and `level` counts those whose height differs
    by less than `height_limit`, which must be positive. `sessions` is read more than once.
    """

    def count_per_tile(tiles: GroupedData) -> DataFrame:
        schema = "id bigint, met bigint, ahead bigint, level bigint"
        return tiles.applyInArrow(
            lambda table: _Tile(table, radius_km).counts(height_limit), schema
        )

    blocks, block_pairs = _assign_blocks(sessions, radius_km, block_size)
    if block_pairs is None:
        counts = count_per_tile(blocks.groupBy("hour"))
    else:
        block_pairs = block_pairs.withColumn(
            "is_level", F.col("most_climb") < height_limit
        )
        is_time_only = F.col("is_inside") & (
            F.col("is_level") | (F.col("least_climb") >= height_limit)
        )
        counts = count_per_tile(
            _into_tiles(blocks, block_pairs.where(~is_time_only)).groupBy(
                "hour", "tile"
            )
        )
        counts = counts.union(_count_by_time(blocks, block_pairs.where(is_time_only)))
    return counts.groupBy("id").agg(
        (F.sum("met") - 1).alias("met"),
        F.sum("ahead").alias("ahead"),
        (F.sum("level") - 1).alias("level"),
    )


def link_encounters(
    sessions: DataFrame, radius_km: float, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return a sparse edge list of session IDs with the same connected components as the full encounter graph."""
    blocks, block_pairs = _assign_blocks(sessions, radius_km, block_size)
    if block_pairs is None:
        tiles = blocks.groupBy("hour")
    else:
        # When only time overlap matters, the longest session per start second covers all encounters of the others.
        longest_sessions = latest(
            blocks.withColumn("second", _second_of_hour("start")),
            ["hour", "block", "second"],
            ["end", "id"],
        )
        time_only_tiles = _into_tiles(
            longest_sessions.drop("second"), block_pairs.where("is_inside")
        )
        tiles = union_by_name(
            [time_only_tiles, _into_tiles(blocks, block_pairs.where("NOT is_inside"))]
        ).groupBy("hour", "tile")
    return tiles.applyInArrow(
        lambda table: _Tile(table, radius_km).links(), EDGE_SCHEMA
    )
