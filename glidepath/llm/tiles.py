"""Pairwise comparison of hash bucket members in tiles of bounded size, without materialising the pairs.

A bucket is keyed by `table` and `bucket`. A small bucket is a single tile. A hot bucket is partitioned into blocks,
with one tile per pair of blocks, so every pair is covered and no task has to process the whole bucket.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glidepath.functions.numbers import clamp
from glidepath.llm.batches import map_batches
from glidepath.operators.components import to_star_edges
from glidepath.storage.scratch import materialise

BUCKET_KEY = ["table", "bucket"]
TILE_KEY = [*BUCKET_KEY, "tile"]
TILE_COLUMNS = [*TILE_KEY, "is_left", "is_right", "id"]

# When a few rows are compared with a large group, replicating them is cheap, so the group is split into blocks
# of this fraction of the full block size.
SMALL_BLOCK = 1 / 8

# Row indices within a batch, each with the indices of the rows it is paired with.
Pairs = Iterable[tuple[int, np.ndarray]]

_MAX_EDGES_IN_MEMORY = 2**20


def find_shared_buckets(memberships: DataFrame) -> DataFrame:
    """Return the memberships of buckets with multiple ids, adding the bucket's `size` and smallest id as `leader`.

    Near-duplicates form identical buckets in many hash tables. Only the first is kept, since the rest add no new pairs.
    """
    signature = {
        "size": F.count("*"),
        "leader": F.min("id"),
        "members": F.bit_xor(F.xxhash64("id")),
    }
    buckets = memberships.groupBy(*BUCKET_KEY).agg(
        *(agg_expr.alias(name) for name, agg_expr in signature.items())
    )
    unique_buckets = (
        buckets.where("size > 1")
        .groupBy(*signature)
        .agg(F.min(F.struct(*BUCKET_KEY)).alias("first"))
    )
    # AQE can split a skewed bucket in the join only if neither side is an unmaterialised aggregate.
    return materialise(
        memberships.join(
            materialise(unique_buckets.select("first.*", "size", "leader")), BUCKET_KEY
        )
    )


def into_tiles(members: DataFrame) -> DataFrame:
    """Assign members to tiles so that each pair in a bucket appears exactly once, as a left and a right row.

    `load` is the fraction of a block that a member occupies. Members with the same non-null `group` need not be
    compared. A single-group bucket produces no tiles, and the largest group in a hot bucket is compared only with
    the remaining members, so a cluster of known duplicates has linear cost.
    """
    group_loads = members.groupBy(*BUCKET_KEY, "group").agg(
        F.sum(F.least("load", F.lit(1.0))).alias("load")
    )
    largest_group = F.max(F.when(F.col("group").isNotNull(), F.struct("load", "group")))
    inner_group = F.when(F.col("largest.load") > SMALL_BLOCK, F.col("largest"))
    inner_load = F.coalesce(inner_group["load"], F.lit(0.0))
    outer_load = F.col("load") - inner_load
    tiling_plans = (
        group_loads.groupBy(*BUCKET_KEY)
        .agg(
            F.sum("load").alias("load"),
            largest_group.alias("largest"),
            F.count("*").alias("groups"),
        )
        .where("groups > 1 OR largest IS NULL")
        .select(
            *BUCKET_KEY,
            inner_group["group"].alias("inner_group"),
            F.ceil(inner_load / clamp(outer_load, SMALL_BLOCK, 1.0)).alias(
                "inner_blocks"
            ),
            F.greatest(F.ceil(outer_load), F.lit(1)).alias("outer_blocks"),
        )
    )
    outer_blocks = F.col("outer_blocks")
    id_hash = F.xxhash64("id")
    is_inner = F.col("group") == F.col("inner_group")
    block = F.when(is_inner, outer_blocks + F.pmod(id_hash, "inner_blocks")).otherwise(
        F.pmod(id_hash, outer_blocks)
    )
    blocks_to_compare = F.when(is_inner, outer_blocks).otherwise(
        outer_blocks + F.col("inner_blocks")
    )
    return (
        members.join(materialise(tiling_plans), BUCKET_KEY)
        .withColumn("own", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks_to_compare - 1)))
        .select(
            *members.drop("load").columns,
            (
                F.shiftleft(F.least("own", "other"), 32) + F.greatest("own", "other")
            ).alias("tile"),
            (F.col("own") <= F.col("other")).alias("is_left"),
            (F.col("own") >= F.col("other")).alias("is_right"),
        )
    )


def _tile_offsets(batch: pa.RecordBatch) -> np.ndarray:
    keys = np.stack([batch[name] for name in TILE_KEY])
    return np.concatenate(
        [
            [0],
            np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1,
            [len(batch)],
        ]
    )


def map_tiles(
    rows: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply a function to batches of complete tiles. Most tiles have two rows, so one call per tile would be slow."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in filter(len, batches):
            batch = pa.concat_batches([*buffered, batch])
            last_tile_start = int(_tile_offsets(batch)[-2])
            if last_tile_start:
                yield function(batch[:last_tile_start])
            buffered = [batch[last_tile_start:]]
        yield from map(function, buffered)

    return map_batches(
        rows.repartition(*TILE_KEY).sortWithinPartitions(
            "bucket", *TILE_KEY, "is_right"
        ),
        process_partition,
        schema,
    )


def iter_comparisons(batch: pa.RecordBatch) -> Iterator[tuple[int, slice]]:
    """Pair each left row index in a `map_tiles` batch with the slice of right rows to compare it against."""
    offsets = _tile_offsets(batch)
    sizes = np.diff(offsets)
    is_left, is_right = (
        batch[name].to_numpy(zero_copy_only=False) for name in ("is_left", "is_right")
    )
    ends = np.repeat(offsets[1:], sizes)
    starts = np.maximum(
        ends - np.repeat(np.add.reduceat(is_right, offsets[:-1]), sizes),
        np.arange(len(batch)) + 1,
    )
    left_rows = np.flatnonzero(is_left & (starts < ends))
    return zip(
        left_rows.tolist(),
        map(slice, starts[left_rows].tolist(), ends[left_rows].tolist()),
    )


def screen_tiles(
    rows: DataFrame, find_candidates: Callable[[pa.RecordBatch], Pairs]
) -> DataFrame:
    """Keep only the tile rows that appear in a candidate pair from the cheap `find_candidates` prefilter."""

    def filter_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        is_candidate = np.zeros(len(batch), bool)
        for row, others in find_candidates(batch):
            is_candidate[row] = is_candidate[others] = True
        return batch.filter(is_candidate)

    return map_tiles(rows, filter_batch, rows.schema.toDDL())


def spanning_edges(ids: np.ndarray, pairs: Pairs) -> np.ndarray:
    """Reduce row pairs to at most one edge per id, preserving the connected components."""
    edges = [np.empty((2, 0), np.int64)]
    num_buffered = 0
    for row, others in pairs:
        if len(others):
            edges.append(np.stack([np.full(len(others), ids[row]), ids[others]]))
            num_buffered += len(others)
        if num_buffered > _MAX_EDGES_IN_MEMORY:
            edges = [to_star_edges(np.hstack(edges))]
            num_buffered = 0
    return to_star_edges(np.hstack(edges))
