"""Split the hot buckets of similar texts into smaller buckets without losing any links.

Near-duplicates share a bucket in most bands. Those just below the similarity threshold stay unconnected, and would be
compared with the whole cluster in each of these buckets. To avoid this, buckets with the same largest group are merged
into a cluster (the `crowd` column), and its members are rebucketed by how they differ from its core: the shingles that
most members contain.

This is prefix filtering. Each set is ordered as its non-core shingles sorted by hash, followed by its core shingles.
Two sets are compared in the bucket of their first shared non-core shingle, or otherwise in the core bucket. Their
overlap cannot exceed the shingles remaining in either set from that position, which prunes most pairs by size alone.
This holds for any choice of core.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glidepath.llm.batches import (
    SMALL_SLICE_VALUES,
    Ragged,
    map_batches,
    map_column,
    iter_slices,
)
from glidepath.llm.sketches import build_shingle_sets
from glidepath.llm.tiles import BUCKET_KEY, into_tiles
from glidepath.storage.scratch import materialise

# Sentinel `table` value for tiles whose rows are compared regardless of which bands they share.
ANY_BAND = -1

# Below this many blocks, comparing the tiles directly is cheaper than rebucketing their members.
_HOT_BUCKET_BLOCKS = 32

# Maximum number of members sampled to compute a core. The core affects performance only, not the results.
_CORE_SAMPLE_SIZE = 32

_CLUSTER_BUCKET_KEY = ["crowd", "bucket"]


def _find_unresolved_buckets(members: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return buckets with multiple groups, with the `largest` group and the estimated number of `blocks` in their tiles."""
    groups = members.groupBy(*key_cols, "group").agg(F.sum("load").alias("load"))
    largest = F.min_by("group", F.struct(-F.col("load"), "group"))
    blocks = F.sum("load") * F.ceil(F.sum("load") - F.max("load"))
    return materialise(
        groups.groupBy(*key_cols)
        .agg(largest.alias("largest"), blocks.alias("blocks"))
        .where("blocks > 0")
    )


def find_hot_buckets(members: DataFrame) -> DataFrame:
    """Return the buckets worth rebucketing, each with its cluster id (`crowd`) and estimated cost (`blocks`)."""
    buckets = _find_unresolved_buckets(members, BUCKET_KEY).withColumnRenamed(
        "largest", "crowd"
    )
    hot_clusters = (
        buckets.groupBy("crowd")
        .agg(F.sum("blocks").alias("blocks"))
        .where(F.col("blocks") > _HOT_BUCKET_BLOCKS)
    )
    return materialise(buckets.join(materialise(hot_clusters.select("crowd")), "crowd"))


def _shingles(texts: pa.Array, width: int) -> Ragged:
    sets = build_shingle_sets(texts, width)
    return Ragged(sets.values.view(np.int64), sets.offsets)


def _compute_cluster_cores(members: DataFrame, width: int) -> DataFrame:
    """Compute each cluster's `core`: the shingles in at least half of a member sample that favours the largest group."""
    slots = members.groupBy("crowd", F.pmod(F.xxhash64("id"), F.lit(_CORE_SAMPLE_SIZE)))
    sample_ids = slots.agg(
        F.min_by(
            "id", F.struct(F.col("group") != F.col("crowd"), F.xxhash64("id"))
        ).alias("id")
    )
    sample = members.join(sample_ids, ["crowd", "id"], "left_semi")
    schema = "set array<bigint>"
    sets = materialise(
        map_column(
            sample,
            F.col("text"),
            lambda texts: [_shingles(texts, width).to_list()],
            schema,
            ["crowd"],
        )
    )
    shingle_counts = (
        sets.select("crowd", F.explode("set").alias("shingle"))
        .groupBy("crowd", "shingle")
        .count()
    )
    sample_sizes = sets.groupBy("crowd").agg(F.count("*").alias("voters"))
    core_shingles = (
        materialise(shingle_counts)
        .join(materialise(sample_sizes), "crowd")
        .where("2 * count >= voters")
    )
    return materialise(
        core_shingles.groupBy("crowd").agg(F.collect_list("shingle").alias("core"))
    )


def _profile_batches(
    batches: Iterator[pa.RecordBatch], width: int, min_percent: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"], SMALL_SLICE_VALUES):
            rows = batch[row_slice]
            sets = _shingles(rows["text"], width)
            non_core = sets.where(
                ~np.concatenate(
                    list(map(np.isin, sets, Ragged.from_list(rows["core"])))
                )
            )
            sizes = sets.lengths()
            row_indices = non_core.owners()
            positions = np.arange(len(row_indices)) - non_core.offsets[row_indices]
            prefixes = non_core.where(
                100 * (sizes[row_indices] - positions)
                >= min_percent * sizes[row_indices]
            )
            columns = [
                rows["crowd"],
                rows["id"],
                rows["group"],
                sizes,
                sizes - non_core.lengths(),
                prefixes.to_list(),
            ]
            yield pa.record_batch(
                columns, ["crowd", "id", "group", "size", "in_core", "prefix"]
            )


def build_cluster_profiles(
    members: DataFrame,
    buckets: DataFrame,
    texts: DataFrame,
    width: int,
    min_percent: int,
) -> DataFrame:
    """Return each cluster member's set `size`, core shingle count (`in_core`) and `prefix` of non-core shingles.

    The prefix ends where too few shingles remain to meet the similarity threshold.
    """
    members = materialise(
        members.join(buckets, BUCKET_KEY)
        .select("crowd", "id", "group")
        .distinct()
        .join(texts, "id")
    )
    with_cores = members.join(_compute_cluster_cores(members, width), "crowd", "left")
    schema = "crowd bigint, id bigint, group bigint, size bigint, in_core bigint, prefix array<bigint>"
    return materialise(
        map_batches(
            with_cores,
            partial(_profile_batches, width=width, min_percent=min_percent),
            schema,
        )
    )


def _max_match_size(overlap_col: str, min_percent: int) -> Column:
    """Return the size of the largest set a row can match, given the number of shared shingles in `overlap_col`."""
    return F.expr(f"{overlap_col} * {100 + min_percent} DIV {min_percent} - size")


def select_cluster_leaders(profiles: DataFrame, min_percent: int) -> DataFrame:
    """Pair each cluster's `leader`, the member closest to its core, with every `id` not yet connected to it."""
    leader = F.max_by(
        F.struct("id", "group"), F.struct(_max_match_size("in_core", min_percent), "id")
    )
    leaders = materialise(profiles.groupBy("crowd").agg(leader.alias("centre")))
    return (
        profiles.join(leaders, "crowd")
        .where("group <> centre.group")
        .selectExpr("centre.id AS leader", "id")
    )


def _prefix_members(profiles: DataFrame, min_percent: int) -> DataFrame:
    """Return the members of unresolved prefix and core buckets, each with its maximum match size there (`reach`)."""
    columns = "crowd", "id", "group", "load", "size"
    prefix_shingles = profiles.select(
        *columns, F.posexplode("prefix").alias("place", "shingle")
    )
    members = (
        prefix_shingles.selectExpr(
            *columns, "shingle AS bucket", "size - place AS rest"
        )
        .union(profiles.selectExpr(*columns, "0L AS bucket", "in_core AS rest"))
        .where(f"100 * rest >= {min_percent} * size")
        .select(*columns, "bucket", _max_match_size("rest", min_percent).alias("reach"))
    )
    return materialise(
        members.join(
            _find_unresolved_buckets(members, _CLUSTER_BUCKET_KEY), _CLUSTER_BUCKET_KEY
        )
    )


def _within_reach(members: DataFrame) -> DataFrame:
    """Split each bucket in two and keep the members that could match there. `known` holds their original `group`.

    The smaller set of a matching pair has `reach >= size`. Such members are "near" and the rest are "far"; two far
    members never need comparing. In one half, near members outside the largest group probe all members. In the other,
    far members outside that group probe the near members inside it. Members that need no comparison share a `group`.
    """
    is_outside_largest = F.col("known") != F.col("largest")
    is_near = F.col("reach") >= F.col("size")
    is_probe = is_outside_largest & (is_near == F.col("near_half"))
    probe_group = F.when(is_near, F.col("known")).otherwise(F.bitwise_not("largest"))
    halves = (
        members.withColumnRenamed("group", "known")
        .withColumn("near_half", F.explode(F.array(F.lit(True), F.lit(False))))
        .where(F.col("near_half") | (is_outside_largest != is_near))
        .withColumn("bucket", F.xxhash64(*_CLUSTER_BUCKET_KEY, "near_half"))
        .withColumn("group", F.when(is_probe, probe_group).otherwise(F.col("largest")))
    )

    def aggregate_bounds(condition: Column) -> Column:
        size, max_match_size = (
            F.when(condition, F.col(name)) for name in ("size", "reach")
        )
        return F.struct(F.min(size).alias("size"), F.max(max_match_size).alias("reach"))

    bound_exprs = aggregate_bounds(is_probe).alias("visitors"), aggregate_bounds(
        ~is_probe
    ).alias("hosts")
    bounds = materialise(
        halves.groupBy(*_CLUSTER_BUCKET_KEY)
        .agg(*bound_exprs)
        .where("visitors.size IS NOT NULL")
    )
    other_bounds = F.when(is_probe, F.col("hosts")).otherwise(F.col("visitors"))
    is_size_compatible = (other_bounds["size"] <= F.col("reach")) & (
        F.col("size") <= other_bounds["reach"]
    )
    candidates = halves.join(bounds, _CLUSTER_BUCKET_KEY).where(
        is_size_compatible | (is_outside_largest & is_near)
    )
    return materialise(
        candidates.select(*_CLUSTER_BUCKET_KEY, "id", "load", "group", "known")
    )


def build_cluster_tiles(
    members: DataFrame, buckets: DataFrame, profiles: DataFrame, min_percent: int
) -> DataFrame:
    """Build tiles covering every pair in a bucket that could match and is not yet connected.

    A cluster keeps its original buckets if the new ones would take more blocks, for example when its members share
    little more than one passage.
    """
    rebucketed = _within_reach(_prefix_members(profiles, min_percent))
    negated_costs = _find_unresolved_buckets(rebucketed, _CLUSTER_BUCKET_KEY).select(
        "crowd", -F.col("blocks")
    )
    savings = (
        buckets.select("crowd", "blocks")
        .union(negated_costs)
        .groupBy("crowd")
        .agg(F.sum("blocks").alias("blocks"))
    )
    improved = materialise(savings.where("blocks > 0").select("crowd"))
    unchanged = members.join(
        materialise(buckets.join(improved, "crowd")), BUCKET_KEY, "left_anti"
    ).withColumn("known", F.col("group"))
    reassigned = (
        rebucketed.join(improved, "crowd")
        .drop("crowd")
        .withColumn("table", F.lit(ANY_BAND))
    )
    return (
        into_tiles(materialise(unchanged.unionByName(reassigned)))
        .drop("group")
        .withColumnRenamed("known", "group")
    )
