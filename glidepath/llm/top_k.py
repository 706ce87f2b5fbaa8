"""Exact top-k maximum inner product search (based on Teflioudi, Gemulla and Mykytiuk, "LEMP", 2015).

An inner product is two norms times a cosine. A query's current k-th best score therefore sets a cosine threshold
for each bucket of vectors with similar norms. A threshold above 1 prunes the whole bucket. A high threshold bounds
each coordinate of a candidate's unit vector to a narrow interval; a low one allows pruning only by norm. The
remaining candidates are scored exactly.

Each query first probes the vectors with the largest norms. The resulting score threshold determines which slabs
(norm classes split into task-sized partitions) it is routed to. Each task searches one slab for one block of
queries, and the partial top-k results are merged.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from glidepath.llm.batches import map_column
from glidepath.llm.columns import quoted_col
from glidepath.llm.vectors import as_matrix, is_finite, unit_rows
from glidepath.operators.rows import create_literal_df
from glidepath.storage.scratch import materialise

# With 8 classes per doubling of the norm, all norms representable as doubles map to fewer than 10,000 classes.
_CLASSES_PER_DOUBLING = 8

# Bounds are widened by this fraction so that rounding errors never prune a tie.
_TOLERANCE = 1e-7

# Approximate cost of a standalone dot product relative to one within a matrix multiplication.
_PAIR_COST = 16
_FOCUS_COORDINATES = 4


@dataclass(frozen=True)
class BlockSizes:
    """Number of vectors per bucket, slab, query block and initial probe. These sizes do not affect the result."""

    bucket_rows: int = 256
    slab_rows: int = 16384
    query_rows: int = 4096
    probe_rows: int = 1024


@dataclass(frozen=True)
class Vectors:
    """A batch of vectors with their IDs, L2 norms (`lengths`) and unit vectors (`units`)."""

    ids: np.ndarray
    values: np.ndarray
    lengths: np.ndarray
    units: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, values: np.ndarray) -> "Vectors":
        """Build a batch from a matrix, computing the norm and unit vector of each row."""
        return cls(
            np.asarray(ids), values, np.linalg.norm(values, axis=1), unit_rows(values)
        )

    def __getitem__(self, rows: np.ndarray | slice) -> "Vectors":
        return Vectors(
            self.ids[rows], self.values[rows], self.lengths[rows], self.units[rows]
        )


def _dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products. Integer results are exact, and saturate at the int64 limits on overflow."""
    products = (left * right).sum(axis=1)
    if products.dtype.kind == "i":
        approx_products = (left.astype(np.float64) * right).sum(axis=1)
        limits = np.iinfo(np.int64)
        products[approx_products - products > limits.max] = limits.max
        products[approx_products - products < limits.min] = limits.min
    return products


class Bucket:
    """Vectors of similar norm, in descending norm order, with a sorted index on each unit-vector coordinate."""

    def __init__(self, members: Vectors):
        self.members = members
        order = np.argsort(members.units.T, axis=1)
        self._rows = order.ravel()
        # Coordinates lie in [-1, 1], so offsetting each successive list by 4 yields a single sorted array.
        self._sorted = (
            np.take_along_axis(members.units.T, order, axis=1)
            + 4 * np.arange(len(order))[:, None]
        ).ravel()

    def candidates(
        self, queries: Vectors, focus: np.ndarray, thresholds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (query, member) indices that may reach the query's threshold, pruning by coordinate, then by norm."""
        max_scores = queries.lengths * self.members.lengths[0]
        cosines = (
            np.divide(
                thresholds,
                max_scores,
                out=np.where(thresholds > 0, 2.0, -1.0),
                where=max_scores > 0,
            )
            - _TOLERANCE
        )
        active_idx = np.flatnonzero(cosines <= 1)
        cosines = np.maximum(cosines[active_idx], -1)
        prefix_sizes = np.searchsorted(
            -self.members.lengths, -cosines * self.members.lengths[0], "right"
        )

        focus = focus[active_idx]
        angles = np.arccos(np.clip(queries.units[active_idx[:, None], focus], -1, 1))
        margins = np.arccos(cosines)[:, None]
        lows = np.cos(np.minimum(angles + margins, np.pi)) - _TOLERANCE
        highs = np.cos(np.maximum(angles - margins, 0)) + _TOLERANCE
        starts = np.searchsorted(self._sorted, lows + 4 * focus)
        ends = np.searchsorted(self._sorted, highs + 4 * focus)
        is_narrow = (ends - starts).min(axis=1) * _PAIR_COST < prefix_sizes

        query_idx, member_idx = self._within(
            *(bounds[is_narrow] for bounds in (focus, lows, highs, starts, ends))
        )
        yield active_idx[is_narrow][query_idx], member_idx
        wide_idx = active_idx[~is_narrow]
        prefix = self.members.values[: prefix_sizes[~is_narrow].max(initial=0)].astype(
            np.float64
        )
        approx_scores = queries.values[wide_idx].astype(np.float64) @ prefix.T
        query_idx, member_idx = np.nonzero(
            approx_scores >= (thresholds - _TOLERANCE * max_scores)[wide_idx, None]
        )
        yield wide_idx[query_idx], member_idx

    def _within(
        self,
        focus: np.ndarray,
        lows: np.ndarray,
        highs: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ):
        """Scan each query's most selective interval and keep the members that also fall in its other intervals."""
        shortest = np.arange(len(focus)), (ends - starts).argmin(axis=1)
        starts, sizes = starts[shortest], (ends - starts)[shortest]
        query_idx = np.repeat(np.arange(len(focus)), sizes)
        member_idx = self._rows[
            np.arange(len(query_idx)) + (starts - (np.cumsum(sizes) - sizes))[query_idx]
        ]
        coordinates = self.members.units[member_idx[:, None], focus[query_idx]]
        in_bounds = (
            (lows[query_idx] <= coordinates) & (coordinates <= highs[query_idx])
        ).all(axis=1)
        return query_idx[in_bounds], member_idx[in_bounds]


class Search:
    """Tracks the running top-k results for each query in a block."""

    def __init__(self, queries: Vectors, k: int, thresholds: np.ndarray):
        self.queries = queries
        self.k = k
        self.needed = np.array(thresholds, np.float64)
        self.askers, self.ids = np.empty((2, 0), np.int64)
        self.scores = np.empty(0, queries.values.dtype)
        self._focus = np.argsort(-np.abs(queries.units), axis=1)[:, :_FOCUS_COORDINATES]

    def scan(self, slab: Vectors, bucket_rows: int, skip_own_id: bool) -> "Search":
        """Search the buckets of a slab in descending norm order."""
        slab = slab[np.argsort(-slab.lengths)]
        batch_size = 2**21 // slab.values.shape[1] + 1
        for bucket_start in range(0, len(slab.ids), bucket_rows):
            members = slab[bucket_start : bucket_start + bucket_rows]
            query_idx, member_idx = map(
                np.concatenate,
                zip(
                    *Bucket(members).candidates(self.queries, self._focus, self.needed)
                ),
            )
            if skip_own_id:
                is_not_self = self.queries.ids[query_idx] != members.ids[member_idx]
                query_idx = query_idx[is_not_self]
                member_idx = member_idx[is_not_self]
            for start in range(0, len(member_idx), batch_size):
                query_batch = query_idx[start : start + batch_size]
                member_batch = member_idx[start : start + batch_size]
                self._keep_best(
                    query_batch,
                    members.ids[member_batch],
                    _dot_products(
                        self.queries.values[query_batch], members.values[member_batch]
                    ),
                )
        return self

    def _keep_best(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        query_idx, ids, scores = map(
            np.concatenate,
            zip((self.askers, self.ids, self.scores), (query_idx, ids, scores)),
        )
        order = np.lexsort((~ids, scores, ~query_idx))[::-1]
        ranks = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        kth = order[ranks == self.k - 1]
        top_k = order[ranks < self.k]
        self.needed[query_idx[kth]] = np.maximum(
            self.needed[query_idx[kth]], scores[kth]
        )
        self.askers, self.ids, self.scores = query_idx[top_k], ids[top_k], scores[top_k]


def _probe(
    vectors: pa.Array,
    longest: Vectors,
    k: int,
    bucket_rows: int,
    tops: np.ndarray,
    ends: np.ndarray,
) -> list:
    """Return each query's k-th best score among the largest-norm vectors, and how many slabs could still reach it."""
    queries = Vectors.of(
        np.arange(len(vectors)), as_matrix(vectors, longest.values.shape[1])
    )
    thresholds = (
        Search(queries, k, np.full(len(vectors), -np.inf))
        .scan(longest, bucket_rows, skip_own_id=False)
        .needed
    )
    min_norms = np.divide(
        thresholds, queries.lengths, out=np.zeros(len(thresholds)), where=thresholds > 0
    ) * (1 - _TOLERANCE)
    return [thresholds, ends[np.searchsorted(-tops, -min_norms, "right")]]


def _prepare_vectors(
    df: DataFrame, id_col: str, vector_col: str, element_type: str
) -> DataFrame:
    input_df = df.select(
        quoted_col(id_col).cast("bigint"),
        quoted_col(vector_col).cast(f"array<{element_type}>"),
    ).toDF("id", "vector")
    valid_df = input_df.where(F.col("id").isNotNull() & is_finite(F.col("vector")))
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    deduped_df = valid_df.groupBy("id").agg(F.min("vector").alias("vector"))
    return materialise(
        deduped_df.withColumn("length", F.sqrt(squared_norm)).where(
            F.col("length") < math.inf
        )
    )


def quantise(vector: Column, scale: int) -> Column:
    """Quantise each component to `floor(scale * x)`, computed in double precision, so that scores are exact.

    The result is null unless all components are finite.
    """
    return F.when(
        is_finite(vector),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)),
    )


def top_k_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = True,
    blocks: BlockSizes = BlockSizes(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return up to k of the largest inner products per query, as `query_id`, `rank`, `vec_id` and `score`.

    Scores are integers if both inputs hold integers, and doubles otherwise. Ties are broken by ascending ID. A row is
    dropped if its ID or vector is null, a component is null or non-finite, or its norm overflows a double. Zero
    vectors are kept, and vectors with fewer dimensions are zero-padded. Rows are deduplicated by ID, keeping the
    lexicographically smallest vector. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k is at least 1")
    input_types = [
        df.select(quoted_col(vector_col)).schema[0].dataType.elementType
        for df in (queries, candidates)
    ]
    element_type = (
        "bigint"
        if all(isinstance(data_type, IntegralType) for data_type in input_types)
        else "double"
    )
    query_df, corpus_df = (
        _prepare_vectors(df, id_col, vector_col, element_type)
        for df in (queries, candidates)
    )
    corpus_df = corpus_df.withColumn(
        "class",
        F.floor(F.log2(F.greatest("length", F.lit(1e-200))) * _CLASSES_PER_DOUBLING),
    )

    agg_exprs = (
        F.count("*").alias("rows"),
        F.max("length").alias("top"),
        F.max(F.size("vector")).alias("width"),
    )
    class_stats = sorted(
        corpus_df.groupBy("class").agg(*agg_exprs).collect(), reverse=True
    )
    num_queries, _, query_width = query_df.agg(*agg_exprs).first()
    width = max([1, query_width or 0, *(row["width"] for row in class_stats)])
    slab_offsets = np.cumsum(
        [0, *(math.ceil(row["rows"] / blocks.slab_rows) for row in class_stats)]
    )
    num_blocks = num_queries // blocks.query_rows + 1

    probe_table = (
        corpus_df.orderBy(F.desc("length"), "id").limit(blocks.probe_rows).toArrow()
    )
    probe = partial(
        _probe,
        longest=Vectors.of(probe_table["id"], as_matrix(probe_table["vector"], width)),
        k=k + skip_own_id,
        bucket_rows=blocks.bucket_rows,
        tops=np.array([row["top"] for row in class_stats]),
        ends=slab_offsets,
    )
    query_tiles_df = (
        map_column(
            query_df,
            F.col("vector"),
            probe,
            "needed double, slabs bigint",
            ["id", "vector"],
        )
        .where("slabs > 0")
        .selectExpr(
            "*",
            f"pmod(xxhash64(id), {num_blocks}) AS block",
            "explode(sequence(0, slabs - 1)) AS slab",
        )
    )
    layout = [
        (row["class"], int(start), int(end - start))
        for row, start, end in zip(class_stats, slab_offsets, slab_offsets[1:])
    ]
    layout_df = create_literal_df(
        corpus_df.sparkSession, layout, "class bigint, first bigint, slabs bigint"
    )
    tile_exprs = (
        "first + pmod(xxhash64(id), slabs) AS slab",
        f"explode(sequence(0L, {num_blocks - 1})) AS block",
    )
    corpus_tiles_df = corpus_df.join(F.broadcast(layout_df), "class").selectExpr(
        "id", "vector", *tile_exprs
    )

    def search_slab(block: pa.Table, slab: pa.Table) -> pa.Table:
        query_vectors, members = (
            Vectors.of(table["id"], as_matrix(table["vector"], width))
            for table in (block, slab)
        )
        search = Search(query_vectors, k, block["needed"].to_numpy())
        if len(block):
            search.scan(members, blocks.bucket_rows, skip_own_id)
        return pa.table(
            {
                "query_id": query_vectors.ids[search.askers],
                "vec_id": search.ids,
                "score": search.scores,
            }
        )

    # Tiles are compute-heavy for their size, so fix the partition count to keep Spark from coalescing them.
    num_partitions = int(
        corpus_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    left, right = (
        df.repartition(num_partitions, "slab", "block").groupBy("slab", "block")
        for df in (query_tiles_df, corpus_tiles_df)
    )
    matches_df = left.cogroup(right).applyInArrow(
        search_slab, f"query_id bigint, vec_id bigint, score {element_type}"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )
