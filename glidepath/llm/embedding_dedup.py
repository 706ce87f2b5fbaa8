"""Find near-duplicate embeddings with p-stable LSH (Datar, Immorlica, Indyk and Mirrokni, 2004).

On the unit sphere, high cosine similarity means short Euclidean distance. Each hash table quantises a few Gaussian
projections of a vector into cells, and vectors that share all cells of a table are compared exactly. A pair is counted
only in the first table where it collides, so links are counted without being materialised. Most collisions are false
positives, and a sketch of a few more projections filters them out before any full vector is fetched.

Two kinds of dense clusters are handled in linear time. Identical vectors are deduplicated into one weighted vector.
Vectors within half the threshold angle of a centroid form a core in which all pairs are linked, so their links are
counted without pairwise comparison.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glidepath.llm.batches import Ragged, map_column
from glidepath.llm.columns import fingerprint, quoted_col
from glidepath.llm.tiles import (
    BUCKET_KEY,
    Pairs,
    iter_comparisons,
    into_tiles,
    map_tiles,
    screen_tiles,
    find_shared_buckets,
    spanning_edges,
)
from glidepath.llm.vectors import as_matrix, is_finite, unit_rows
from glidepath.operators.components import with_components
from glidepath.storage.scratch import materialise

# Dense clusters beyond this limit fall back to regular tiled comparison.
MAX_CORES = 256

# Cell width as a multiple of the distance threshold, and the target number of false positives per vector per table.
_CELL_WIDTH = 4.0
_FALSE_POSITIVES_PER_TABLE = 0.1

# A sketch stores one byte per projection, with `_SKETCH_STEPS` quantisation steps per standard deviation.
_SKETCH_BYTES = 32
_SKETCH_STEPS = 32
# The sketch filter's miss rate, as a fraction of the miss rate allowed for the hash tables.
_SKETCH_MISS_FRACTION = 1e-3

_PROJECTION_BATCH_SIZE = 2**19


def _collision_probability(width: float, distance: float) -> float:
    ratio = width / distance
    return math.erf(ratio / math.sqrt(2)) - math.sqrt(2 / math.pi) / ratio * (
        1 - math.exp(-(ratio**2) / 2)
    )


@dataclass(frozen=True)
class HashTables:
    """`count` LSH tables, each with `projections` quantised projections, for vectors of length `dimensions`."""

    dimensions: int
    projections: int
    count: int
    width: float
    seed: int

    @classmethod
    def tuned(
        cls,
        vectors: int,
        dimensions: int,
        min_cosine: float,
        miss_rate: float,
        seed: int,
    ) -> "HashTables":
        """Choose enough projections to separate unrelated vectors, then enough tables to meet the target miss rate."""
        max_distance = math.sqrt(2 - 2 * min_cosine)
        width = _CELL_WIDTH * max_distance
        p_near, p_far = (
            _collision_probability(width, distance)
            for distance in (max_distance, math.sqrt(2))
        )
        projections = math.ceil(
            math.log(_FALSE_POSITIVES_PER_TABLE / max(vectors, 1), p_far)
        )
        return cls(
            dimensions,
            projections,
            math.ceil(math.log(miss_rate, 1 - p_near**projections)),
            width,
            seed,
        )

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Compute each unit vector's bucket key in every table."""
        rng = np.random.RandomState(self.seed)
        # Rounding to these grids makes every sum exact, so all machines assign a vector to the same cells.
        directions = (
            np.rint(
                rng.standard_normal((self.dimensions, self.count * self.projections))
                * 2**12
            )
            / 2**12
        )
        points = np.rint(unit_vectors * 2**24) / 2**24
        shifts = rng.uniform(0, self.width, directions.shape[1])
        multipliers = rng.randint(2**63 - 1, size=self.projections, dtype=np.int64) | 1
        keys = []
        for chunk in np.array_split(
            points, len(points) * len(shifts) // _PROJECTION_BATCH_SIZE + 1
        ):
            cells = np.floor((chunk @ directions + shifts) / self.width).astype(
                np.int64
            )
            keys.append(
                cells.reshape(len(chunk), self.count, self.projections) @ multipliers
            )
        return np.concatenate(keys)


@dataclass(frozen=True)
class Sketcher:
    """Finely quantised projections. Sketches of linked vectors are within distance `reach`, up to a chosen miss rate."""

    dimensions: int
    reach: float
    seed: int

    @classmethod
    def tuned(
        cls, dimensions: int, min_cosine: float, miss_rate: float, seed: int
    ) -> "Sketcher":
        """Derive `reach` from the chi-squared tail bound of Laurent and Massart (2000), plus per-byte rounding error."""
        neg_log_miss_rate = -math.log(miss_rate)
        chi2_bound = (
            _SKETCH_BYTES
            + 2 * math.sqrt(_SKETCH_BYTES * neg_log_miss_rate)
            + 2 * neg_log_miss_rate
        )
        reach = _SKETCH_STEPS * math.sqrt(
            chi2_bound * (2 - 2 * min_cosine)
        ) + math.sqrt(_SKETCH_BYTES)
        return cls(dimensions, reach, seed)

    def sketches(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Compute an int8 sketch for each unit vector. Clipping can only reduce the distance between two sketches."""
        directions = np.random.RandomState([self.seed, 1]).standard_normal(
            (self.dimensions, _SKETCH_BYTES)
        )
        return np.clip(
            np.rint(unit_vectors @ directions * _SKETCH_STEPS), -127, 127
        ).astype(np.int8)


def _sketch_vectors(vectors: pa.Array, sketcher: Sketcher) -> list:
    sketches = sketcher.sketches(unit_rows(as_matrix(vectors, sketcher.dimensions)))
    return [
        Ragged.from_lengths(
            sketches.ravel(), np.full(len(sketches), _SKETCH_BYTES)
        ).to_binary()
    ]


def _hash_vectors(vectors: pa.Array, tables: HashTables) -> list:
    keys = tables.keys(unit_rows(as_matrix(vectors, tables.dimensions)))
    return [
        Ragged.from_lengths(keys.ravel(), np.full(len(keys), tables.count)).to_list()
    ]


def _compute_hot_bucket_centroids(
    members: DataFrame, points: DataFrame, dimensions: int, min_size: int
) -> np.ndarray:
    """Return the unit centroids of the first table's hot buckets, largest first, up to `MAX_CORES` rows."""
    max_abs = F.array_max(F.transform("vector", F.abs))
    sums = (
        members.where((F.col("table") == 0) & (F.col("size") >= min_size))
        .join(points, "id")
        .select("size", "bucket", max_abs.alias("scale"), "vector")
        .select("size", "bucket", "scale", F.posexplode("vector"))
        .groupBy("size", "bucket", "pos")
        .agg(F.sum(F.col("col") / F.col("scale")).alias("total"))
        .groupBy("size", "bucket")
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "total")))["total"].alias(
                "centre"
            )
        )
    )
    centres = sums.orderBy(F.desc("size"), "bucket").limit(MAX_CORES).collect()
    return unit_rows(
        as_matrix(
            pa.array([row["centre"] for row in centres], pa.list_(pa.float64())),
            dimensions,
        )
    )


def _assign_cores(vectors: pa.Array, centres: np.ndarray, min_cosine: float) -> list:
    cosine_of_half_angle = math.sqrt((1 + min_cosine) / 2) + 1e-9
    is_in_core = (
        unit_rows(as_matrix(vectors, centres.shape[1])) @ centres.T
        >= cosine_of_half_angle
    )
    first_core = np.column_stack([is_in_core, np.ones(len(vectors), bool)]).argmax(
        axis=1
    )
    return [pa.array(first_core, mask=first_core == len(centres))]


def _find_candidate_pairs(batch: pa.RecordBatch, reach: float) -> Pairs:
    """Yield each row with its candidates: the rows outside its core whose sketch distance is at most `reach`."""
    sketches = (
        Ragged.from_binary(batch["sketch"], np.int8)
        .values.reshape(len(batch), -1)
        .astype(np.float32)
    )
    squared_norms = np.square(sketches).sum(axis=1)
    cores = batch["group"].fill_null(-1).to_numpy()
    for row, others in iter_comparisons(batch):
        is_candidate = (
            squared_norms[others] - 2 * (sketches[others] @ sketches[row])
            <= reach**2 - squared_norms[row]
        )
        if cores[row] >= 0:
            is_candidate &= cores[others] != cores[row]
        if is_candidate.any():
            yield row, np.flatnonzero(is_candidate) + others.start


def _compare_candidates(
    batch: pa.RecordBatch, tables: HashTables, min_cosine: float
) -> pa.RecordBatch:
    """For each linked vector in these tiles, return its link count and a target that connects it to all its matches."""
    ids, first_rows, id_indices = np.unique(
        batch["id"].to_numpy(), return_index=True, return_inverse=True
    )
    distinct_vectors = unit_rows(
        as_matrix(batch["vector"].take(first_rows), tables.dimensions)
    )
    unit_vectors = distinct_vectors[id_indices]
    keys = tables.keys(distinct_vectors)[id_indices]
    table, copies, cores = (
        batch[name].fill_null(-1).to_numpy() for name in ("table", "copies", "group")
    )
    link_counts = np.zeros(len(ids), np.int64)

    def find_and_count_links() -> Pairs:
        for row, others in iter_comparisons(batch):
            is_same_core = (cores[others] == cores[row]) & (cores[row] >= 0)
            linked = (
                np.flatnonzero(
                    (unit_vectors[others] @ unit_vectors[row] >= min_cosine)
                    & ~is_same_core
                )
                + others.start
            )
            if len(linked):
                linked = linked[
                    (keys[linked, : table[row]] != keys[row, : table[row]]).all(axis=1)
                ]
                link_counts[id_indices[row]] += copies[linked].sum()
                link_counts[id_indices[linked]] += copies[row]
                yield row, linked

    sources, targets = spanning_edges(id_indices, find_and_count_links())
    target_ids = ids.copy()
    target_ids[sources] = ids[targets]
    return pa.record_batch(
        [ids, link_counts, target_ids], ["id", "links", "target"]
    ).filter(link_counts > 0)


def _find_similarity_links(
    points: DataFrame,
    tables: HashTables,
    sketcher: Sketcher,
    min_cosine: float,
    block_rows: int,
) -> DataFrame:
    """Return rows of `id`, `links` and `target`. Per point, `links` sums to its link count and the targets connect its matches."""
    hashed = map_column(
        points,
        F.col("vector"),
        partial(_hash_vectors, tables=tables),
        "keys array<bigint>",
        ["id"],
    )
    members = find_shared_buckets(
        hashed.select("id", F.posexplode("keys").alias(*BUCKET_KEY))
    )
    centres = _compute_hot_bucket_centroids(
        members, points, tables.dimensions, block_rows // 8
    )
    assign_cores = partial(_assign_cores, centres=centres, min_cosine=min_cosine)
    core_members = materialise(
        map_column(
            points, F.col("vector"), assign_cores, "group bigint", ["id", "copies"]
        ).dropna()
    )

    cores = core_members.groupBy("group").agg(
        F.sum("copies").alias("size"), F.min("id").alias("target")
    )
    core_links = core_members.join(F.broadcast(cores), "group").selectExpr(
        "id", "size - copies AS links", "target"
    )
    grouped = members.join(core_members, "id", "left").select(
        *BUCKET_KEY, "id", "group", F.lit(1 / block_rows).alias("load")
    )
    sketches = materialise(
        map_column(
            points,
            F.col("vector"),
            partial(_sketch_vectors, sketcher=sketcher),
            "sketch binary",
            ["id"],
        )
    )
    candidates = screen_tiles(
        into_tiles(grouped).join(sketches, "id"),
        partial(_find_candidate_pairs, reach=sketcher.reach),
    )
    compare = partial(_compare_candidates, tables=tables, min_cosine=min_cosine)
    tile_links = map_tiles(
        candidates.drop("sketch").join(points, "id"),
        compare,
        "id bigint, links bigint, target bigint",
    )
    return materialise(tile_links.union(core_links))


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    miss_rate: float = 1e-3,
    block_rows: int = 512,
    seed: int = 0,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` (the smallest id in the connected component) and `kept` for every row.

    Every link has a cosine similarity of at least `min_cosine`, in double precision. A pair exactly at the threshold is
    missed with probability about `miss_rate` regardless of row count, and closer pairs far more rarely. `block_rows`
    only controls task size.

    A vector that is null, empty or zero, or has a null or non-finite element, has no links. Shorter vectors are treated
    as zero-padded. A row with a null id has no links and no component, and is kept. Rows with a duplicate id are treated
    as one vector (the one with the smallest hash if they differ) and all get its result. Other columns are ignored.
    """
    if not (0 < min_cosine < 1 and 0 < miss_rate < 1 and block_rows > 0):
        raise ValueError(
            "the cosine and the miss rate lie between 0 and 1, and a block has rows"
        )
    vector_col = F.col("vector")
    input_df = embeddings.select(
        quoted_col(vec_id).cast("bigint"), quoted_col(vector).cast("array<double>")
    ).toDF("id", "vector")
    valid_df = input_df.where(
        F.col("id").isNotNull()
        & is_finite(vector_col)
        & F.exists(vector_col, lambda value: value != 0)
    )
    with_digests = valid_df.withColumn("digest", fingerprint(vector_col))
    digests = materialise(
        with_digests.groupBy("id").agg(F.min("digest").alias("digest"))
    )
    representatives = digests.groupBy("digest").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    points = materialise(
        with_digests.join(representatives, ["id", "digest"]).distinct()
    )

    num_vectors, dimensions = points.agg(
        F.count("*"), F.max(F.size(vector_col))
    ).first()
    tables = HashTables.tuned(num_vectors, dimensions or 1, min_cosine, miss_rate, seed)
    sketcher = Sketcher.tuned(
        tables.dimensions, min_cosine, miss_rate * _SKETCH_MISS_FRACTION, seed
    )
    links = _find_similarity_links(
        points.drop("digest"), tables, sketcher, min_cosine, block_rows
    )
    link_counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    components = with_components(
        points.drop("vector"), "id", links.selectExpr("id AS source", "target")
    )
    by_digest = components.join(link_counts, "id", "left").selectExpr(
        "digest", "component", "copies - 1 + coalesce(links, 0) AS n_links"
    )
    results = digests.join(materialise(by_digest), "digest")
    component = F.coalesce("component", "id")
    return input_df.join(results, "id", "left").select(
        F.col("id").alias("vec_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )
