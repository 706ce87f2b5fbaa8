"""Find near-duplicate documents using similarity sketches, LSH banding and exact comparison of shingle sets.

1. Sketch each text once. Documents with identical shingle sets are represented by the one with the smallest id.
2. Assign documents whose sketches match in a band to the same bucket.
3. Compare every member with its bucket's leader. This connects a cluster of near-duplicates in linear time.
4. Also compare each large cluster with its most central member, and split it into sub-buckets that cover all matches.
5. Compare the remaining unconnected members of each bucket in tiles, so that no match within a bucket is missed.

Sketches prune most pairs before any text is fetched. Every match is verified against the full shingle sets.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glidepath.llm.batches import SMALL_SLICE_VALUES, Ragged, map_column, iter_slices
from glidepath.llm.columns import qualified_col, quoted_col
from glidepath.llm.crowds import (
    ANY_BAND,
    select_cluster_leaders,
    build_cluster_profiles,
    build_cluster_tiles,
    find_hot_buckets,
)
from glidepath.llm.sketches import compute_sketches, build_shingle_sets
from glidepath.llm.tiles import (
    BUCKET_KEY,
    SMALL_BLOCK,
    TILE_COLUMNS,
    Pairs,
    iter_comparisons,
    into_tiles,
    map_tiles,
    screen_tiles,
    find_shared_buckets,
    spanning_edges,
)
from glidepath.operators.components import EDGE_SCHEMA, with_components
from glidepath.storage.scratch import materialise

# Block capacity in shingles, regardless of how few documents they come from.
_BLOCK_SHINGLES = 2**21


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Banding misses a pair of similarity `s` with probability about `(1 - s ** band_rows) ** bands`, by default 3 in
    a million at the threshold. The full-sketch prefilter has a false negative rate below `screen_error`.
    `block_rows` only affects task size.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 42
    band_rows: int = 6
    screen_error: float = 1e-6
    block_rows: int = 512

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_rows, self.block_rows) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(f"{self} is out of range")

    @property
    def sketch_size(self) -> int:
        """The number of bins per sketch."""
        return self.bands * self.band_rows

    @property
    def least_agreement(self) -> int:
        """The minimum number of matching bins, set by a Chernoff bound to keep the miss rate below `screen_error`."""
        size = self.sketch_size
        threshold = self.min_percent / 100
        for matching_bins in range(math.ceil(size * threshold) if threshold < 1 else 0):
            outcomes = (
                (matching_bins, threshold),
                (size - matching_bins, 1 - threshold),
            )
            exponent = sum(
                count * math.log(count / (size * probability))
                for count, probability in outcomes
                if count
            )
            if math.exp(-exponent) > self.screen_error:
                return matching_bins
        return math.floor(size * threshold)


def _sketch_texts(texts: pa.Array, similarity: SimilarityConfig) -> list:
    shingle_sets = build_shingle_sets(texts, similarity.shingle_words)
    # Keep one byte per bin. Bytes collide with probability 1/256, which can only add candidates.
    sketches = compute_sketches(shingle_sets, similarity.sketch_size).astype(np.uint8)
    digests = pa.array(
        [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets],
        pa.binary(),
    )
    return [
        shingle_sets.lengths(),
        digests,
        pa.array(map(np.ndarray.tobytes, sketches), pa.binary()),
    ]


def _generate_candidate_pairs(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> Pairs:
    """Yield each row with its candidate matches, skipping pairs that are already connected or share an earlier band."""
    sketches = Ragged.from_binary(batch["sketch"]).values.reshape(len(batch), -1)
    bands = batch["table"].to_numpy()
    groups = batch["group"].to_numpy()
    min_matches = similarity.least_agreement
    for row, others in iter_comparisons(batch):
        is_equal = sketches[others] == sketches[row]
        candidates = np.flatnonzero(
            (is_equal.sum(axis=1, dtype=np.int32) >= min_matches)
            & (groups[others] != groups[row])
        )
        if len(candidates) and bands[row] != ANY_BAND:
            shared_bands = (
                is_equal[candidates]
                .reshape(len(candidates), similarity.bands, -1)
                .all(axis=2)
            )
            candidates = candidates[shared_bands.argmax(axis=1) == bands[row]]
        if len(candidates):
            yield row, candidates + others.start


def _verify_candidates(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> pa.RecordBatch:
    texts = batch["text"].dictionary_encode()
    slices = iter_slices(texts.dictionary, SMALL_SLICE_VALUES)
    dictionary_sets = [
        hashes
        for part in slices
        for hashes in build_shingle_sets(
            texts.dictionary[part], similarity.shingle_words
        )
    ]
    shingle_sets = [dictionary_sets[index] for index in texts.indices.to_numpy()]

    def is_near_duplicate(row: int, other: int) -> bool:
        overlap = len(
            np.intersect1d(shingle_sets[row], shingle_sets[other], assume_unique=True)
        )
        return (
            100 * overlap
            >= similarity.min_percent
            * (len(shingle_sets[row]) + len(shingle_sets[other]) - overlap)
            > 0
        )

    def iter_spanning_pairs() -> Pairs:
        """Yield verified pairs, skipping connected rows so that a duplicate cluster costs one comparison per member."""
        groups = batch["group"].to_numpy().copy()
        for row, others in _generate_candidate_pairs(batch, similarity):
            for other in others[groups[others] != groups[row]]:
                if groups[other] != groups[row] and is_near_duplicate(row, other):
                    groups[groups == groups[other]] = groups[row]
                    yield row, np.array([other])

    return pa.record_batch(
        list(spanning_edges(batch["id"].to_numpy(), iter_spanning_pairs())),
        ["source", "target"],
    )


def _find_tile_edges(
    tiles: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges connecting all matching pairs in the tiles. Text is joined only to rows that pass the prefilter."""
    with_sketches = tiles.select(*TILE_COLUMNS, "group").join(
        candidates.select("id", "sketch"), "id"
    )
    prefiltered = screen_tiles(
        with_sketches, partial(_generate_candidate_pairs, similarity=similarity)
    )
    with_texts = prefiltered.join(candidates.select("id", "text"), "id")
    return materialise(
        map_tiles(
            with_texts, partial(_verify_candidates, similarity=similarity), EDGE_SCHEMA
        )
    )


def _build_leader_tiles(members: DataFrame, loads: DataFrame) -> DataFrame:
    """Build tiles that pair a leader (left side) with each of its followers once, however many buckets they share."""
    followers = materialise(
        members.where("id <> leader")
        .select("leader", "id")
        .distinct()
        .join(loads, "id")
    )
    leaders = materialise(
        followers.groupBy("leader").agg(
            F.ceil(F.sum("load") / SMALL_BLOCK).alias("tiles")
        )
    )
    left = leaders.selectExpr(
        "leader", "leader AS id", "explode(sequence(0, tiles - 1)) AS tile"
    )
    right = followers.join(leaders, "leader").selectExpr(
        "leader", "id", "pmod(xxhash64(id), tiles) AS tile"
    )
    side_exprs = "id AS group", "id = leader AS is_left", "id <> leader AS is_right"
    return left.union(right).selectExpr(
        f"{ANY_BAND} AS table", "leader AS bucket", "tile", "id", *side_exprs
    )


def _find_duplicate_edges(
    sketches: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges between distinct shingle sets that preserve the connected components of the similarity graph."""
    band_rows = similarity.band_rows
    band_hashes = F.array(
        *(
            F.xxhash64(F.substring("sketch", band * band_rows + 1, band_rows))
            for band in range(similarity.bands)
        )
    )
    members = find_shared_buckets(
        sketches.select("id", F.posexplode(band_hashes).alias(*BUCKET_KEY))
    )
    load = F.least(
        F.greatest(
            F.col("n_shingles") / _BLOCK_SHINGLES, F.lit(1 / similarity.block_rows)
        ),
        F.lit(1.0),
    )
    candidates = materialise(
        sketches.join(members.select("id").distinct(), "id", "left_semi")
        .join(texts.where("text IS NOT NULL"), "id")
        .select("id", "sketch", "text", load.alias("load"))
        .distinct()
    )
    loads = candidates.select("id", "load")
    edges = _find_tile_edges(
        _build_leader_tiles(members, loads), candidates, similarity
    )
    groups = with_components(loads, "id", edges).withColumnRenamed("component", "group")
    followers = materialise(
        members.where("size > 2 AND id <> leader")
        .select(*BUCKET_KEY, "id")
        .join(groups, "id")
    )
    hot_buckets = find_hot_buckets(followers)
    if hot_buckets.isEmpty():
        return edges.union(
            _find_tile_edges(into_tiles(followers), candidates, similarity)
        )
    min_percent = similarity.min_percent
    profiles = build_cluster_profiles(
        followers,
        hot_buckets,
        candidates.select("id", "text"),
        similarity.shingle_words,
        min_percent,
    )
    edges = edges.union(
        _find_tile_edges(
            _build_leader_tiles(select_cluster_leaders(profiles, min_percent), loads),
            candidates,
            similarity,
        )
    )
    groups = with_components(loads, "id", edges).withColumnRenamed("component", "group")
    tiles = build_cluster_tiles(
        followers,
        hot_buckets,
        materialise(profiles.drop("group").join(groups, "id")),
        min_percent,
    )
    return edges.union(_find_tile_edges(tiles, candidates, similarity))


def find_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (smallest id in the connected component) and `kept` for each row.

    Texts are never truncated. A text that is null or has no words has an empty shingle set and no matches. A row with
    a null id has no matches and no component, and is kept. Rows that share an id are treated as one document, and
    each gets an output row. Other columns are ignored.
    """
    texts = documents.select(
        quoted_col(doc_id).cast("bigint").alias("id"),
        quoted_col(text).cast("binary").alias("text"),
    )
    sketch_schema = "n_shingles bigint, digest binary, sketch binary"
    sketches = materialise(
        map_column(
            texts,
            F.col("text"),
            partial(_sketch_texts, similarity=similarity),
            sketch_schema,
            ["id"],
        )
    )
    eligible = sketches.where("id IS NOT NULL AND n_shingles > 0")
    representatives = materialise(
        eligible.groupBy("digest").agg(F.min("id").alias("id"))
    )
    deduplicated = materialise(
        eligible.join(representatives, ["id", "digest"], "left_semi")
        .distinct()
        .drop("digest")
    )

    components = materialise(
        with_components(
            representatives,
            "id",
            _find_duplicate_edges(deduplicated, texts, similarity),
        ).drop("id")
    )
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return sketches.join(components, "digest", "left").select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, with all their columns, deduplicated by id and text."""
    duplicates = materialise(
        find_near_duplicates(documents, similarity, doc_id, text)
        .where("NOT kept")
        .select("doc_id")
    )
    retained = documents.join(
        duplicates,
        qualified_col(documents, doc_id) == duplicates["doc_id"],
        "left_anti",
    )
    return retained.dropDuplicates([doc_id, text])
