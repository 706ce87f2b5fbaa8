"""Test embedding deduplication against a brute-force cosine similarity matrix."""

import math

import numpy as np
import pytest

from glidepath.llm import embedding_dedup
from glidepath.llm.embedding_dedup import (
    HashTables,
    Sketcher,
    find_near_duplicate_vectors,
)
from glidepath.llm.vectors import unit_rows
from glidepath.operators.rows import create_literal_df
from tests.llm.corpus import find_connected_components

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def _make_vectors_at_cosine(rng, unit_vectors, cosine):
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = unit_rows(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return unit_vectors * cosine + orthogonal * np.sqrt(1 - cosine**2)


def _brute_force_dedup(vectors):
    adjacency = unit_rows(vectors) @ unit_rows(vectors).T >= 0.95
    components = find_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (vec_id, adjacency[vec_id].sum() - 1, component_id, vec_id == component_id)
        for vec_id, component_id in components.items()
    ]


def _collect_near_duplicates(spark, vectors, **options):
    embeddings_df = create_literal_df(
        spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA
    )
    return sorted(
        map(tuple, find_near_duplicate_vectors(embeddings_df, **options).collect())
    )


@pytest.mark.parametrize("vectors", [100, 10**7])
def test_lsh_recall_at_threshold_holds_across_corpus_sizes(vectors):
    rng = np.random.RandomState(1)
    unit_vectors = unit_rows(rng.standard_normal((3000, 64)))
    tables = HashTables.tuned(vectors, 64, 0.95, 1e-3, seed=0)
    assert (
        tables.keys(unit_vectors)
        == tables.keys(_make_vectors_at_cosine(rng, unit_vectors, 0.95))
    ).any(axis=1).mean() > 0.996


@pytest.mark.parametrize("cosine, least, most", [(0.95, 1, 1), (0.5, 0, 0.01)])
def test_sketch_filter_accepts_similar_pairs_and_rejects_dissimilar_pairs(
    cosine, least, most
):
    rng = np.random.RandomState(4)
    unit_vectors = unit_rows(rng.standard_normal((20_000, 64)))
    sketcher = Sketcher.tuned(64, 0.95, 1e-6, seed=0)
    sketch_diffs = sketcher.sketches(unit_vectors).astype(float) - sketcher.sketches(
        _make_vectors_at_cosine(rng, unit_vectors, cosine)
    )
    assert (
        least <= (np.linalg.norm(sketch_diffs, axis=1) <= sketcher.reach).mean() <= most
    )


def test_fetches_only_candidate_vectors_and_not_for_every_hash_table(
    spark, monkeypatch
):
    rng = np.random.RandomState(5)
    base_vectors = unit_rows(rng.standard_normal((1000, 64)))
    vectors = np.vstack(
        [_make_vectors_at_cosine(rng, base_vectors[:50], 0.9999), base_vectors]
    )
    fetched_dfs = []
    original_map_tiles = embedding_dedup.map_tiles
    monkeypatch.setattr(
        embedding_dedup,
        "map_tiles",
        lambda df, *args: fetched_dfs.append(df) or original_map_tiles(df, *args),
    )
    assert _collect_near_duplicates(spark, vectors) == _brute_force_dedup(vectors)
    fetched_ids = [row.id for row in fetched_dfs[0].select("id").collect()]
    assert set(fetched_ids) == set(range(100))
    assert (
        len(fetched_ids)
        < 100 * HashTables.tuned(len(vectors), 64, 0.95, 1e-3, seed=0).count / 4
    )


@pytest.mark.parametrize("block_rows", [16, 512])
def test_link_counts_and_components_match_brute_force(spark, block_rows):
    rng = np.random.RandomState(2)
    base_vectors = unit_rows(rng.standard_normal((200, 32)))
    near_threshold = _make_vectors_at_cosine(
        rng, base_vectors[:100], rng.uniform(0.93, 0.97, (100, 1))
    )
    loose_cluster = _make_vectors_at_cosine(
        rng, base_vectors[[100] * 150], rng.uniform(0.96, 1, (150, 1))
    )
    chain = [base_vectors[[101]]]
    for _ in range(20):
        chain.append(_make_vectors_at_cosine(rng, chain[-1], 0.96))
    duplicates = [loose_cluster[[0] * 40], 7 * base_vectors[:5]]
    vectors = rng.permutation(
        np.vstack([base_vectors, near_threshold, loose_cluster, *duplicates, *chain])
    )
    assert _collect_near_duplicates(
        spark, vectors, miss_rate=1e-7, block_rows=block_rows
    ) == _brute_force_dedup(vectors)


def test_counts_links_in_tight_cluster_without_tiling(spark, monkeypatch):
    rng = np.random.RandomState(3)
    cluster = _make_vectors_at_cosine(
        rng, unit_rows(rng.standard_normal((1, 64)))[[0] * 1500], 0.997
    )
    tile_dfs = []
    original_into_tiles = embedding_dedup.into_tiles
    monkeypatch.setattr(
        embedding_dedup,
        "into_tiles",
        lambda members_df: tile_dfs.append(original_into_tiles(members_df))
        or tile_dfs[-1],
    )
    assert _collect_near_duplicates(spark, cluster, block_rows=64) == [
        (vec_id, 1499, 0, vec_id == 0) for vec_id in range(1500)
    ]
    assert tile_dfs[0].count() == 0


def test_handles_edge_case_inputs(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
        [math.inf, 0.0],
    ]
    valid_rows = [
        (10, [1e300, 0.0]),
        (11, [1e-300]),
        (11, [1e-300]),
        (12, [-1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    embeddings_df = create_literal_df(
        spark, [*enumerate(invalid_embeddings), *valid_rows], EMBEDDING_SCHEMA
    ).selectExpr("*", "1 AS id", "2 AS n_links")
    assert list(
        map(
            tuple,
            find_near_duplicate_vectors(embeddings_df).orderBy("vec_id").collect(),
        )
    ) == [
        (None, 0, None, True),
        *((vec_id, 0, vec_id, True) for vec_id in range(8)),
        (10, 1, 10, True),
        (11, 1, 10, False),
        (11, 1, 10, False),
        (12, 0, 12, True),
    ]
    assert find_near_duplicate_vectors(embeddings_df.limit(0)).collect() == []
