"""Test top-k inner product search against brute force, and check the candidates left after pruning."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from glidepath.definitions import load_definition
from glidepath.llm.queries import nearest_vectors, read_table
from glidepath.llm.top_k import (
    BlockSizes,
    Bucket,
    Search,
    Vectors,
    quantise,
    top_k_products,
)
from glidepath.llm.vectors import unit_rows
from glidepath.operators.rows import create_literal_df
from tests.compare import assert_same_rows, run_sql_on_dataframes

SMALL_BLOCKS = BlockSizes(bucket_rows=32, slab_rows=50, query_rows=20, probe_rows=10)


def _brute_force_top_k(vectors, query_ids, k):
    scores = vectors @ vectors.T
    top_ids = {
        q: sorted(
            set(range(len(vectors))) - {q},
            key=lambda vec_id: (-scores[q, vec_id], vec_id),
        )[:k]
        for q in query_ids
    }
    return [
        (q, rank, vec_id, scores[q, vec_id])
        for q in query_ids
        for rank, vec_id in enumerate(top_ids[q], 1)
    ]


def _make_skewed_norm_vectors(rng):
    return (rng.standard_normal((400, 8)) * rng.lognormal(4, 1, (400, 1))).astype(
        np.int64
    )


def _make_tied_vectors(rng):
    return rng.randint(-1, 2, (400, 3))


def _make_negative_product_vectors(rng):
    return rng.randint(1, 50, (8, 4)) * np.where(np.arange(8) % 7 == 0, -1, 1)[:, None]


def _make_vectors_exceeding_double_precision(rng):
    return 2**30 + rng.randint(0, 3, (100, 4))


@pytest.mark.parametrize(
    "make",
    [
        _make_skewed_norm_vectors,
        _make_tied_vectors,
        _make_negative_product_vectors,
        _make_vectors_exceeding_double_precision,
    ],
)
def test_top_k_matches_brute_force(spark, make):
    vectors = make(np.random.RandomState(1))
    embeddings_df = create_literal_df(
        spark, enumerate(vectors.tolist()), "vec_id bigint, embedding array<bigint>"
    )
    top_k_df = top_k_products(
        embeddings_df.where("vec_id % 7 = 0"), embeddings_df, 5, blocks=SMALL_BLOCKS
    )
    assert sorted(map(tuple, top_k_df.collect())) == _brute_force_top_k(
        vectors, range(0, len(vectors), 7), 5
    )


def test_coordinate_pruning_matches_brute_force():
    vectors = unit_rows(np.random.RandomState(2).standard_normal((3000, 3)))
    block = Vectors.of(np.arange(3000), vectors)
    matches = Search(block[:40], 2, np.full(40, -np.inf)).scan(
        block, 500, skip_own_id=True
    )
    assert list(zip(matches.askers, matches.ids)) == [
        (q, vec_id) for q, _, vec_id, _ in _brute_force_top_k(vectors, range(40), 2)
    ]


def test_local_cosine_threshold_selects_pruning_strategy():
    unit_vectors = unit_rows(np.random.RandomState(3).standard_normal((1000, 3)))
    bucket = Bucket(
        Vectors.of(
            np.arange(1000), unit_vectors * np.linspace(1, 0.9999, 1000)[:, None]
        )
    )
    queries = Vectors.of(np.arange(3), unit_vectors[:3])
    coordinate_candidates, norm_candidates = bucket.candidates(
        queries, np.tile([0, 1, 2], (3, 1)), np.array([0.9995, 0.5, 1.01])
    )
    assert set(coordinate_candidates[0]) == {0} and len(coordinate_candidates[0]) < 10
    assert set(norm_candidates[0]) == {1}


def test_handles_invalid_vectors_duplicates_and_empty_input(spark):
    invalid_rows = [
        (1, None),
        (2, [1.0, None]),
        (3, [math.nan, 1.0]),
        (4, [math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    valid_rows = [(0, [1.0, -0.001]), (5, [0.0, 0.0]), (6, [0.5]), (6, [0.5]), (7, [])]
    embeddings_df = create_literal_df(
        spark, invalid_rows + valid_rows, "vec_id bigint, embedding array<double>"
    )
    embeddings_df = embeddings_df.selectExpr("*", "1 AS score")
    quantised_df = embeddings_df.withColumn(
        "embedding", quantise(F.col("embedding"), 256)
    )
    assert sorted(
        map(
            tuple,
            top_k_products(quantised_df.where("vec_id < 6"), quantised_df, 5).collect(),
        )
    ) == [
        *[(0, 1, 6, 256 * 128), (0, 2, 5, 0), (0, 3, 7, 0)],
        *[(5, 1, 0, 0), (5, 2, 6, 0), (5, 3, 7, 0)],
    ]
    with_self_matches_df = top_k_products(
        embeddings_df.where("vec_id = 6"), embeddings_df, 2, skip_own_id=False
    )
    assert with_self_matches_df.collect() == [(6, 1, 0, 0.5), (6, 2, 6, 0.25)]
    assert (
        top_k_products(embeddings_df, embeddings_df.limit(0), 5).collect()
        == top_k_products(embeddings_df.limit(0), embeddings_df, 5).collect()
        == []
    )


def test_nearest_vectors_matches_sql_definition(spark, data_dir):
    expected = run_sql_on_dataframes(
        load_definition("nearest_vectors"),
        embeddings=read_table(spark, data_dir, "embeddings"),
    )
    assert_same_rows(nearest_vectors(spark, data_dir), expected)
