"""Test sketch error bounds, and near-duplicate detection against a brute-force pairwise comparison."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from glidepath.llm import queries, text_dedup
from glidepath.llm.batches import Ragged
from glidepath.llm.sketches import compute_sketches, build_shingle_sets
from glidepath.llm.text_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from glidepath.llm.tiles import TILE_KEY, into_tiles
from glidepath.operators.rows import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    make_documents_df,
    make_random_text,
)


def _shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def _brute_force_dedup(texts_by_id, width):
    shingle_sets = {
        doc_id: _shingles(text, width) for doc_id, text in texts_by_id.items()
    }
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in itertools.combinations(
            shingle_sets.items(), 2
        )
        if a
        and 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b))
        and 9 * len(a & b) >= 4 * (len(a) + len(b))
    ]
    components = find_connected_components(shingle_sets, edges)
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in components.items()
    )


def _edit_words(rng, text, num_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = make_random_text(rng, 1)
    return " ".join(words)


def _apply_mixed_edits(rng, text, num_edits):
    """Randomly delete, replace or insert words. New words come from a small vocabulary so that edits recur."""
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 3)] = rng.choices(
            ["a", "of", "the"], k=rng.randint(0, 3)
        )
    return " ".join(words)


@pytest.mark.parametrize("width", [1, 2, 5])
def test_shingle_counts_match_reference(width):
    texts = [*EDGE_CASE_TEXTS, "A b a B", "É é", "a\x0bb\x0cc", "one two", "three"]
    assert build_shingle_sets(pa.array(texts), width).lengths().tolist() == [
        len(_shingles(text, width)) for text in texts
    ]


@pytest.mark.parametrize("union", [5, 50, 5000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_within_bounds(union):
    elements = np.random.RandomState(union).randint(
        2**63, size=(400, union), dtype=np.uint64
    )
    superset_sketches, subset_sketches = (
        compute_sketches(
            Ragged.from_lengths(elements[:, :size].ravel(), [size] * 400), 252
        )
        for size in (union, union * 4 // 5)
    )
    jaccard_estimates = (superset_sketches == subset_sketches).mean(axis=1)
    assert superset_sketches.max() < 2**63 and subset_sketches.max() < 2**63
    assert abs(jaccard_estimates.mean() - 0.8) < 0.005
    assert jaccard_estimates.std() < 1.1 * (0.8 * 0.2 / 252) ** 0.5
    assert (
        jaccard_estimates.min() * 252 >= SimilarityConfig().least_agreement > 0.6 * 252
    )
    assert (
        (superset_sketches == subset_sketches)
        .reshape(400, 42, 6)
        .all(axis=2)
        .any(axis=1)
        .all()
    )


def test_sketch_is_independent_of_other_sets_in_batch():
    shingle_sets = build_shingle_sets(
        pa.array(
            ["one", "", make_random_text(random.Random(0), 3000), "a b c d e f g"]
        ),
        2,
    )
    batch_sketches = compute_sketches(shingle_sets, 64)
    for sketch, shingles in zip(batch_sketches, shingle_sets):
        assert (
            sketch
            == compute_sketches(Ragged.from_lengths(shingles, [len(shingles)]), 64)
        ).all()


@pytest.mark.parametrize("width, block_rows", [(2, 4), (5, 512)])
def test_components_match_brute_force(spark, width, block_rows):
    rng = random.Random(width)
    base_text = make_random_text(rng, 150)
    passage = make_random_text(rng, 80)
    near_threshold = [
        _edit_words(rng, base_text, rng.randint(0, 30 // width)) for _ in range(150)
    ]
    chain = list(
        itertools.accumulate(
            range(30),
            lambda text, _: _edit_words(rng, text, 2),
            initial=make_random_text(rng, 120),
        )
    )
    shared_passage_texts = [f"{passage} {make_random_text(rng, 16)}" for _ in range(80)]
    near_duplicates = [
        f"{text} {make_random_text(rng, 20)}" for text in shared_passage_texts[40:]
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        base_text.upper(),
        *near_threshold,
        *chain,
    ]
    texts += shared_passage_texts + near_duplicates
    rng.shuffle(texts)
    result_df = find_near_duplicates(
        make_documents_df(spark, texts), SimilarityConfig(width, block_rows=block_rows)
    )
    assert sorted(map(tuple, result_df.collect())) == _brute_force_dedup(
        dict(enumerate(texts)), width
    )


def test_tile_rows_scale_linearly_with_loose_cluster_size(spark, monkeypatch):
    tile_dfs = []
    original_screen_tiles = text_dedup.screen_tiles
    monkeypatch.setattr(
        text_dedup,
        "screen_tiles",
        lambda df, predicate: tile_dfs.append(df)
        or original_screen_tiles(df, predicate),
    )
    rng, row_counts = random.Random(0), []
    base_text = make_random_text(rng, 150)
    for size in (300, 1200):
        texts = [
            *(_edit_words(rng, base_text, rng.randint(2, 5)) for _ in range(size)),
            base_text,
        ]
        result_df = find_near_duplicates(
            make_documents_df(spark, texts), SimilarityConfig(block_rows=32)
        )
        assert sorted(map(tuple, result_df.collect())) == _brute_force_dedup(
            dict(enumerate(texts)), 5
        )
        row_counts.append(tile_dfs[-1].count())
    assert (
        row_counts[1] < 5 * row_counts[0]
        and row_counts[1] < 1200 * SimilarityConfig().bands / 2
    )


@pytest.mark.parametrize("width", [1, 2, 5])
def test_clusters_with_mixed_lengths_and_sources_match_brute_force(spark, width):
    rng = random.Random(width)
    base_text = make_random_text(rng, 60)
    source_texts = [
        base_text,
        _edit_words(rng, base_text, 10 // width),
        f"{base_text} {make_random_text(rng, 20)}",
        base_text[: len(base_text) * 3 // 4],
    ]
    texts = [
        _apply_mixed_edits(
            rng, rng.choice(source_texts), rng.randint(2, 4 + 12 // width)
        )
        for _ in range(400)
    ]
    texts += [_apply_mixed_edits(rng, text, 2) for text in texts[:100]]
    rng.shuffle(texts)
    result_df = find_near_duplicates(
        make_documents_df(spark, texts), SimilarityConfig(width, block_rows=8)
    )
    assert sorted(map(tuple, result_df.collect())) == _brute_force_dedup(
        dict(enumerate(texts)), width
    )


def test_jaccard_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(200)]
    texts = [
        " ".join(subset)
        for subset in (words[:100], words[:80], words[100:], words[100:179])
    ]
    result_df = find_near_duplicates(
        make_documents_df(spark, texts), SimilarityConfig(shingle_words=1)
    ).orderBy("doc_id")
    assert [row.component_id for row in result_df.collect()] == [0, 0, 2, 3]


def test_tiles_are_bounded_and_cover_only_unresolved_pairs_exactly_once(spark):
    group_expr = "IF(id < 300, 0, NULL) AS group"
    members_df = spark.range(330).selectExpr(
        "0 AS table", "0L AS bucket", "id", group_expr, "0.1D AS load"
    )
    side_aggs = (
        F.collect_list(F.when(F.col(side), F.col("id")))
        for side in ("is_left", "is_right")
    )
    tiles = [
        row[-2:]
        for row in into_tiles(members_df).groupBy(*TILE_KEY).agg(*side_aggs).collect()
    ]
    candidate_pairs = [
        pair
        for left, right in tiles
        for pair in {tuple(sorted(ids)) for ids in itertools.product(left, right)}
    ]
    assert sorted(pair for pair in candidate_pairs if pair[0] != pair[1]) == [
        (left_id, right_id)
        for left_id, right_id in itertools.combinations(range(330), 2)
        if right_id >= 300
    ]
    assert max(len(left) + len(right) for left, right in tiles) < 45


def test_handles_edge_case_inputs(spark):
    text = "the same six words once more"
    rows = [
        (3, text, "x"),
        (3, text, "x"),
        (5, text, "y"),
        (None, text, "z"),
        (6, None, None),
        (7, None, None),
    ]
    docs_df = create_literal_df(spark, rows, "doc_id bigint, text string, kept string")
    assert list(
        map(tuple, find_near_duplicates(docs_df).orderBy("doc_id").collect())
    ) == [
        (None, 2, None, True),
        (3, 2, 3, True),
        (3, 2, 3, True),
        (5, 2, 3, False),
        (6, 0, 6, True),
        (7, 0, 7, True),
    ]
    deduplicated = drop_near_duplicates(docs_df).orderBy("doc_id").collect()
    assert list(map(tuple, deduplicated)) == [rows[3], rows[0], rows[4], rows[5]]
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_duplicate_texts_query_matches_brute_force(spark, data_dir):
    texts_by_id = dict(
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(
        map(tuple, queries.duplicate_texts(spark, data_dir).collect())
    ) == _brute_force_dedup(texts_by_id, 2)
