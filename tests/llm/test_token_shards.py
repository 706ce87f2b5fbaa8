"""Test best-fit packing against a linear search, and token shards with write/read round trips."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from glidepath.llm import queries
from glidepath.llm.token_shards import (
    best_fit_decreasing,
    read_token_shards,
    write_token_shards,
)
from glidepath.llm.tokens import DocumentTokenizer, get_vocabulary_path
from glidepath.operators.rows import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, make_random_text

END_OF_TEXT_ID = queries.END_OF_TEXT_ID


@pytest.fixture(scope="module")
def tokenizer():
    return DocumentTokenizer(
        get_vocabulary_path(queries.TOKENIZER_FILE), END_OF_TEXT_ID
    )


@pytest.mark.parametrize("capacity", [1, 7, 16, 100])
def test_best_fit_decreasing_matches_linear_search(capacity):
    rng = random.Random(capacity)
    lengths = [rng.randint(1, capacity) for _ in range(400)]
    expected_free_space = []
    for length in sorted(lengths, reverse=True):
        expected_free_space.append(capacity)
        expected_free_space[
            expected_free_space.index(
                min(space for space in expected_free_space if space >= length)
            )
        ] -= length
    bins = best_fit_decreasing(lengths, capacity)
    assert sorted(sum(bins, [])) == list(range(400))
    free_space = [
        capacity - sum(lengths[item] for item in bin_items) for bin_items in bins
    ]
    assert sorted(free_space) == sorted(
        space for space in expected_free_space if space < capacity
    )


def test_round_trip_preserves_tokens_and_position_ids(
    spark, folder, tokenizer, plain_ids
):
    rng = random.Random(1)
    texts = EDGE_CASE_TEXTS + [
        make_random_text(rng, rng.randint(1, 40)) for _ in range(200)
    ]
    manifest = write_token_shards(
        make_documents_df(spark, texts), folder, tokenizer, 64, shard_bytes=50_000
    ).collect()
    assert len(manifest) > 2

    segments = defaultdict(dict)
    for row in read_token_shards(folder).collect():
        ids, positions = (
            np.frombuffer(matrix_row, "<u2").tolist()
            for matrix_row in (row.input_ids, row.position_ids)
        )
        padding = 64 - row.cu_seqlens[-1]
        assert (
            ids[64 - padding :] == [END_OF_TEXT_ID] * padding
            and positions[64 - padding :] == [0] * padding
        )
        for doc_id, start, (begin, end) in zip(
            row.doc_ids, row.starts, pairwise(row.cu_seqlens), strict=True
        ):
            assert positions[begin:end] == list(range(end - begin))
            segments[doc_id][start] = ids[begin:end]
    for doc_index, text in enumerate(texts):
        ids = [*plain_ids(text), END_OF_TEXT_ID]
        assert segments[doc_index] == {
            start: ids[start : start + 64] for start in range(0, len(ids), 64)
        }

    with np.load(folder.below(manifest[0].file)) as shard:
        assert (
            shard["input_ids"].shape
            == shard["position_ids"].shape
            == (manifest[0].sequences, 64)
        )


def test_shards_are_independent_of_partitioning_and_orphaned_files(
    spark, folder, tmp_path, tokenizer
):
    documents_df = make_documents_df(spark, ["equal length"] * 300)
    write_token_shards(
        documents_df.repartition(7), folder / "one", tokenizer, 16, shard_bytes=9000
    )
    write_token_shards(
        documents_df.coalesce(1),
        folder / "other place",
        tokenizer,
        16,
        shard_bytes=9000,
    )
    (tmp_path / "one" / "shard-0000000-lost.npz").write_bytes(b"half a file")
    repartitioned_rows, coalesced_rows = (
        sorted(read_token_shards(folder / name).collect())
        for name in ("one", "other place")
    )
    assert repartitioned_rows == coalesced_rows
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_shards(documents_df, folder / "one", tokenizer)


def test_heavily_duplicated_row_does_not_skew_shards(spark, folder, tokenizer):
    documents_df = spark.range(3001).selectExpr(
        "IF(id < 1000, id, NULL) AS doc_id", "'the same words' AS text"
    )
    manifest = write_token_shards(
        documents_df, folder, tokenizer, 16, shard_bytes=60_000
    ).collect()
    doc_id_counts = Counter(
        doc_id for row in read_token_shards(folder).collect() for doc_id in row.doc_ids
    )
    assert doc_id_counts == dict.fromkeys(range(1000), 1) | {None: 2001}
    assert (
        len(manifest) == 8
        and max(shard.segments for shard in manifest) < 1.2 * 3001 / 8
    )


def test_handles_null_ids_duplicates_and_empty_input(spark, folder, tokenizer):
    documents_df = create_literal_df(
        spark,
        [(None, "a", 1), (7, "b", 1), (7, "b", 1)],
        "doc_id bigint, text string, shard int",
    )
    write_token_shards(documents_df, folder / "odd", tokenizer, 8)
    (row,) = read_token_shards(folder / "odd").collect()
    assert (row.doc_ids, row.cu_seqlens) == ([None, 7, 7], [0, 2, 4, 6])
    assert (
        write_token_shards(
            make_documents_df(spark, []), folder / "empty", tokenizer
        ).collect()
        == []
    )
    assert read_token_shards(folder / "empty").collect() == []


def test_corpus_is_packed_with_under_one_percent_padding(spark, data_dir, plain_ids):
    token_count = sum(
        len(plain_ids(row.text)) + 1
        for row in queries.read_table(spark, data_dir, "documents").collect()
    )
    rows = queries.token_matrices(spark, data_dir).collect()
    assert sum(row.n_tokens for row in rows) == token_count > 0.99 * 2048 * len(rows)
