"""Tests for Hilbert curve keys and sequence packing in Hilbert order."""

import itertools
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from glidepath.llm import queries
from glidepath.llm.curve_packing import (
    hilbert_keys,
    assemble_sequences,
    pack_along_curve,
)
from glidepath.llm.tokens import DocumentTokenizer, get_vocabulary_path
from glidepath.operators.rows import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, make_random_text


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def _assert_contiguous(pieces, sequence_length):
    position = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(position, sequence_length)
        assert 0 < piece.length <= sequence_length - piece.offset
        position += piece.length


def test_packs_each_token_once_and_pads_only_last_sequence(spark, plain_ids):
    tokenizer = queries.packing_tokenizer()
    packed_df = pack_along_curve(
        make_documents_df(spark, EDGE_CASE_TEXTS), tokenizer, sequence_length=100
    )
    pieces = packed_df.collect()
    _assert_contiguous(pieces, 100)
    assert pieces == sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    assert pieces == sorted(pieces, key=lambda piece: piece.hilbert_key)

    ids_by_doc = defaultdict(list)
    for piece in pieces:
        assert piece.start == len(ids_by_doc[piece.doc_id])
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, tokenizer.dtype).tolist()
    assert ids_by_doc == {
        doc_id: [*plain_ids(text), 0] for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    }

    sequences = (
        assemble_sequences(packed_df, tokenizer, 100).orderBy("sequence_id").collect()
    )
    token_bytes = b"".join(piece.ids for piece in pieces)
    assert b"".join(row.ids for row in sequences) == token_bytes.ljust(
        200 * len(sequences), b"\0"
    )


def test_similar_documents_are_packed_together(spark):
    rng = random.Random(1)
    topics = ["ka lo mi nu", "str eng ths pr", "é ou eau oi", "sch ung ber tz"]
    texts = [make_random_text(rng, 300, topics[doc_id % 4]) for doc_id in range(200)]
    pieces = (
        pack_along_curve(make_documents_df(spark, texts), queries.packing_tokenizer())
        .where("start = 0")
        .collect()
    )
    assert (
        np.mean(
            [
                left.doc_id % 4 == right.doc_id % 4
                for left, right in itertools.pairwise(pieces)
            ]
        )
        > 0.85
    )


def test_packing_avoids_skew_from_duplicates_and_ignores_input_partitioning(
    spark, many_tasks
):
    rng = random.Random(2)
    docs_df = make_documents_df(
        spark,
        ["one text, many times"] * 600 + [make_random_text(rng, 5) for _ in range(200)],
    )
    packed_df = pack_along_curve(
        docs_df.repartition(5), queries.packing_tokenizer(), 64
    )
    partition_counts_df = (
        packed_df.where("start = 0")
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert max(count for _, count in partition_counts_df.collect()) < 150
    assert (
        packed_df.collect()
        == pack_along_curve(
            docs_df.coalesce(1), queries.packing_tokenizer(), 64
        ).collect()
    )


def test_handles_edge_case_inputs(spark):
    rows = [(None, "a", 1, 2), (7, "b", 1, 2), (7, "b", 1, 2)]
    docs_df = create_literal_df(
        spark, rows, "doc_id bigint, text string, ids int, position int"
    )
    pieces = pack_along_curve(docs_df, queries.packing_tokenizer(), 4).collect()
    _assert_contiguous(pieces, 4)
    assert sorted(str(piece.doc_id) for piece in pieces) == ["7", "7", "None"]
    assert (
        pack_along_curve(
            make_documents_df(spark, []), queries.packing_tokenizer()
        ).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        DocumentTokenizer(get_vocabulary_path("word_bpe_49k.json"), 0).dtype


def test_packed_pieces_query_matches_expected_checksums(spark, data_dir, plain_ids):
    ids_by_doc = {
        row.doc_id: [*plain_ids(row.text), 0]
        for row in queries.read_table(spark, data_dir, "documents").collect()
    }
    pieces = queries.packed_pieces(spark, data_dir).collect()
    _assert_contiguous(pieces, 1024)
    assert sum(piece.length for piece in pieces) == sum(map(len, ids_by_doc.values()))
    for piece in pieces:
        expected_ids = np.array(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(expected_ids),
            len(ids_by_doc[piece.doc_id]),
        )
