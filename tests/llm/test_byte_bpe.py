"""Test the BPE transducer against tiktoken and reference merges, and the UTF-8 decoder against Python's."""

import codecs
import hashlib

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from glidepath.llm import byte_bpe, queries
from glidepath.llm.tokens import get_vocabulary_path
from glidepath.llm.transducer import MergeTransducer, Utf8Stream, merge_pairs
from glidepath.operators.rows import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, get_physical_plan

hypothesis_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)
BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def ranks_path():
    return get_vocabulary_path(queries.RANKS_FILE)


@pytest.fixture(scope="module")
def expected_ids(ranks_path):
    ranks = byte_bpe.read_ranks(ranks_path)
    encoding = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@hypothesis_settings
@given(
    st.lists(
        st.text(" \n\t\r'stlae1.!é日\u00a0\u2003\u3000\u0085\x1c🙂", max_size=30),
        max_size=6,
    )
)
def test_batch_encoding_matches_tiktoken(ranks_path, expected_ids, texts):
    ids = byte_bpe.load_codec(ranks_path).encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(expected_ids, texts))


@hypothesis_settings
@given(
    st.lists(st.text("abc", min_size=2, max_size=4), unique=True, max_size=25),
    st.lists(st.text("abc", max_size=40), max_size=5),
    st.sampled_from([3, 10_000]),
)
def test_transducer_matches_reference_for_any_vocabulary_and_cache_size(
    tokens, pieces, max_transitions
):
    ranks = BYTE_VOCAB | {
        token.encode(): 256 + rank for rank, token in enumerate(tokens)
    }
    transducer = MergeTransducer(ranks, max_transitions)
    for piece in map(str.encode, pieces):
        expected_tokens = [piece] if piece in ranks else merge_pairs(ranks, piece)
        assert transducer.encode(piece) == [ranks[token] for token in expected_tokens]


@pytest.mark.parametrize("kind, member", [(r"\p{L}", "a"), (r"\p{N}", "1")])
def test_unicode_character_classes_match_tiktoken(kind, member):
    characters = "".join(
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    )
    class_encoding = tiktoken.Encoding(
        "test", pat_str=kind, mergeable_ranks=BYTE_VOCAB, special_tokens={}
    )
    class_members = [
        character
        for character in characters
        if len(byte_bpe.split_pieces(member + character)) == 1
    ]
    assert set(class_members) == set(
        bytes(class_encoding.encode_ordinary(characters)).decode()
    )


def test_recently_assigned_characters_encode_like_tiktoken(ranks_path, expected_ids):
    texts = [
        f"the{character}'s 1{character}2 {character}. {character}é"
        for character in "\u088f\U00011de0\U000323b0"
    ]
    assert byte_bpe.load_codec(ranks_path).encode(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )


@pytest.mark.parametrize("unit", [b"a", b"ab", b"international", b"."])
def test_emits_tokens_with_bounded_lookahead(ranks_path, unit):
    ranks = byte_bpe.read_ranks(ranks_path)
    token_lengths = {rank: len(token) for token, rank in ranks.items()}
    transducer = MergeTransducer(ranks)
    state = 0
    pending_bytes = 0
    visited_states = set()
    max_token_length = max(token_lengths.values())
    for byte in unit * 1000:
        state, emitted = transducer.step(state, byte)
        pending_bytes += 1 - sum(map(token_lengths.get, emitted))
        visited_states.add(state)
        assert pending_bytes <= 2 * max_token_length
    assert len(visited_states) < 100


@hypothesis_settings
@given(
    st.lists(
        st.lists(
            st.sampled_from(b"a\x80\x90\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xff"),
            max_size=6,
        ).map(bytes)
    )
)
def test_incremental_utf8_decoding_matches_one_shot_decoding(chunks):
    stream = Utf8Stream()
    assert "".join([*map(stream.feed, chunks), stream.finish()]) == codecs.decode(
        b"".join(chunks), errors="replace"
    )


def test_decode_stream_reassembles_characters_split_across_tokens(
    ranks_path, expected_ids
):
    text = "x𝄞é龘"
    chunks = list(
        byte_bpe.load_codec(ranks_path).decode_stream(
            [token] for token in expected_ids(text)
        )
    )
    assert "".join(chunks) == text and "" in chunks[:-1]


def test_edge_case_texts_round_trip_and_encode_without_shuffle(
    spark, ranks_path, expected_ids
):
    encoded_df = byte_bpe.encode(make_documents_df(spark, EDGE_CASE_TEXTS), ranks_path)
    rows = byte_bpe.decode(encoded_df, ranks_path, keep=["doc_id", "ids"]).collect()
    assert sorted(map(tuple, rows)) == [
        (doc_id, expected_ids(text), text or "")
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert "Exchange" not in get_physical_plan(encoded_df)


def test_decode_handles_null_and_unknown_ids(spark, ranks_path, expected_ids):
    (letter_id,) = expected_ids("a")
    id_lists = [
        None,
        [],
        [letter_id, None, letter_id],
        [-1, letter_id, 10**6],
        expected_ids("𝄞")[:1],
    ]
    decoded_df = byte_bpe.decode(
        create_literal_df(spark, enumerate(id_lists), "doc_id bigint, ids array<int>"),
        ranks_path,
    )
    assert [text for _, text in sorted(decoded_df.collect())] == [
        "",
        "",
        "aa",
        "\ufffda\ufffd",
        "\ufffd",
    ]


def test_handles_edge_case_inputs(spark, ranks_path, expected_ids):
    docs_df = create_literal_df(
        spark,
        [(None, "hi", "old", 1)] * 2,
        "doc_id bigint, text string, IDS string, `a.b` int",
    )
    encoded_df = byte_bpe.encode(docs_df, ranks_path, keep=["doc_id", "IDS", "a.b"])
    assert encoded_df.columns == ["doc_id", "a.b", "ids"]
    assert list(map(tuple, encoded_df.collect())) == [(None, 1, expected_ids("hi"))] * 2
    assert (
        byte_bpe.encode_and_decode(make_documents_df(spark, []), ranks_path).collect()
        == []
    )
    invalid_utf8_df = docs_df.withColumn("text", F.lit(b"a\xffb").cast("string"))
    assert (
        byte_bpe.encode_and_decode(invalid_utf8_df, ranks_path).first()["decoded"]
        == "a\ufffdb"
    )


def test_encoded_texts_query_matches_expected_digests(spark, data_dir, expected_ids):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    docs = (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            len(ids := expected_ids(text)),
            digest(",".join(map(str, ids))),
            digest(text),
        )
        for doc_id, text in docs
    ]
    assert sorted(
        map(tuple, queries.encoded_texts(spark, data_dir).collect())
    ) == sorted(expected)
