"""Byte-level BPE encoding and decoding of DataFrames, using a ranks file in `tiktoken` format.

All three operators are shuffle-free maps that return one row per input row, including duplicates. The output has
the columns in `keep` plus the operator's own columns, which replace any of the same name. The ranks file must be
available at the same path on every node.
"""

import base64
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property, lru_cache
from itertools import accumulate, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glidepath.llm.batches import MAX_SLICE_VALUES, Ragged, map_column
from glidepath.llm.columns import quoted_col, utf8_text_col
from glidepath.llm.tokens import BatchEncoder
from glidepath.llm.transducer import MergeTransducer, Utf8Stream

# Pre-tokenization pattern: contractions, words, numbers, punctuation and whitespace are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers assigned after Unicode 16. `tiktoken` splits them like punctuation.
_LATER_CHARACTERS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"""

_LATER = re.compile(
    "["
    + re.sub(r"\s*(\w+)", lambda match: chr(int(match[1], 16)), _LATER_CHARACTERS)
    + "]"
)
_PIECES = regex.compile(SPLIT_PATTERN)
_IDS_PER_FEED = 2**14


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a file with one base64 token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def split_pieces(text: str) -> list[str]:
    """Split text by `SPLIT_PATTERN` under Unicode 16, even though the `regex` module supports newer characters."""
    masked, num_masked = (text, 0) if text.isascii() else _LATER.subn("\ufffd", text)
    pieces = _PIECES.findall(masked)
    return (
        [
            text[start:end]
            for start, end in pairwise(accumulate(map(len, pieces), initial=0))
        ]
        if num_masked
        else pieces
    )


class Codec:
    """Worker-side encoder and decoder for one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._unknown = max(ranks.values()) + 1
        tokens = {rank: token for token, rank in ranks.items()}
        token_bytes = [
            tokens.get(rank, "\ufffd".encode()) for rank in range(self._unknown + 1)
        ]
        self._spellings = pa.array(token_bytes, pa.large_binary())
        self._batches = BatchEncoder(
            self.encode_text, {rank: len(token) for rank, token in tokens.items()}
        )

    @cached_property
    def _transducer(self) -> MergeTransducer:
        return MergeTransducer(self._ranks)

    def encode_text(self, text: str) -> Iterator[int]:
        """Encode a single text as token ids."""
        return chain.from_iterable(
            map(self._transducer.encode, map(str.encode, split_pieces(text)))
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        ids = self._batches.encode(texts)
        return Ragged(ids.values.astype(np.int32), ids.offsets).to_list()

    def decode_stream(self, chunks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Incrementally decode chunks of token ids. Every yielded string contains only complete characters."""
        stream = Utf8Stream()
        for chunk in chunks:
            # Negative ids wrap around in the unsigned cast, so they also map to the unknown token.
            ids = np.minimum(np.asarray(chunk).astype(np.uint32), self._unknown)
            yield stream.feed(self._spellings.take(ids).buffers()[2].to_pybytes())
        yield stream.finish()

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        texts = []
        for ids in Ragged.from_list(id_lists):
            chunks = (
                ids[start : start + _IDS_PER_FEED]
                for start in range(0, len(ids), _IDS_PER_FEED)
            )
            texts.append("".join(self.decode_stream(chunks)))
        return pa.array(texts, pa.string())


@lru_cache(maxsize=2)
def load_codec(ranks_path: str) -> Codec:
    """Load the codec for a ranks file. It is cached per process, along with the states its transducer has built."""
    return Codec(read_ranks(ranks_path))


def encode(
    df: DataFrame,
    ranks_path: str,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add `ids`: the text's token ids, without truncation or special tokens. Null or empty text gives an empty list."""

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        return [load_codec(ranks_path).encode(texts)]

    return map_column(
        df, utf8_text_col(text), encode_batch, "ids array<int>", keep, MAX_SLICE_VALUES
    )


def decode(
    df: DataFrame, ranks_path: str, ids: str = "ids", keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add `decoded`: the text decoded from a list of token ids.

    A null list gives empty text, and null ids are skipped. Unknown ids and invalid UTF-8 decode to U+FFFD.
    """
    non_null_ids = F.array_compact(quoted_col(ids).cast("array<int>"))
    return map_column(
        df,
        non_null_ids,
        lambda id_lists: [load_codec(ranks_path).decode(id_lists)],
        "decoded string",
        keep,
    )


def encode_and_decode(
    df: DataFrame,
    ranks_path: str,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add `ids` as in `encode` and their round-trip text `decoded` as in `decode`, using one worker per task."""

    def round_trip_batch(texts: pa.Array) -> list[pa.Array]:
        codec = load_codec(ranks_path)
        ids = codec.encode(texts)
        return [ids, codec.decode(ids)]

    return map_column(
        df,
        utf8_text_col(text),
        round_trip_batch,
        "ids array<int>, decoded string",
        keep,
        MAX_SLICE_VALUES,
    )
