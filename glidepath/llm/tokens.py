"""Batch tokenization that deduplicates and caches words to avoid re-encoding them."""

import os
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tokenizers

from glidepath.llm.batches import Ragged

# Size limit for the words and token IDs that a worker caches across batches.
MAX_CACHE_BYTES = 24 * 2**20

_WORDS_PER_RUN = 256


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def _word_offsets(texts: Ragged) -> np.ndarray:
    """Return offsets that split UTF-8 texts before each space or line feed that follows a visible character.

    The byte-level split pattern never matches across or looks past these boundaries. Characters with lead bytes
    C2 and E1 to E3 include whitespace, so no split is made after any of them.
    """
    data = texts.values
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20)
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def _runs(words: Ragged) -> list[str]:
    """Concatenate words into a few longer strings that the split pattern still splits at every word boundary."""
    split_offsets = _word_offsets(Ragged(words.values, words.offsets[[0, -1]]))
    forced_splits = np.setdiff1d(words.offsets, split_offsets, assume_unique=True)
    run_offsets = np.unique(
        np.concatenate(
            [words.offsets[::_WORDS_PER_RUN], forced_splits, words.offsets[-1:]]
        )
    )
    return [run.tobytes().decode() for run in Ragged(words.values, run_offsets)]


class BatchEncoder:
    """Wraps a byte-level text encoder to encode only a batch's uncached words, then reassemble each text's IDs."""

    def __init__(
        self,
        encode_text: Callable[[str], Iterable[int]],
        token_bytes: Mapping[int, int],
    ):
        self.dtype = np.dtype("<u2" if max(token_bytes) < 2**16 else "<u4")
        self._encode_text = encode_text
        self._token_bytes = np.zeros(max(token_bytes) + 1, np.int64)
        self._token_bytes[list(token_bytes)] = list(token_bytes.values())
        self._known_words = self._known_ids = pa.array([], pa.large_binary())

    def encode(self, column: pa.Array) -> Ragged:
        """Return the token IDs of each text, in the narrowest little-endian dtype that fits the vocabulary."""
        texts = Ragged.from_binary(column)
        offsets = _word_offsets(texts)
        num_cached = len(self._known_words)
        words = pa.concat_arrays(
            [self._known_words, Ragged(texts.values, offsets).to_binary()]
        ).dictionary_encode()
        new_ids = self._encode_words(
            Ragged.from_binary(words.dictionary[num_cached:])
        ).to_binary()
        word_ids = pa.concat_arrays([self._known_ids, new_ids])
        # Frequent words are seen first, so cache eviction would gain nothing.
        if words.dictionary.nbytes + word_ids.nbytes <= MAX_CACHE_BYTES:
            self._known_words, self._known_ids = words.dictionary, word_ids
        ids = Ragged.from_binary(word_ids.take(words.indices[num_cached:]), self.dtype)
        return Ragged(ids.values, ids.offsets[np.searchsorted(offsets, texts.offsets)])

    def _encode_words(self, words: Ragged) -> Ragged:
        ids = np.fromiter(
            chain.from_iterable(map(self._encode_text, _runs(words))), self.dtype
        )
        return Ragged(
            ids,
            np.searchsorted(np.cumsum(self._token_bytes[ids]), words.offsets, "right"),
        )


@lru_cache(maxsize=2)
def _load_encoder(path: str) -> BatchEncoder:
    # Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_file(path)
    pre_tokenizer = tokenizer.pre_tokenizer
    is_byte_level = (
        isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
    )
    has_added_words = not all(
        token.special for token in tokenizer.get_added_tokens_decoder().values()
    )
    if (
        not is_byte_level
        or pre_tokenizer.add_prefix_space
        or tokenizer.normalizer is not None
        or has_added_words
    ):
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_text(text: str) -> list[int]:
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    return BatchEncoder(
        encode_text,
        {token_id: len(token) for token, token_id in tokenizer.get_vocab().items()},
    )


@dataclass(frozen=True)
class DocumentTokenizer:
    """A tokenizer defined by a byte-level `tokenizers` file and an end-of-document token ID.

    The file must exist at the same path on every node. Special token strings are encoded as ordinary text, so
    a document cannot inject an end-of-document token.
    """

    path: str
    end_id: int

    @property
    def dtype(self) -> np.dtype:
        """The dtype used to store token IDs."""
        return _load_encoder(self.path).dtype

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token IDs of each text, with `end_id` appended."""
        ids = _load_encoder(self.path).encode(texts)
        return Ragged.from_lengths(
            np.insert(ids.values, ids.offsets[1:], self.end_id), ids.lengths() + 1
        )
