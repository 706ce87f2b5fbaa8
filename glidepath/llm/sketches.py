"""Word shingle sets and fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017)."""

import numpy as np
import pyarrow as pa
import xxhash

from glidepath.llm.batches import Ragged

_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_WORD_BYTE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_EMPTY_BIN = np.iinfo(np.uint64).max
_VALUE_BITS = 44


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every output bit depends on all input bits."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def _hash_words(column: pa.Array) -> Ragged:
    texts = Ragged.from_binary(column)
    in_word = _IS_WORD_BYTE[texts.values]
    is_boundary = np.zeros(len(in_word) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = in_word[boundaries[:-1]]
    words = (
        Ragged(_LOWER_CASE[texts.values], boundaries)
        .to_binary()
        .filter(is_word)
        .dictionary_encode()
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    return Ragged(
        hashes[words.indices.to_numpy()],
        np.searchsorted(boundaries[:-1][is_word], texts.offsets),
    )


def build_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the sorted 64-bit hashes of each text's distinct `width`-word shingles; a shorter text is one shingle.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased.
    """
    words = _hash_words(texts)
    word_counts = words.lengths()
    words_left = np.repeat(words.offsets[1:], word_counts) - np.arange(
        len(words.values)
    )
    hashes = words.values.copy()
    for step in range(1, width):
        np.copyto(
            hashes[:-step],
            _mix64(hashes[:-step]) + words.values[step:],
            where=words_left[:-step] > step,
        )
    shingles = Ragged(hashes, words.offsets).where(
        words_left >= np.repeat(np.minimum(word_counts, width), word_counts)
    )
    for row in shingles:
        row.sort()
    is_first = np.ones(len(shingles.values) + 1, bool)
    is_first[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_first[shingles.offsets] = True
    return shingles.where(is_first[:-1])


def compute_sketches(sets: Ragged, num_bins: int) -> np.ndarray:
    """Compute one sketch per set. Two sketches match in a bin with probability equal to the sets' Jaccard similarity.

    Each pass hashes every element to a bin and a value, and a bin keeps the minimum value from the earliest pass
    that hits it. From pass `num_bins` on, all elements go to each bin in turn, so that even a singleton set fills
    every bin. A large set needs one pass; a small one needs about `num_bins * log(num_bins)` hash evaluations.
    The fraction of matching bins satisfies Chernoff bounds, as it does for independent MinHash values.
    """
    sketches = np.full((len(sets), num_bins), _EMPTY_BIN)
    elements, set_indices = sets.values, sets.owners()
    next_pass = 0
    while len(elements):
        # A later pass can't change a filled bin, so passes can run in increasingly large batches.
        passes = np.arange(
            next_pass,
            min(next_pass + next_pass // 2 + 1, 2 * num_bins),
            dtype=np.uint64,
        )
        hashes = _mix64(elements[:, None] + (passes + 1) * _GOLDEN_RATIO)
        bins = np.where(
            passes < num_bins,
            (hashes >> _VALUE_BITS) * num_bins >> 64 - _VALUE_BITS,
            passes - num_bins,
        )
        values = passes << _VALUE_BITS | hashes & (1 << _VALUE_BITS) - 1
        np.minimum.at(
            sketches.ravel(),
            (set_indices[:, None] * num_bins + bins.view(np.int64)).ravel(),
            values.ravel(),
        )
        is_pending = (sketches.max(axis=1) == _EMPTY_BIN)[set_indices]
        elements = elements[is_pending]
        set_indices = set_indices[is_pending]
        next_pass = next_pass + len(passes)
    return sketches
