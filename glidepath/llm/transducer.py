"""Byte-pair encoding (BPE) as a finite-state transducer, and decoding as a UTF-8 state machine.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding of its own bytes
(Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA", 2024). A transducer can therefore propose
candidate token boundaries and validate each against the previous token. Tracking all active candidates at once
makes it deterministic.
"""

from collections.abc import Mapping
from itertools import pairwise

# Each cached transition takes about 250 bytes, including its state.
MAX_TRANSITIONS = 690_000

# The next state and the tokens to emit.
Transition = tuple[int, tuple[int, ...]]

_NO_TOKEN = -1
_START = 0
_END_OF_PIECE = 256
_SYMBOLS = 257
_PAIR_BASE = 2_654_435_761


def merge_pairs(ranks: Mapping[bytes, int], data: bytes) -> list[bytes]:
    """Apply reference BPE: merge the lowest-ranked adjacent pair, leftmost first, until no merge applies."""
    parts = [data[index : index + 1] for index in range(len(data))]
    while merges := [
        (ranks[a + b], index)
        for index, (a, b) in enumerate(pairwise(parts))
        if a + b in ranks
    ]:
        _, index = min(merges)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts


class MergeTransducer:
    """Reads a piece byte by byte and emits each token as soon as all active candidates agree on it.

    A state represents the bytes not yet emitted. A candidate is an offset from which those bytes form a prefix of
    some token. A later byte can invalidate earlier tokens only through a chain of merges of increasing rank, so
    lookahead is bounded by the vocabulary rather than the input. States and transitions are built lazily and
    cached. At `max_transitions` the cache is cleared and rebuilt, which does not affect the output.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], max_transitions: int = MAX_TRANSITIONS
    ):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary has a token for every byte")
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._prefixes = {
            token[:end] for token in ranks for end in range(1, len(token) + 1)
        }
        self._max_transitions = max_transitions
        self._transitions: dict[int, Transition] = {}
        self._forget()

    def encode(self, piece: bytes) -> list[int]:
        """Encode one match of the split pattern. A piece in the vocabulary stays one token, regardless of merges."""
        ids: list[int] = []
        state = _START
        get_transition = self._transitions.get
        for symbol in (*piece, _END_OF_PIECE):
            state, emitted = get_transition(state * _SYMBOLS + symbol) or self.step(
                state, symbol
            )
            ids += emitted
        return [self._ranks[piece]] if len(ids) > 1 and piece in self._ranks else ids

    def step(self, state: int, symbol: int) -> Transition:
        """Build and cache the transition from `state` on `symbol`. The initial state is 0."""
        pending, last_tokens = self._pending[state], self._last_tokens[state]
        if len(self._transitions) >= self._max_transitions:
            self._forget()
            state = self._number(pending, last_tokens)
        if symbol == _END_OF_PIECE:
            emit_end = len(pending)
        else:
            pending += bytes([symbol])
            candidates = [
                start
                for start in range(len(pending))
                if pending[start:] in self._prefixes
            ]
            last_tokens += (self._last_token(pending, candidates, last_tokens),)
            emit_end = self._common_end(set(candidates), last_tokens)
        transition = self._number(
            pending[emit_end:], last_tokens[emit_end:]
        ), self._tokens_before(emit_end, last_tokens)
        self._transitions[state * _SYMBOLS + symbol] = transition
        return transition

    def _last_token(
        self, pending: bytes, candidates: list[int], last_tokens: tuple[int, ...]
    ) -> int:
        """Return the unique candidate token that ends `pending` and can follow the encoding of the preceding bytes."""
        for start in candidates:
            token = self._ranks.get(pending[start:])
            if token is not None and self._may_follow(
                last_tokens[start - 1] if start else _NO_TOKEN, token
            ):
                return token
        raise AssertionError(f"{pending!r} has no encoding")

    def _may_follow(self, previous: int, token: int) -> bool:
        pair_key = previous * _PAIR_BASE + token
        if pair_key not in self._neighbours:
            parts = [
                self._tokens[rank] for rank in (previous, token) if rank != _NO_TOKEN
            ]
            self._neighbours[pair_key] = (
                merge_pairs(self._ranks, b"".join(parts)) == parts
            )
        return self._neighbours[pair_key]

    def _common_end(self, ends: set[int], last_tokens: tuple[int, ...]) -> int:
        """Return the last token boundary shared by all candidates."""
        while len(ends) > 1:
            ends.remove(end := max(ends))
            ends.add(end - len(self._tokens[last_tokens[end - 1]]))
        return ends.pop()

    def _tokens_before(self, end: int, last_tokens: tuple[int, ...]) -> tuple[int, ...]:
        tokens: tuple[int, ...] = ()
        while end:
            tokens = last_tokens[end - 1], *tokens
            end -= len(self._tokens[tokens[0]])
        return self._outputs.setdefault(tokens, tokens)

    def _number(self, pending: bytes, last_tokens: tuple[int, ...]) -> int:
        """Get or create the state ID for `pending`. `last_tokens[i]` is the final token if the piece ends at byte i."""
        state = self._numbers.setdefault(pending, len(self._pending))
        if state == len(self._pending):
            self._pending.append(pending)
            self._last_tokens.append(last_tokens)
        return state

    def _forget(self) -> None:
        self._transitions.clear()
        self._numbers: dict[bytes, int] = {}
        self._pending: list[bytes] = []
        self._last_tokens: list[tuple[int, ...]] = []
        self._outputs: dict[tuple[int, ...], tuple[int, ...]] = {}
        self._neighbours: dict[int, bool] = {}
        self._number(b"", ())


# Well-formed UTF-8: the valid continuation byte ranges for each lead byte of a multi-byte character.
_CONTINUATION_BYTES = range(0x80, 0xC0)
_CONTINUATION_RANGES: dict[int, tuple[range, ...]] = {
    **dict.fromkeys(range(0xC2, 0xE0), (_CONTINUATION_BYTES,)),
    **dict.fromkeys(range(0xE1, 0xF0), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    **dict.fromkeys(
        range(0xF1, 0xF4),
        (_CONTINUATION_BYTES, _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    ),
    0xE0: (range(0xA0, 0xC0), _CONTINUATION_BYTES),
    0xED: (range(0x80, 0xA0), _CONTINUATION_BYTES),
    0xF0: (range(0x90, 0xC0), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    0xF4: (range(0x80, 0x90), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
}
_MAX_CHARACTER_BYTES = 4


class Utf8Stream:
    """Incremental UTF-8 decoder that accepts arbitrary byte chunks, such as tokens, and never splits a character.

    The state holds the expected continuation byte ranges, and the bytes of an incomplete character are buffered.
    Invalid sequences decode to U+FFFD.
    """

    def __init__(self) -> None:
        self._expected: tuple[range, ...] = ()
        self._held = b""

    def feed(self, data: bytes) -> str:
        """Consume a chunk and return the characters it completes."""
        # UTF-8 resynchronises within one character, so the bytes before the last four cannot affect the state.
        expected, num_buffered = (
            (self._expected, len(self._held))
            if len(data) < _MAX_CHARACTER_BYTES
            else ((), 0)
        )
        for byte in data[-_MAX_CHARACTER_BYTES:]:
            if expected and byte in expected[0]:
                expected = expected[1:]
                num_buffered = num_buffered + 1
            else:
                expected = _CONTINUATION_RANGES.get(byte, ())
                num_buffered = 1
        data = self._held + data
        decode_end = len(data) - num_buffered if expected else len(data)
        self._expected, self._held = expected, data[decode_end:]
        return data[:decode_end].decode(errors="replace")

    def finish(self) -> str:
        """Flush and reset the decoder, returning U+FFFD if the last character was truncated."""
        tail = "\ufffd" if self._expected else ""
        self._expected, self._held = (), b""
        return tail
