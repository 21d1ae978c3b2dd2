"""Byte-pair encoding with a finite-state transducer, and a streaming decoder.

A token sequence is the encoding of its bytes if and only if every adjacent pair, encoded on its
own, yields the same two tokens (Berglund, Martens and van der Merwe, "Constructing a BPE
Tokenization DFA", 2024). A nondeterministic automaton can therefore guess token boundaries and
validate each token against the previous one. The equivalent DFA tracks all hypotheses at once and
buffers tokens until they agree. It is far too large to precompute, so transitions are built lazily.
"""

import marshal
import struct
from array import array
from collections.abc import Iterable, Mapping, Sequence
from functools import cache
from itertools import pairwise
from math import inf
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from viewlake.llm.batches import concat_bytes

Hypothesis = tuple[tuple[int, ...], bytes, bytes]
"""The pending token ids, the last complete token, and the bytes of the current partial token."""

_NO_TOKEN = b""
_INITIAL_HYPOTHESES = [((), _NO_TOKEN, b"")]
_END_OF_PIECE = 256
_ALPHABET_SIZE = 257

# Distributes keys evenly across the hash table: 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B1


class _ByteStringIndex:
    """Interns byte strings as zero-based ids. Flat arrays use far less memory than a dict."""

    def __init__(self, num_slots: int):
        self._numbers = array("i", [-1]) * num_slots
        self._data = bytearray()
        self._starts = array("q", [0])

    def __getitem__(self, string_id: int) -> bytearray:
        return self._data[self._starts[string_id] : self._starts[string_id + 1]]

    def number(self, value: bytes) -> int:
        slot = hash(value) % len(self._numbers)
        while (string_id := self._numbers[slot]) >= 0:
            if self[string_id] == value:
                return string_id
            slot -= 1
        self._numbers[slot] = len(self._starts) - 1
        self._data += value
        self._starts.append(len(self._data))
        return self._numbers[slot]


class Transducer:
    """Encodes pieces of text using a vocabulary's merge ranks, which are also the token ids.

    A hypothesis is pruned when its partial token is not a prefix of any vocabulary token, so the
    lookahead depends only on the vocabulary. The transition cache is reset when it would exceed
    ``max_transitions`` entries, which take about 100 bytes each.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_transitions: int = 1_000_000):
        self._ranks = ranks
        self._max_transitions = max_transitions
        self._beginnings = {
            token[:end] for token in ranks for end in range(1, len(token))
        }
        self._history = cache(self._merge_history)
        # Open-addressing hash table with three integers per transition: key, next state, output.
        # Probing runs backwards so that negative indices wrap around.
        self._slots = 3 * max_transitions // 2 + 7
        self._table = array("i", [-1]) * (3 * self._slots)
        self._restart()

    def encode(self, piece: bytes) -> bytes:
        """Encode a piece as packed token ids. A piece found in the vocabulary is a single token."""
        if piece in self._ranks:
            return pack_ids([self._ranks[piece]])
        state = 0
        output = bytearray()
        table = self._table
        num_slots = self._slots
        for symbol in (*piece, _END_OF_PIECE):
            key = state * _ALPHABET_SIZE + symbol
            offset = key * _HASH_MULTIPLIER % num_slots * 3
            while table[offset] != key:
                if table[offset] < 0:
                    offset = self._add_transition(state, symbol)
                    break
                offset -= 3
            state = table[offset + 1]
            if table[offset + 2]:
                output += self._outputs[table[offset + 2]]
        return bytes(output)

    def _restart(self) -> None:
        np.asarray(self._table).fill(-1)
        self._room = self._max_transitions
        self._states, self._outputs = _ByteStringIndex(self._slots), _ByteStringIndex(
            self._slots
        )
        self._outputs.number(b"")
        self._number(_INITIAL_HYPOTHESES)

    def _number(self, hypotheses: Sequence[Hypothesis]) -> int:
        """Return the state id. States are serialized canonically, so equal states share an id."""
        return self._states.number(marshal.dumps(hypotheses, 2))

    def _add_transition(self, state: int, symbol: int) -> int:
        """Build a transition and return its offset in the table."""
        hypotheses = marshal.loads(self._states[state])
        if not self._room:
            self._restart()
            state = self._number(hypotheses)
        if symbol == _END_OF_PIECE:
            successors, emitted = _INITIAL_HYPOTHESES, next(
                ids for ids, _, partial in hypotheses if not partial
            )
        else:
            successors = self._advance(hypotheses, bytes([symbol]))
            if emitted := commonprefix([ids for ids, _, _ in successors]):
                successors = [
                    (ids[len(emitted) :], last, partial)
                    for ids, last, partial in successors
                ]
        key = state * _ALPHABET_SIZE + symbol
        offset = key * _HASH_MULTIPLIER % self._slots * 3
        while self._table[offset] >= 0:
            offset -= 3
        self._table[offset], self._table[offset + 1] = key, self._number(successors)
        self._table[offset + 2] = self._outputs.number(pack_ids(emitted))
        self._room -= 1
        return offset

    def _advance(
        self, hypotheses: Iterable[Hypothesis], byte: bytes
    ) -> list[Hypothesis]:
        """Return the hypotheses still valid after ``byte``. Exactly one completes a token."""
        successors = []
        for ids, last, partial in hypotheses:
            token = partial + byte
            if token in self._beginnings:
                successors.append((ids, last, token))
            if token in self._ranks and self._may_follow(last, token):
                successors.append(((*ids, self._ranks[token]), token, b""))
        return successors

    def _may_follow(self, last: bytes, token: bytes) -> bool:
        """Check whether merging two tokens' bytes, lowest rank first, yields the same two tokens.

        Each side replays its own merges; the check fails if a cross-boundary merge takes priority.
        """
        right = self._history(token)
        if right[-1][1] != token:
            return False
        if last == _NO_TOKEN:
            return True
        left = self._history(last)
        left_step = 0
        right_step = 0
        while True:
            (left_rank, _, suffix), (right_rank, prefix, _) = (
                left[left_step],
                right[right_step],
            )
            boundary_rank = self._ranks.get(suffix + prefix, inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if right_rank < left_rank:
                right_step += 1
            elif left_rank < inf:
                left_step += 1
            else:
                return True

    def _merge_history(self, token: bytes) -> list[tuple[float, bytes, bytes]]:
        """Return the next merge rank, first part and last part at each merge step of a token."""
        parts = [token[index : index + 1] for index in range(len(token))]
        steps = []
        while True:
            ranks = [
                self._ranks.get(left + right, inf) for left, right in pairwise(parts)
            ]
            min_rank = min(ranks, default=inf)
            steps.append((min_rank, parts[0], parts[-1]))
            if min_rank == inf:
                return steps
            index = ranks.index(min_rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]


def pack_ids(ids: Sequence[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class StreamDecoder:
    """Incrementally decodes token ids to text, handling tokens that end mid-character.

    The bytes of an incomplete character are buffered between calls. Unknown ids and invalid UTF-8
    decode to U+FFFD.
    """

    def __init__(self, tokens: Mapping[int, bytes]):
        self._unknown = max(tokens) + 1
        ids = range(self._unknown + 1)
        self._tokens = pa.array(
            [tokens.get(token_id, "\ufffd".encode()) for token_id in ids]
        )
        self._unfinished = b""

    def feed(self, ids: Sequence[int]) -> str:
        """Decode ``ids`` and return the characters they complete."""
        indices = np.minimum(np.asarray(ids).astype(np.uint64), self._unknown)
        data = self._unfinished + concat_bytes(self._tokens.take(indices))
        complete_length = len(data) - _count_incomplete_utf8_bytes(data)
        self._unfinished = data[complete_length:]
        return data[:complete_length].decode(errors="replace")

    def finish(self) -> str:
        """Flush any buffered bytes and reset the decoder for a new stream."""
        remaining, self._unfinished = self._unfinished, b""
        return remaining.decode(errors="replace")


def _count_incomplete_utf8_bytes(data: bytes) -> int:
    """Count the trailing bytes that belong to an incomplete UTF-8 character.

    The state machine tracks the bytes seen and still needed for the current character. Any
    non-continuation byte resets it, so the last three bytes determine its state.
    """
    seen = needed = 0
    for byte in data[-3:]:
        if needed and 0x80 <= byte <= 0xBF:
            seen, needed = seen + 1, needed - 1
        elif 0xC2 <= byte <= 0xF4:
            seen = 1
            needed = 1 + (byte >= 0xE0) + (byte >= 0xF0)
        else:
            seen = needed = 0
    return seen if needed else 0
