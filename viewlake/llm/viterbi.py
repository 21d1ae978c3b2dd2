"""Token counting by Viterbi decoding over subword pieces matched by an Aho-Corasick automaton.

:meth:`Vocabulary.exact_pass` is bit-exact with SentencePiece: scores accumulate in single precision
from the start of the text, they are recentred to zero once their magnitude exceeds 100,000, and
ties go to the longer last piece. :meth:`Vocabulary.best_paths` decodes a batch of words regardless
of the preceding text, and returns for each a bound on the running score below which rounding
provably cannot change the result.
"""

import math
from array import array
from collections.abc import Iterator, Mapping, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np

from viewlake.llm.batches import find_run_starts

# SentencePiece's penalty for an unknown character, and the largest running score that it allows.
_UNKNOWN_PENALTY = 10.0
RECENTRE_THRESHOLD = 100_000.0

# The separator cannot occur in any piece.
_SEPARATOR, _NO_PIECE = "\0", -1
_CHUNK_CHARACTERS = 4096


class ViterbiPaths(NamedTuple):
    """Each word's token count, piece count, and the running-score bounds below which rounding
    cannot change its path or its count, plus the scores of all selected pieces in order.
    """

    tokens: np.ndarray
    pieces: np.ndarray
    path_holds_below: np.ndarray
    count_holds_below: np.ndarray
    scores: np.ndarray


class Vocabulary:
    """Subword pieces and their scores. Unknown characters use byte fallback if ``spells_bytes``
    is set; otherwise consecutive unknown characters merge into a single token."""

    def __init__(self, pieces: Mapping[str, float], spells_bytes: bool):
        self._spells_bytes = spells_bytes
        self._unknown = len(pieces)
        self._characters = {piece for piece in pieces if len(piece) == 1}
        self._lengths = array("i", [*map(len, pieces), 1])
        self._longest = max(self._lengths)
        self._scores = array("f", pieces.values())
        self._scores.append(min(self._scores) - _UNKNOWN_PENALTY)
        self._automaton = ahocorasick.Automaton()
        # The automaton scans a state's edges linearly, so add the most frequent one first.
        self._automaton.add_word(_SEPARATOR, _NO_PIECE)
        for piece_id, piece in enumerate(pieces):
            self._automaton.add_word(piece, piece_id)
        self._automaton.make_automaton()

    def exact_pass(self, word: str, initial_score: float) -> tuple[int, float]:
        """Return a word's token count and the running score after it."""
        best = array("f", [initial_score] + [-math.inf] * len(word))
        rounded = array("f", [0])
        counts = array("i", [0]) * len(best)
        last_piece = [None] * len(best)
        frontier = 0
        for start, pieces in enumerate(self._pieces_by_start(word)):
            if abs(offset := best[start]) > RECENTRE_THRESHOLD:
                for position in range(start, frontier + 1):
                    best[position] -= offset
            for piece in pieces:
                end = start + self._lengths[piece]
                rounded[0] = best[start] + self._scores[piece]
                if rounded[0] > best[end]:
                    best[end], last_piece[end], counts[end] = (
                        rounded[0],
                        piece,
                        counts[start] + 1,
                    )
                    frontier = max(frontier, end)
            if last_piece[start + 1] == self._unknown and self._spells_bytes:
                counts[start + 1] += len(word[start].encode()) - 1
            elif last_piece[start + 1] == last_piece[start] == self._unknown:
                counts[start + 1] -= 1
        return counts[-1], best[-1]

    def best_paths(self, words: Sequence[str]) -> ViterbiPaths:
        """Run a vectorized, double-precision Viterbi pass over all words, position by position."""
        sizes = np.array([len(word) for word in words])
        word_ends = np.cumsum(sizes + 1) - 1
        depth = np.arange(word_ends[-1] + 1) - np.repeat(word_ends - sizes, sizes + 1)
        joined = _SEPARATOR.join(words)
        ends, pieces = self._matches(joined, depth)
        lengths = np.asarray(self._lengths)
        scores = np.asarray(self._scores)
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")

        # Per position: the best path's margin over any other path, and over any with another count.
        margin, count_margin = np.full((2, len(depth)), np.inf)
        best = np.zeros(len(depth))
        counts = np.zeros_like(depth)
        last_piece = np.full_like(depth, _NO_PIECE)
        for first, stop in pairwise([*find_run_starts(depth[ends]), len(ends)]):
            end, piece = ends[first:stop], pieces[first:stop]
            start = end - lengths[piece]
            group_starts = find_run_starts(end)
            path_scores = best[start] + scores[piece]
            tokens = counts[start] + 1
            node = end[group_starts]
            prefix_margin = count_margin[start]
            unknown = np.flatnonzero(piece == self._unknown)
            if self._spells_bytes:
                tokens[unknown] += np.digitize(
                    code_points[start[unknown]], [0x80, 0x800, 0x10000]
                )
            else:
                tokens[unknown] -= last_piece[start[unknown]] == self._unknown
                prefix_margin[unknown] = margin[start[unknown]]

            best[node] = np.maximum.reduceat(path_scores, group_starts)
            score_gap = best[end] - path_scores
            best_edge = np.flatnonzero(score_gap == 0)
            best_edge = best_edge[find_run_starts(end[best_edge])]
            last_piece[node], counts[node] = piece[best_edge], tokens[best_edge]
            prefix_margin[tokens != counts[end]] = 0
            count_margin[node] = np.minimum.reduceat(
                score_gap + prefix_margin, group_starts
            )
            score_gap[best_edge] = margin[start[best_edge]]
            margin[node] = np.minimum.reduceat(score_gap, group_starts)

        on_path = np.zeros(len(depth), bool)
        node = word_ends
        while len(node := node[depth[node] > 0]):
            on_path[node] = True
            node = node - lengths[last_piece[node]]
        piece_counts = np.add.reduceat(on_path, word_ends - sizes)
        # Each addition on the best path or a competing one may be off by 2**-24 of the running
        # score, as may the single recentring that a word with moderate scores can trigger.
        error = (piece_counts + sizes + 3) / 2**24
        max_abs_score = np.maximum.reduceat(np.abs(best), word_ends - sizes)
        path_bound = (
            np.minimum(margin[word_ends] / error, RECENTRE_THRESHOLD) * (1 - error)
            - max_abs_score
        )
        count_bound = count_margin[word_ends] / error * (1 - error) - max_abs_score
        count_bound[max_abs_score > RECENTRE_THRESHOLD / 4] = 0
        return ViterbiPaths(
            counts[word_ends],
            piece_counts,
            path_bound,
            count_bound,
            scores[last_piece[on_path]],
        )

    def _pieces_by_start(self, word: str) -> Iterator[list[int]]:
        """Yield the IDs of the pieces starting at each position, scanning the word in chunks."""
        for chunk_start in range(0, len(word), _CHUNK_CHARACTERS):
            chunk = word[chunk_start : chunk_start + _CHUNK_CHARACTERS + self._longest]
            by_start = [
                [] if char in self._characters else [self._unknown] for char in chunk
            ]
            for last, piece in self._automaton.iter(chunk):
                if piece != _NO_PIECE:
                    by_start[last + 1 - self._lengths[piece]].append(piece)
            yield from by_start[:_CHUNK_CHARACTERS]

    def _matches(self, joined: str, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the end offset and ID of every piece and unknown character, by depth then end."""
        matches = np.fromiter(
            chain.from_iterable(self._automaton.iter(joined)), np.int64
        )
        is_piece = matches[1::2] != _NO_PIECE
        ends = matches[::2][is_piece] + 1
        pieces = matches[1::2][is_piece]
        unmatched = depth > 0
        unmatched[ends[np.asarray(self._lengths)[pieces] == 1]] = False
        unknown = np.flatnonzero(unmatched)
        indices = ends.searchsorted(unknown)
        ends = np.insert(ends, indices, unknown)
        pieces = np.insert(pieces, indices, self._unknown)
        order = np.argsort(
            depth.astype(np.min_scalar_type(depth.max()))[ends], kind="stable"
        )
        return ends[order], pieces[order]
