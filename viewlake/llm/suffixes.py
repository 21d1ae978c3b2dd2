"""Sparse suffix sampling, and repeat detection over the sorted suffixes.

A *window* is ``min_words`` consecutive words. Its *anchor* is the start of its minimizer
(``head``), the n-gram of half the window length with the lowest hash. This depends only on the
window's content, so equal windows have their anchors at the same offset, and adjacent windows
usually share one: about one word in thirteen starts a sampled suffix.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from viewlake.llm.batches import find_run_starts
from viewlake.llm.words import hash_ngrams, generate_hash_multipliers, hash_words

_WINDOW_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class Anchors:
    """The anchors of one text. Each covers the windows that start ``min_left`` to ``max_left``
    words before it."""

    words: np.ndarray
    position: np.ndarray
    head: np.ndarray
    min_left: np.ndarray
    max_left: np.ndarray


class SuffixSampler:
    """Samples suffixes so that all occurrences of a ``min_words``-word repeat share an anchor."""

    def __init__(self, min_words: int):
        if min_words < 2:
            raise ValueError("a repeat has at least two words")
        self.min_words = min_words
        self._multipliers = generate_hash_multipliers(min_words // 2, seed=4)
        self.reach = min_words - len(self._multipliers)

    def anchors(self, text: str) -> Anchors:
        words = hash_words(text.encode())
        ngram_hashes = hash_ngrams(words, self._multipliers).view(np.int64)
        window_anchors = np.arange(max(0, len(words) - self.min_words + 1))
        for start in range(0, len(window_anchors), _WINDOW_BATCH_SIZE):
            batch = ngram_hashes[start : start + _WINDOW_BATCH_SIZE + self.reach]
            minimizer_offsets = sliding_window_view(batch, self.reach + 1).argmin(
                axis=1
            )
            window_anchors[start : start + _WINDOW_BATCH_SIZE] += minimizer_offsets
        first = find_run_starts(window_anchors)
        position = window_anchors[first]
        last = np.append(first, len(window_anchors))[1:] - 1
        return Anchors(
            words, position, ngram_hashes[position], position - last, position - first
        )

    def contexts(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return views of the left context (nearest word first) and the suffix at each position.
        Both use 32 bits per word, extend as far as a window can, and are zero-padded.
        """
        padded = np.zeros(self.reach + len(words) + self.min_words, np.uint32)
        padded[self.reach : self.reach + len(words)] = words >> 32
        context = sliding_window_view(padded, self.reach + self.min_words)
        return context[:, self.reach - 1 :: -1], context[:, self.reach :]


def assign_window_class_ids(
    before: np.ndarray,
    suffixes: np.ndarray,
    groups: np.ndarray,
    rows: np.ndarray,
    left: np.ndarray,
) -> np.ndarray:
    """Assign ids that are equal if and only if the windows are equal and in the same group.

    Suffixes must be sorted within their groups. A window starts ``left`` words before the suffix in
    its row. Matches extend right by the longest common prefix (LCP) of adjacent suffixes, and left
    by the LCP of adjacent left contexts once those are sorted the same way.
    """
    left_order = np.lexsort([before.view(f"V{before[0].nbytes}").ravel(), groups])
    left_ids = np.empty((len(before), before.shape[1] + 1), np.int64)
    left_ids[left_order] = _compute_lcp_intervals(before[left_order], groups)
    num_rows, width = suffixes.shape
    right_ids = _compute_lcp_intervals(suffixes, groups)
    return (
        right_ids[rows, width - left] * num_rows + left_ids[rows, left]
    ) * width + left


def _compute_lcp_intervals(sorted_words: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """For each row and prefix length, return the id of the run of rows that share that prefix."""
    num_rows, width = sorted_words.shape
    mismatches = np.ones((num_rows - 1, width + 1), bool)
    mismatches[:, :width] = sorted_words[1:] != sorted_words[:-1]
    lcp = np.where(groups[1:] == groups[:-1], mismatches.argmax(axis=1), -1)
    interval_ids = np.zeros((num_rows, width + 1), np.int64)
    np.cumsum(lcp[:, None] < np.arange(width + 1), axis=0, out=interval_ids[1:])
    return interval_ids
