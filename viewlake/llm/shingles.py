"""MinHash signatures and exact Jaccard similarity for sets of word shingles."""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

import numpy as np
from xxhash import xxh3_128_digest

from viewlake.llm.batches import find_run_starts
from viewlake.llm.words import hash_ngrams, generate_hash_multipliers, hash_words

_SHINGLE_BATCH_SIZE = 256
_COLUMN_BATCH_SIZE = 4096


class ShingleSimilarity:
    """Detects near-duplicates: texts whose shingle sets have Jaccard similarity >= ``threshold``.

    Shingles are ``words`` words long, with ASCII letters lowercased. A shorter text is one shingle,
    and a text without words has none. A signature holds 16 bits of each of ``num_hashes`` MinHash
    values. The LSH bands and the signature filter are as selective as possible while each has a
    false negative rate of at most ``max_fnr`` for a pair exactly at the threshold.
    """

    def __init__(
        self,
        words: int = 5,
        threshold: float = 0.8,
        num_hashes: int = 192,
        max_fnr: float = 1e-6,
    ):
        if words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need at least one word and a threshold above 0, at most 1"
            )
        self.threshold = Fraction(threshold).limit_denominator(10_000)
        widths = range(1, num_hashes + 1)
        valid_widths = (
            n for n in widths if (1 - threshold**n) ** (num_hashes // n) <= max_fnr
        )
        self.band_width = max(valid_widths, default=1)
        self.bands = num_hashes // self.band_width
        binomial_cdf = accumulate(
            math.comb(num_hashes, n)
            * threshold**n
            * (1 - threshold) ** (num_hashes - n)
            for n in range(num_hashes)
        )
        self.min_agreement = sum(probability <= max_fnr for probability in binomial_cdf)
        self._word_multipliers = generate_hash_multipliers(words, seed=1)
        self._multipliers = generate_hash_multipliers(num_hashes, seed=2)
        self._offsets = generate_hash_multipliers(num_hashes, seed=3)

    def shingles(self, text: str) -> np.ndarray:
        """Return the distinct shingles of a text as sorted 64-bit hashes."""
        words = hash_words(text.encode().lower())
        hashes = np.sort(hash_ngrams(words, self._word_multipliers[: len(words)]))
        return hashes[find_run_starts(hashes)]

    def profile(self, text: str) -> tuple[int, bytes, bytes]:
        """Return the shingle set's size, digest and MinHash signature (multiply-add-shift)."""
        shingles = self.shingles(text)
        minhashes = np.full_like(self._offsets, np.iinfo(np.uint64).max)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            hashes = (
                shingles[start : start + _SHINGLE_BATCH_SIZE, None] * self._multipliers
            )
            hashes += self._offsets
            np.minimum(minhashes, hashes.min(axis=0), out=minhashes)
        return (
            len(shingles),
            xxh3_128_digest(shingles),
            (minhashes >> 24).astype("<u2").tobytes(),
        )

    def plausible(
        self, left: np.ndarray, right: np.ndarray, band: np.ndarray
    ) -> np.ndarray:
        """Flag signature pairs that reach ``min_agreement`` and first collide in ``band``."""
        equal = left == right
        banded = equal[:, : self.bands * self.band_width].reshape(
            -1, self.bands, self.band_width
        )
        mask = np.count_nonzero(equal, axis=1) >= self.min_agreement
        mask[mask] = banded[mask].all(axis=2).argmax(axis=1) == band[mask]
        return mask

    def links(self, texts: Sequence[str]) -> np.ndarray:
        """Return the near-duplicate adjacency matrix, using exact Jaccard similarity."""
        sets = [self.shingles(text) for text in texts]
        sizes = np.array([len(shingles) for shingles in sets])
        intersection = _compute_intersection_sizes(sets)
        union = sizes[:, None] + sizes - intersection
        is_similar = (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )
        return is_similar & (intersection > 0)


def _compute_intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes from the incidence matrix of shared shingles.

    Only the off-diagonal entries are valid.
    """
    all_shingles = np.concatenate(sets)
    order = np.argsort(all_shingles)
    set_ids = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])[
        order
    ]
    doc_freqs = np.diff(find_run_starts(all_shingles[order]), append=len(order))
    set_ids = set_ids[np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]

    sizes = np.zeros((len(sets), len(sets)), np.int64)
    offset = 0
    for start in range(0, len(doc_freqs), _COLUMN_BATCH_SIZE):
        batch_freqs = doc_freqs[start : start + _COLUMN_BATCH_SIZE]
        columns = np.repeat(np.arange(len(batch_freqs)), batch_freqs)
        incidence = np.zeros((len(sets), len(batch_freqs)), np.float32)
        incidence[set_ids[offset : offset + len(columns)], columns] = 1
        sizes += (incidence @ incidence.T).astype(np.int64)
        offset += len(columns)
    return sizes
