"""Word tokenization on ASCII whitespace, and 64-bit hashing of words and n-grams."""

import numpy as np
from xxhash import xxh3_64_intdigest

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def hash_words(text: bytes) -> np.ndarray:
    """Return one hash per word of a UTF-8 text."""
    words = text.split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def generate_hash_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate pseudorandom odd 64-bit multipliers that are deterministic across machines."""
    multipliers = [
        xxh3_64_intdigest(i.to_bytes(8, "little"), seed) | 1 for i in range(count)
    ]
    return np.array(multipliers, np.uint64)


def hash_ngrams(word_hashes: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return one hash per n-gram, where n is ``len(multipliers)``; empty for a shorter text."""
    return (
        np.correlate(word_hashes, multipliers)
        if len(word_hashes) >= len(multipliers) > 0
        else word_hashes[:0]
    )
