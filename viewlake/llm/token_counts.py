"""Compute unigram token counts that match SentencePiece without materializing the tokens.

The distinct words in a batch of texts share one Viterbi pass (:mod:`viewlake.llm.viterbi`). If a
tie or rounding could change a word's count, the preceding scores in its text are accumulated as in
the tokenizer, and each ambiguous word gets an exact pass using the tokenizer's tie-breaking rules.
"""

import math
from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from viewlake.llm.batches import map_texts, cache_per_worker
from viewlake.llm.viterbi import RECENTRE_THRESHOLD, ViterbiPaths, Vocabulary

# SentencePiece's whitespace marker.
_SPACE_MARKER = "\u2581"

# Larger slices of text have a lower proportion of distinct words.
_SLICE_BYTES = 12 << 20
_DISTINCT_WORD_BATCH_SIZE = 8192
_WORDS_PER_SUM = 256
_MAX_BATCHED_CHARACTERS = 255


class UnigramCounter:
    """Counts tokens using a serialized SentencePiece model.

    ``scores``, one per token id, override the model's scores. User-defined symbols get no bonus.
    """

    def __init__(self, model: bytes, scores: Sequence[float] | None = None):
        processor = SentencePieceProcessor(model_proto=model)
        ids = range(len(processor))
        checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        pieces = {
            processor.id_to_piece(piece_id): (
                scores[piece_id] if scores else processor.get_score(piece_id)
            )
            for piece_id in ids
            if not any(is_special(piece_id) for is_special in checks)
        }
        self._normalise = processor.normalize
        self._vocabulary = Vocabulary(
            pieces, spells_bytes=any(map(processor.is_byte, ids))
        )
        has_multiword_pieces = any(
            _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in pieces
        )
        self._has_words = _SPACE_MARKER in pieces and not has_multiword_pieces

    def count(self, texts: Sequence[str]) -> list[int]:
        words, bounds = self._words(texts)
        if not len(words):
            return [0] * len(texts)
        paths = self._best_paths(words.dictionary)
        word_ids = words.indices.to_numpy()
        score_offsets = np.cumsum(paths.pieces) - paths.pieces
        return [
            self._count_words(
                word_ids[start:end], words.dictionary, paths, score_offsets
            )
            for start, end in pairwise(bounds)
        ]

    def _words(self, texts: Sequence[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return all words, with leading space markers, and the word offset of each text. If
        pieces can span words, each text is treated as a single word."""
        encoded = [self._normalise(text).encode() for text in texts]
        text_offsets = np.cumsum([0, *map(len, encoded)])
        data = b"".join(encoded)
        is_start = np.zeros(len(data) + 1, bool)
        if self._has_words:
            utf8, (first, second, third) = (
                np.frombuffer(data, np.uint8),
                _SPACE_MARKER.encode(),
            )
            is_start[:-3] = (
                (utf8[:-2] == first) & (utf8[1:-1] == second) & (utf8[2:] == third)
            )
            is_start[3:] &= ~is_start[:-3]
        is_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_start)
        buffers = pa.py_buffer(word_offsets), pa.py_buffer(data)
        words = pa.LargeStringArray.from_buffers(len(word_offsets) - 1, *buffers)
        return words.dictionary_encode(), word_offsets.searchsorted(text_offsets)

    def _best_paths(self, dictionary: pa.Array) -> ViterbiPaths:
        """Run batched Viterbi. Very long words would stall a batch, so they use the exact pass."""
        results = []
        for start in range(0, len(dictionary), _DISTINCT_WORD_BATCH_SIZE):
            words = dictionary[start : start + _DISTINCT_WORD_BATCH_SIZE].to_pylist()
            batch = [
                word if len(word) <= _MAX_BATCHED_CHARACTERS else "" for word in words
            ]
            results.append(self._vocabulary.best_paths(batch))
            skipped = results[-1].pieces == 0
            results[-1].path_holds_below[skipped] = results[-1].count_holds_below[
                skipped
            ] = 0
        return ViterbiPaths(*map(np.concatenate, zip(*results)))

    def _count_words(
        self,
        word_ids: np.ndarray,
        dictionary: pa.Array,
        paths: ViterbiPaths,
        score_offsets: np.ndarray,
    ) -> int:
        token_counts, piece_counts, path_stable_below, count_stable_below = (
            field[word_ids] for field in paths[:4]
        )
        starts = np.append(0, np.cumsum(piece_counts))
        indices = np.repeat(
            score_offsets[word_ids] - starts[:-1], piece_counts
        ) + np.arange(starts[-1])
        # Each cumulative sum is seeded with the running score, stored just before its first word.
        terms = np.append(np.float32(0), paths.scores[indices])
        pos = 0
        total = np.abs(terms).sum(dtype=float) if piece_counts.all() else math.inf
        score_bound = min(total * (1 + len(terms) / 2**22), RECENTRE_THRESHOLD)
        unstable_positions = np.flatnonzero(count_stable_below <= score_bound)
        while len(unstable_positions) and pos <= unstable_positions[-1]:
            stop = min(pos + _WORDS_PER_SUM, unstable_positions[-1] + 1)
            running_scores = terms[starts[pos] : starts[stop] + 1].cumsum()
            start_scores = running_scores[starts[pos:stop] - starts[pos]]
            needs_exact_pass = np.abs(start_scores) >= path_stable_below[pos:stop]
            first = needs_exact_pass.argmax()
            end_score = running_scores[-1]
            if needs_exact_pass[first]:
                word = dictionary[word_ids[pos + first]].as_py()
                stop = pos + first + 1
                token_counts[pos + first], end_score = self._vocabulary.exact_pass(
                    word, start_scores[first]
                )
            pos, terms[starts[stop]] = stop, end_score
        return int(token_counts.sum())


def compute_zipf_scores(model_path: str) -> list[float]:
    """Compute Zipf log-probabilities for a vocabulary whose ids are ranks, as in a BPE model.

    Such a model stores merge order instead of probabilities. These scores let its pieces serve as
    a unigram vocabulary; the resulting counts only approximate the original model's.
    """
    ranks = range(1, len(SentencePieceProcessor(model_file=model_path)) + 1)
    total = sum(1 / rank for rank in ranks)
    return [-math.log(rank * total) for rank in ranks]


def count_tokens(
    docs: DataFrame,
    model_path: str,
    scores: Sequence[float] | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Add or replace ``n_tokens`` for every row, including duplicates, without a shuffle.

    Null and empty texts have zero tokens, and BOS and EOS tokens are not counted.
    """
    get_counter = cache_per_worker(
        docs.sparkSession, UnigramCounter, Path(model_path).read_bytes(), scores
    )
    counts = map_texts(
        text_column, lambda texts: get_counter().count(texts), "long", _SLICE_BYTES
    )
    return docs.withColumn("n_tokens", counts)
