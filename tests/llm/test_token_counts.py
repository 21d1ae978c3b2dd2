import random
import struct

import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    ODD_TEXTS,
    documents,
    get_executed_plan,
    load_document_texts,
    tokenizer_path,
)
from tests.support import data_dir, collect_tuples
from viewlake.llm import queries
from viewlake.llm.token_counts import UnigramCounter, count_tokens, compute_zipf_scores

NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


def field(field_number: int, payload: bytes) -> bytes:
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def build_unigram_model(pieces: list[tuple[str, float, int]]) -> bytes:
    """Build a serialized SentencePiece unigram model that preserves whitespace."""
    piece_fields = [
        field(
            1,
            field(1, piece.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([24, piece_type]),
        )
        for piece, score, piece_type in pieces
    ]
    byte_fallback = bytes([any(piece_type == BYTE for _, _, piece_type in pieces)])
    trainer_spec = b"\x18\x01\x98\x02" + byte_fallback
    normalizer_spec = field(1, b"identity") + b"\x20\x00"
    return b"".join([*piece_fields, field(2, trainer_spec), field(3, normalizer_spec)])


def build_unigram_model_from_public_vocab(by_zipf: bool) -> bytes:
    path = tokenizer_path(queries.SENTENCEPIECE_MODEL)
    tokenizer = SentencePieceProcessor(model_file=path)
    ids = range(len(tokenizer))
    scores = (
        compute_zipf_scores(path) if by_zipf else [tokenizer.get_score(i) for i in ids]
    )
    type_checks = {
        UNKNOWN: tokenizer.is_unknown,
        CONTROL: tokenizer.is_control,
        BYTE: tokenizer.is_byte,
    }
    piece_types = [
        next(
            (piece_type for piece_type, check in type_checks.items() if check(i)),
            NORMAL,
        )
        for i in ids
    ]
    return build_unigram_model(
        [(tokenizer.id_to_piece(i), scores[i], piece_types[i]) for i in ids]
    )


def assert_same_counts(model: bytes, texts: list[str]) -> None:
    counter = UnigramCounter(model)
    tokenizer = SentencePieceProcessor(model_proto=model)
    assert counter.count(texts) == [len(tokenizer.encode(text)) for text in texts]


@pytest.mark.parametrize("by_zipf", [True, False], ids=["probabilities", "huge scores"])
def test_counts_match_sentencepiece(by_zipf):
    corpus_texts = list(load_document_texts("sf0.001").values())
    texts = [*ODD_TEXTS[1:], *corpus_texts, " ".join(corpus_texts)]
    assert_same_counts(build_unigram_model_from_public_vocab(by_zipf), texts)


@pytest.mark.parametrize(
    "alphabet", ["abc", "abc▁"], ids=["within words", "across words"]
)
@pytest.mark.parametrize(
    "step", [1.0, 0.1, 997.3], ids=["ties", "near ties", "recentring"]
)
def test_ties_rounding_and_unknown_runs_match_sentencepiece(alphabet, step):
    rng = random.Random(step)
    ngrams = {"".join(rng.choices(alphabet, k=rng.randint(2, 4))) for _ in range(40)}
    ngram_pieces = [
        (p, -step * (len(p) + rng.choice([0, 0, 1])), NORMAL) for p in sorted(ngrams)
    ]
    char_pieces = [(piece, -step, NORMAL) for piece in "ab▁"]
    lengths = [*range(1, 80), 20_000]
    texts = ["".join(rng.choices("aaabbbc é", k=length)) for length in lengths]
    assert_same_counts(
        build_unigram_model([("<unk>", 0, UNKNOWN), *char_pieces, *ngram_pieces]), texts
    )


def test_handles_edge_case_rows_and_column_collision(spark):
    path = tokenizer_path(queries.SENTENCEPIECE_MODEL)
    docs = documents(spark, ODD_TEXTS).selectExpr("*", "'old' AS n_tokens")
    counts_df = count_tokens(docs.union(docs), path, compute_zipf_scores(path))
    tokenizer = SentencePieceProcessor(
        model_proto=build_unigram_model_from_public_vocab(by_zipf=True)
    )
    expected = [
        (i, len(tokenizer.encode(text or ""))) for i, text in enumerate(ODD_TEXTS)
    ]
    assert counts_df.columns == docs.columns
    assert collect_tuples(counts_df, "doc_id", "n_tokens") == sorted(2 * expected)
    assert collect_tuples(count_tokens(docs.limit(0), path)) == []


def test_job_counts_tokens_for_every_document_without_shuffle(spark):
    counts_df = queries.token_counts(spark, data_dir("sf0.001"))
    assert "Exchange" not in get_executed_plan(counts_df)
    tokenizer = SentencePieceProcessor(
        model_proto=build_unigram_model_from_public_vocab(by_zipf=True)
    )
    texts = load_document_texts("sf0.001")
    assert dict(collect_tuples(counts_df)) == {
        i: len(tokenizer.encode(text)) for i, text in texts.items()
    }
