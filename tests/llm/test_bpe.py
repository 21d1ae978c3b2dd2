import random
from hashlib import sha256

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    ODD_TEXTS,
    documents,
    get_executed_plan,
    load_document_texts,
    tokenizer_path,
)
from tests.support import data_dir, collect_tuples
from viewlake.llm import queries
from viewlake.llm.bpe import (
    SPLIT_PATTERN,
    Codec,
    decode_tokens,
    encode_texts,
    read_ranks,
)
from viewlake.llm.transducer import StreamDecoder, Transducer, pack_ids
from viewlake.sources.literals import create_local_dataframe


def build_reference_encoder(ranks: dict[bytes, int]):
    encoder = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoder.encode_ordinary


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(tokenizer_path(queries.BPE_RANKS))


@pytest.fixture(scope="module")
def codec(ranks):
    return Codec(ranks)


@pytest.fixture(scope="module")
def expected_ids(ranks):
    return build_reference_encoder(ranks)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(text=st.text() | st.text(" \n\t'stlredaé1!", max_size=80))
def test_encoding_matches_tiktoken_and_round_trips(codec, expected_ids, text):
    ids = codec.encode([text])[0].tolist()
    assert ids == expected_ids(text) and codec.decode(ids) == text


@pytest.mark.parametrize("texts", [[], [""], ["", "", " "], ["a b", "", "b a ", ""]])
def test_batch_encoding_preserves_positions_of_empty_texts(codec, expected_ids, texts):
    assert [ids.tolist() for ids in codec.encode(texts)] == list(
        map(expected_ids, texts)
    )


def test_unicode_pretokenization_matches_tiktoken():
    # With this vocabulary, a prefix merges with the next byte iff they are in the same pre-token.
    byte_tokens = [bytes([byte]) for byte in range(256)]
    tokens = [
        *byte_tokens,
        *(prefix + byte for prefix in (b"a", b"1", b"!") for byte in byte_tokens),
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    code_points = [*range(0xD800), *range(0xE000, 0x34000), *range(0xE0000, 0xE0200)]
    text = "".join(f"a{c}\n1{c}\n!{c}\n" for c in map(chr, code_points))
    assert Codec(ranks).encode([text])[0].tobytes() == pack_ids(
        build_reference_encoder(ranks)(text)
    )


@pytest.mark.parametrize("seed", range(10))
def test_transducer_matches_tiktoken_with_random_ranks_and_frequent_resets(seed):
    rng = random.Random(seed)
    tokens = sorted(
        {bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(60)}
    )
    rng.shuffle(tokens)
    ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([b]) for b in range(256)), *tokens])
    }
    transducer = Transducer(ranks, max_transitions=50)
    reference_encode = build_reference_encoder(ranks)
    for length in range(1, 150):
        piece = "".join(rng.choices("aabc", k=length))
        assert transducer.encode(piece.encode()) == pack_ids(reference_encode(piece))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    data=st.lists(st.sampled_from(b"a\x80\x90\xa0\xbf\xc0\xc3\xe0\xe4\xed\xf0\xf4\xff"))
)
def test_streaming_decode_matches_one_shot_decode(data):
    decoder = StreamDecoder({byte: bytes([byte]) for byte in range(256)})
    streamed = "".join(decoder.feed([byte]) for byte in data) + decoder.finish()
    assert streamed == bytes(data).decode(errors="replace")


def test_stream_decoder_emits_complete_characters_immediately():
    decoder = StreamDecoder({byte: bytes([byte]) for byte in range(256)})
    assert [decoder.feed([b]) for b in "a😀é".encode()] == [
        "a",
        "",
        "",
        "",
        "😀",
        "",
        "é",
    ]


def test_edge_case_rows_round_trip(spark, expected_ids):
    path = tokenizer_path(queries.BPE_RANKS)
    texts = [*ODD_TEXTS, "été 😀" * 100_000]
    docs = documents(spark, texts).selectExpr("*", "1 AS token_ids", "2 AS decoded")
    expected = [
        (i, t, expected_ids(t or ""), t or "")
        for i, t in enumerate(texts)
        for _ in "ab"
    ]
    assert (
        collect_tuples(decode_tokens(encode_texts(docs.union(docs), path), path))
        == expected
    )
    assert collect_tuples(encode_texts(docs.limit(0), path)) == []


def test_decode_handles_null_and_unknown_ids(spark, ranks):
    tokens_df = create_local_dataframe(
        spark, [([ranks[b"a"], None, -1],), (None,)], "token_ids array<int>"
    )
    decoded_df = decode_tokens(tokens_df, tokenizer_path(queries.BPE_RANKS))
    assert collect_tuples(decoded_df, "decoded") == [("",), ("a\ufffd\ufffd",)]


def test_job_matches_tiktoken_without_shuffle(spark, expected_ids):
    result_df = queries.bpe_round_trip(spark, data_dir("sf0.001"))
    assert "Exchange" not in get_executed_plan(result_df)
    encoded = [
        (i, expected_ids(text), text)
        for i, text in sorted(load_document_texts("sf0.001").items())
    ]
    assert collect_tuples(result_df) == [
        (
            i,
            len(ids),
            sha256(pack_ids(ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for i, ids, text in encoded
    ]
