"""Byte-level BPE encoding and decoding of whole texts, matching tiktoken without special tokens.

Texts are pre-tokenized with the vocabulary's split pattern, and each distinct piece is encoded by
the transducer from :mod:`viewlake.llm.transducer`, which is cached per worker. There is no shuffle.

Null texts are treated as empty and produce no ids; null ids decode to an empty string. Duplicate
rows are preserved, and an existing column with the same name as an output column is overwritten.
"""

import re
from base64 import b64decode
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from viewlake.llm.batches import (
    concat_bytes,
    map_texts,
    cache_per_worker,
    release_unused_memory,
)
from viewlake.llm.transducer import StreamDecoder, Transducer

# GPT-2 pre-tokenization pattern: contractions, letters, digits, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16, which tiktoken still treats as other symbols.
_NEWER_CHARACTERS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F"""

# Larger slices have a lower proportion of distinct pieces to encode.
_SLICE_BYTES = 6 << 20
_PIECE_BATCH_SIZE = 8192
_IDS_PER_FEED = 4096


class Codec:
    """BPE encoder and decoder for a single vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._transducer = Transducer(ranks)
        char_ranges = re.sub(
            r"\s*(\w+)", lambda match: chr(int(match[1], 16)), _NEWER_CHARACTERS
        )
        self._newer = re.compile(
            f"[{char_ranges[0]}-{char_ranges[-1]}](?<=[{char_ranges}])"
        )
        self._pattern = regex.compile(pattern)
        self._decoder = StreamDecoder({rank: token for token, rank in ranks.items()})

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return the token ids of each text, encoding each distinct piece only once."""
        distinct_pieces, indices, bounds = self._numbered_pieces(texts)
        release_unused_memory()
        packed_ids = self._encoded_pieces(distinct_pieces)
        ids_by_text = (
            packed_ids.take(indices[start:end]) for start, end in pairwise(bounds)
        )
        return [np.frombuffer(concat_bytes(ids), "<i4") for ids in ids_by_text]

    def decode(self, ids: Sequence[int]) -> str:
        chunks = (
            ids[start : start + _IDS_PER_FEED]
            for start in range(0, len(ids), _IDS_PER_FEED)
        )
        return "".join([*map(self._decoder.feed, chunks), self._decoder.finish()])

    def _numbered_pieces(
        self, texts: Sequence[str]
    ) -> tuple[pa.Array, pa.Array, list[int]]:
        """Dictionary-encode the pieces, returning the dictionary, indices and per-text offsets."""
        pieces = [pa.array(self._split(text), pa.binary()) for text in texts]
        bounds = list(accumulate(map(len, pieces), initial=0))
        # All chunks share one dictionary. The trailing dummy piece guarantees that it exists.
        chunks = (
            pa.chunked_array([*pieces, pa.array([b" "])]).dictionary_encode().chunks
        )
        return (
            chunks[-1].dictionary,
            pa.concat_arrays([chunk.indices for chunk in chunks]),
            bounds,
        )

    def _encoded_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode each piece as packed ids, in batches to limit live Python objects."""
        # Adjacent sorted pieces share their first transitions, which improves CPU cache locality.
        order, packed_ids = pc.sort_indices(pieces), []
        for start in range(0, len(order), _PIECE_BATCH_SIZE):
            batch = pieces.take(order.slice(start, _PIECE_BATCH_SIZE)).to_numpy(
                zero_copy_only=False
            )
            packed_ids.append(
                pa.array(map(self._transducer.encode, batch), pa.binary())
            )
        return pa.concat_arrays(packed_ids).take(pc.sort_indices(order))

    def _split(self, text: str) -> list[str]:
        masked_text, num_replaced = self._newer.subn("\ufffd", text)
        pieces = self._pattern.findall(masked_text, concurrent=False)
        if not num_replaced:
            return pieces
        return [
            text[start:end]
            for start, end in pairwise(accumulate(map(len, pieces), initial=0))
        ]


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} is no byte-level vocabulary: it lacks some single bytes"
        )
    return ranks


def encode_texts(
    docs: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text into an integer array column, ``token_ids``."""
    get_codec = _broadcast_codec(docs, ranks_path, pattern)
    ids = map_texts(
        text_column, lambda texts: get_codec().encode(texts), "array<int>", _SLICE_BYTES
    )
    return docs.withColumn("token_ids", ids)


def decode_tokens(
    df: DataFrame, ranks_path: str, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a ``decoded`` column. Unknown ids and invalid UTF-8 become U+FFFD."""
    get_codec = _broadcast_codec(df, ranks_path, SPLIT_PATTERN)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            id_arrays = (
                ids.values.fill_null(-1).to_numpy() if ids.is_valid else []
                for ids in batch
            )
            yield pa.array(map(get_codec().decode, id_arrays), pa.string())

    return df.withColumn("decoded", arrow_udf(decode, "string")(ids_column))


def encode_and_decode(
    docs: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    text_column: str = "text",
) -> DataFrame:
    """Add ``packed_ids`` and their ``decoded`` text, for verifying that encoding is lossless.

    Ids are packed as little-endian uint32, the format that training data loaders memory-map.
    """
    get_codec = _broadcast_codec(docs, ranks_path, pattern)

    def round_trip(texts: list[str]) -> Iterator[tuple[bytes, str]]:
        for ids in get_codec().encode(texts):
            yield ids.tobytes(), get_codec().decode(ids)

    result = map_texts(
        text_column, round_trip, "packed_ids binary, decoded string", _SLICE_BYTES
    )
    return docs.withColumns(
        {"packed_ids": result["packed_ids"], "decoded": result["decoded"]}
    )


def _broadcast_codec(
    df: DataFrame, ranks_path: str, pattern: str
) -> Callable[[], Codec]:
    return cache_per_worker(df.sparkSession, Codec, read_ranks(ranks_path), pattern)
