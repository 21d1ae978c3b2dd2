"""Bloom filters built with DataFrame aggregations, used to prune most rows before a shuffle.

These are blocked Bloom filters: a 64-bit hash selects one word and sets four bits in it. A filter
is sent to tasks as a single array of at most :data:`MAX_WORDS` words. Larger filters are folded to
that size, which raises the false positive rate but never causes false negatives.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bit_xor,
    call_function,
    col,
    collect_list,
    explode,
    get,
    lit,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from viewlake.storage.scratch import stage_as_parquet

# 16 MiB, which holds 16 million hashes at a false positive rate of about 4%.
MAX_WORDS = 1 << 21

_BITS_PER_HASH = 4
_HASHES_PER_WORD = 2


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter. ``content`` is a single row with an array of ``words`` longs."""

    content: DataFrame
    words: int

    def split(self, df: DataFrame, hash_col: Column) -> tuple[DataFrame, DataFrame]:
        """Split rows into those whose hash is possibly present and definitely absent."""
        # The explode prevents the optimizer from recomputing the hash for every bit.
        hashed = df.select(
            struct("*").alias("row"), explode(array(hash_col)).alias("hash")
        )
        stored_word = get(self.content.scalar(), _word_index(self.words).cast("int"))
        may_match = stored_word.bitwiseAND(_bit_mask()) == _bit_mask()
        return hashed.filter(may_match).select("row.*"), hashed.filter(
            ~may_match
        ).select("row.*")


def build_membership_filter(
    df: DataFrame, hash_col: Column, max_words: int = MAX_WORDS
) -> BloomFilter:
    """Build a Bloom filter containing the hash of every row."""
    masks, num_words = _compute_word_masks(df, hash_col)
    return _build_filter_from_masks(masks, min(num_words, max_words))


def build_duplicate_filter(
    df: DataFrame, hash_col: Column, max_words: int = MAX_WORDS
) -> BloomFilter:
    """Build a Bloom filter of the bits set by multiple rows, which covers every duplicate hash.

    Each task aggregates its rows to three values per word, regardless of the duplicate count. A set
    bit with even parity was hit at least twice. If those bits do not account for all hits, some bit
    was hit more than twice, so all set bits of that word are included.
    """
    masks, num_words = _compute_word_masks(df, hash_col)
    set_bits = bit_or("mask")
    even_bits = set_bits.bitwiseXOR(bit_xor("mask"))
    is_exact = F.sum(bit_count("mask")) == bit_count(set_bits) + bit_count(even_bits)
    duplicate_masks = masks.groupBy("word").agg(
        when(is_exact, even_bits).otherwise(set_bits).alias("mask")
    )
    return _build_filter_from_masks(
        duplicate_masks.filter("mask != 0"), min(num_words, max_words)
    )


def split_by_ids(
    df: DataFrame, id_column: str, ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches for a join on ``ids.id``."""
    return build_membership_filter(ids, xxhash64("id")).split(
        df, xxhash64(col(id_column).cast("long"))
    )


def _word_index(num_words: int) -> Column:
    return shiftrightunsigned("hash", 6 * _BITS_PER_HASH) % num_words


def _bit_mask() -> Column:
    shifts = (
        shiftright("hash", 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_HASH)
    )
    bits = (call_function("shiftleft", lit(1).cast("long"), shift) for shift in shifts)
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def _compute_word_masks(df: DataFrame, hash_col: Column) -> tuple[DataFrame, int]:
    """Return ``word, mask`` per row and the word count, a power of two sized to the row count."""
    num_words = 1 << (df.count() // _HASHES_PER_WORD).bit_length()
    hashes = df.select(hash_col.alias("hash"))
    return (
        hashes.select(_word_index(num_words).alias("word"), _bit_mask().alias("mask")),
        num_words,
    )


def _build_filter_from_masks(masks: DataFrame, max_words: int) -> BloomFilter:
    num_words = 1 << (max_words.bit_length() - 1)
    zeros = masks.sparkSession.range(num_words, numPartitions=1).select(
        "id", lit(0).cast("long")
    )
    by_word = masks.union(zeros).groupBy((col("word") % num_words).alias("word"))
    sorted_words = sort_array(collect_list(struct("word", "mask")))
    content = by_word.agg(bit_or("mask").alias("mask")).agg(
        sorted_words["mask"].alias("words")
    )
    return BloomFilter(stage_as_parquet(content), num_words)
