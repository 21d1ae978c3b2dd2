"""Two-pass exact deduplication using only built-in DataFrame functions.

The first pass builds a Bloom filter of potentially duplicated text hashes. In the second, only rows
that match the filter are shuffled and compared by SHA-256; all other rows skip the shuffle.

Texts are compared without normalization, and null is treated as empty. Among duplicates, the row
with the largest id is kept, with null ids ranked lowest. Empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    sha2,
    struct,
    xxhash64,
)

from viewlake.llm.bloom import MAX_WORDS, build_duplicate_filter
from viewlake.operators.ranking import first_per_key
from viewlake.operators.skew import skew_join
from viewlake.storage.scratch import stage_as_parquet


def find_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    filter_words: int = MAX_WORDS,
) -> DataFrame:
    """Return the id and ``keep_id, group_size, kept, text_sha256`` for every row.

    Other columns are ignored. Each occurrence of a repeated row is returned and counted; ``kept``
    is true when the id equals ``keep_id``. Texts are read once; both passes run on their digests.
    """
    digest = sha2(_text_or_empty(text_column), 256).alias("text_sha256")
    digests = stage_as_parquet(docs.select(col(id_column).alias("id"), digest))
    hash_col = xxhash64("text_sha256")
    candidates, unique_df = build_duplicate_filter(
        digests, hash_col, filter_words
    ).split(digests, hash_col)

    groups = candidates.groupBy("text_sha256").agg(
        F.max("id").alias("keep_id"), count("*").alias("group_size")
    )
    singletons = unique_df.withColumns(
        {"keep_id": col("id"), "group_size": lit(1).cast("long")}
    )
    return (
        skew_join(candidates, groups, "text_sha256")
        .unionByName(singletons)
        .select(
            col("id").alias(id_column),
            "keep_id",
            "group_size",
            col("id").eqNullSafe(col("keep_id")).alias("kept"),
            "text_sha256",
        )
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    filter_words: int = MAX_WORDS,
) -> DataFrame:
    """Return exactly one row per distinct text, preserving all columns regardless of their names.

    Each task shuffles only its highest-id row per text, so large duplicate groups cause no skew.
    """
    hash_col = xxhash64(_text_or_empty(text_column))
    candidates, unique_df = build_duplicate_filter(docs, hash_col, filter_words).split(
        docs, hash_col
    )
    keyed_df = candidates.select(
        struct("*").alias("row"),
        col(id_column).alias("id"),
        sha2(_text_or_empty(text_column), 256).alias("digest"),
    )
    return unique_df.union(
        first_per_key(keyed_df, ["digest"], [desc("id")]).select("row.*")
    )


def _text_or_empty(column: str) -> Column:
    return coalesce(col(column), lit(""))
