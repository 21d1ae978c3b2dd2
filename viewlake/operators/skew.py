"""Hot key detection and skew-aware joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, xxhash64

# Session setting: the minimum row count at which a key is worth splitting across tasks.
HOT_KEY_ROWS_SETTING = "spark.viewlake.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

_HASH_BUCKETS = 65_536
_SKEW_FACTOR = 4


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate on ``keys`` that matches the hot keys, or None if there are none.

    Rows are counted per hash bucket, so the shuffle and result sizes are bounded regardless of key
    cardinality. Any unmatched key is below the threshold or has less than 1/16,384 of the rows.
    Keys that share a bucket with a hot key also match, but splitting them is harmless.
    """
    threshold = int(
        rows.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    bucket_expr = f"pmod(xxhash64({', '.join(keys)}), {_HASH_BUCKETS})"
    large_buckets = dict(
        rows.groupBy(expr(bucket_expr))
        .count()
        .filter(f"count >= {threshold}")
        .collect()
    )
    # In a very large table every bucket exceeds the threshold, so only outliers count as hot.
    mean = sum(large_buckets.values()) / _HASH_BUCKETS
    hot_buckets = [
        str(bucket)
        for bucket, count in large_buckets.items()
        if count >= _SKEW_FACTOR * mean
    ]
    return expr(f"{bucket_expr} IN ({', '.join(hot_buckets)})") if hot_buckets else None


def skew_join(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join skewed ``rows`` to ``table`` in a way that lets Spark split the hot keys.

    Adaptive execution splits a skewed join only if both sides come directly from a shuffle. A
    table that was just aggregated by the join key reuses its partitioning instead. Adding a hash
    of the key to the join keys forces a separate shuffle. A table that turns out to be small is
    still broadcast.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = xxhash64(col(keys[0]).cast(rows.schema[keys[0]].dataType))
    hashed_rows, hashed_table = (
        side.withColumn("_key_hash", key_hash) for side in (rows, table)
    )
    return hashed_rows.join(hashed_table, [*keys, "_key_hash"], how).drop("_key_hash")


def prevent_broadcast(rows: DataFrame) -> DataFrame:
    """Add a sort-merge hint so that the next join does not broadcast ``rows``.

    The planner estimates the row count after an explode from its input, so it could broadcast the
    result regardless of its actual size.
    """
    return rows.hint("merge")
