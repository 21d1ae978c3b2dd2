"""Split pairwise comparisons within hash buckets of any size into bounded tasks.

The input is ``members``: rows of ``bucket, id, load``, where a typical row has a load of 1.

A *small* bucket is compared as a whole. A *hot* bucket mostly holds near-duplicates of one item, so
each member is first compared with a central member, its *leader*. Members that match form the
leader's *clique* and need not be compared with each other. The bucket's remaining pairs are covered
by *tiles*, each of which compares two blocks of members. As a result, no pair is missed, a large
group of near-duplicates takes linear time, and pairs are only materialized within a task.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from viewlake.functions.numbers import ceil_div
from viewlake.llm.batches import column_to_numpy, find_run_starts
from viewlake.operators.skew import skew_join

HOT_BUCKET_THRESHOLD = 64
BLOCK_LOAD = 512

TILE_COLUMNS = ["bucket", "low_block", "high_block"]

_SMALL_TILE_ROWS = 96


def assign_leaders(hot_members: DataFrame) -> DataFrame:
    """Return ``id, leader`` for each member. The input must include ``bucket_load``.

    A member's centrality is the total load of its buckets. Its leader is the most central member
    of its largest bucket.
    """
    member_stats = hot_members.groupBy("id").agg(
        F.sum("bucket_load").alias("centrality"),
        max_by("bucket", struct("bucket_load", "bucket")).alias("fullest"),
    )
    bucket_leaders = (
        hot_members.join(member_stats, "id")
        .groupBy(col("bucket").alias("fullest"))
        .agg(min_by("id", struct(-col("centrality"), "id")).alias("leader"))
    )
    return skew_join(member_stats, bucket_leaders, "fullest").select("id", "leader")


def build_small_bucket_tiles(members: DataFrame) -> DataFrame:
    """Return ``id, block`` and :data:`TILE_COLUMNS`, with one tile per bucket."""
    zero = lit(0).cast("long")
    return members.select(
        "id", "bucket", *(zero.alias(name) for name in ("block", *TILE_COLUMNS[1:]))
    )


def build_hot_bucket_tiles(
    hot_members: DataFrame, cliques: DataFrame, block_load: int
) -> DataFrame:
    """Return ``id, block`` and :data:`TILE_COLUMNS` for hot buckets.

    ``cliques`` holds ``id, clique`` for members that belong to a clique. A bucket's largest clique,
    its core, gets its own blocks, which are only compared with non-core blocks. When non-core
    members are few they are cheap to replicate, so the core uses smaller blocks to balance load.
    """
    members = with_clique(hot_members, cliques)
    clique_loads = members.groupBy("bucket", "clique").agg(F.sum("load").alias("load"))
    non_core_load = F.sum("load") - F.max("load")
    core_block_load = least(non_core_load + block_load // 8 + 1, lit(block_load))
    layouts = clique_loads.groupBy("bucket").agg(
        max_by("clique", struct("load", "clique")).alias("core"),
        ceil_div(F.max("load"), core_block_load).alias("core_blocks"),
        ceil_div(non_core_load, block_load).alias("loose_blocks"),
    )
    n_core, n_non_core, block, other = map(
        col, ["core_blocks", "loose_blocks", "block", "other"]
    )
    in_core = col("clique") == col("core")
    id_hash = xxhash64("id")
    block_id = when(in_core, n_non_core + pmod(id_hash, n_core)).otherwise(
        pmod(id_hash, n_non_core)
    )
    paired_blocks = sequence(
        lit(0).cast("long"),
        when(in_core, n_non_core).otherwise(n_non_core + n_core) - 1,
    )
    return (
        skew_join(members, layouts.filter(n_non_core > 0), "bucket")
        .select(
            "id",
            "bucket",
            block_id.alias("block"),
            explode(paired_blocks).alias("other"),
        )
        .withColumns(
            {"low_block": least(block, other), "high_block": greatest(block, other)}
        )
        .drop("other")
    )


def with_clique(df: DataFrame, cliques: DataFrame) -> DataFrame:
    """Add a ``clique`` column, defaulting to the row's own id if it has not matched a leader."""
    return df.join(cliques, "id", "left").withColumn("clique", coalesce("clique", "id"))


def iter_comparison_batches(
    tiles: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield ``left`` and ``right`` row indices and a boolean matrix of the pairs to compare.

    Each batch covers one large tile or several small ones.
    """
    clique = column_to_numpy(tiles, "clique")
    block = column_to_numpy(tiles, "block")
    is_low, is_high = (
        block == column_to_numpy(tiles, name) for name in TILE_COLUMNS[1:]
    )
    tile = np.repeat(bounds[:-1], np.diff(bounds))
    starts = bounds[:-1][find_run_starts(bounds[:-1] // _SMALL_TILE_ROWS)]
    for start, end in pairwise([*starts, len(tiles)]):
        left, right = (
            start + np.flatnonzero(side[start:end]) for side in (is_low, is_high)
        )
        pair_mask = (tile[left, None] == tile[right]) & (
            clique[left, None] != clique[right]
        )
        yield left, right, pair_mask & ((left[:, None] < right) | ~is_high[left, None])
