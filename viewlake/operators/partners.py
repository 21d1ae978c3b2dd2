"""Exact top-k partners and connectivity for items that share groups, including very large groups.

Two strategies always run, and together they cover every pair. Pairs that share a small group are
found by a self-join within that group, at a cost proportional to the number of memberships. The
remaining pairs share only large groups. Items with the same set of large groups have the same
*signature* (the ``circle`` column) and are interchangeable with respect to those groups, so
signatures are compared instead (:mod:`viewlake.operators.set_blocks`), with a few representative
items for each.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    greatest,
    lit,
    md5,
    sort_array,
    struct,
    xxhash64,
)

from viewlake.operators.overlap import MinOverlapFn, OverlapSearch, symmetrize_pairs
from viewlake.operators.ranking import first_per_key, top_per_key
from viewlake.operators.set_blocks import (
    SETS_PER_BLOCK,
    find_top_overlaps,
    find_spanning_edges,
)
from viewlake.operators.skew import skew_join
from viewlake.storage.scratch import stage_as_parquet

# Groups with more members than this are treated as large.
LARGE_GROUP_THRESHOLD = 200


def find_top_partners(
    members: DataFrame,
    k: int,
    min_shared: int,
    large_group_threshold: int = LARGE_GROUP_THRESHOLD,
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return ``item, partner, size, partner_size, shared, rank`` for each item's top ``k`` partners.

    Partners are ranked by most shared groups, then by fewest total groups, then by name.
    """
    rank_order = [desc("shared"), "partner_size", "partner"]
    search = OverlapSearch(members, lambda _: lit(min_shared))

    # Keep k + 1 candidates, because an item may be among its own signature's top matches.
    items = _build_large_group_signatures(search.crowd_members(large_group_threshold))
    partners = items.toDF("partner", "partner_size", "elements", "id")
    representatives = stage_as_parquet(
        top_per_key(partners, ["id"], rank_order[1:], k + 1, "rank")
    )
    signatures = representatives.filter("rank = 1").drop("rank")
    neighbours = find_top_overlaps(
        signatures, k + 1, min_shared, rank_order[1:], block_sets
    )
    partner_lookup = representatives.selectExpr(
        "id AS other", "partner", "partner_size"
    )
    matches = skew_join(
        neighbours.withColumnRenamed("id", "circle"), partner_lookup, "other"
    )
    top_matches = top_per_key(matches, ["circle"], rank_order, k + 1, "rank")
    large_group_pairs = skew_join(items, top_matches, "circle").filter(
        "item != partner"
    )

    small_group_pairs = symmetrize_pairs(search.pairs(crowd_size=large_group_threshold))
    candidates = (
        small_group_pairs.unionByName(
            large_group_pairs.select(small_group_pairs.columns)
        )
        .groupBy("item", "partner", "size", "partner_size")
        .agg(F.max("shared").alias("shared"))
    )
    return top_per_key(candidates, ["item"], rank_order, k, "rank")


def find_connecting_edges(
    members: DataFrame,
    min_overlap: MinOverlapFn,
    min_shared: int,
    large_group_threshold: int = LARGE_GROUP_THRESHOLD,
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return edges ``a, b`` that yield the same connected components as all qualifying pairs.

    A pair qualifies if it shares at least ``min_shared`` groups and meets ``min_overlap`` for both
    items.
    """

    def required_overlap(size: Column) -> Column:
        return greatest(min_overlap(size), lit(min_shared))

    # Items with the same signature and required overlap are connected to each other and to the
    # same partners, so the one with the lowest id represents them all.
    search = OverlapSearch(members, required_overlap)
    items = _build_large_group_signatures(
        search.crowd_members(large_group_threshold)
    ).withColumn("need", required_overlap(col("size")))
    representatives = stage_as_parquet(
        first_per_key(items.withColumnRenamed("item", "id"), ["circle", "need"], ["id"])
    )
    member_edges = skew_join(
        items, representatives.select("circle", "need", "id"), ["circle", "need"]
    )
    representative_edges = find_spanning_edges(
        representatives.select("id", "elements", "need"), block_sets
    )
    small_group_edges = search.pairs(crowd_size=large_group_threshold).select("a", "b")
    return small_group_edges.union(representative_edges).union(
        member_edges.select("id", "item")
    )


def _build_large_group_signatures(large_group_members: DataFrame) -> DataFrame:
    """Return ``item, size, elements, circle``, where ``elements`` holds the hashes of the item's
    large groups, smallest group first, and ``circle`` is their MD5 signature."""
    large_groups = collect_list(
        struct("group_size", xxhash64("group").alias("element"))
    )
    item_sets = large_group_members.groupBy("item", "size").agg(
        sort_array(large_groups)["element"].alias("elements")
    )
    return stage_as_parquet(
        item_sets.withColumn("circle", md5(col("elements").cast("string")))
    )
