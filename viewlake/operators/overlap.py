"""Exact set overlap joins that avoid enumerating all pairs within very large groups.

The input, ``members``, has distinct ``item, group`` rows. An item's size is its number of groups.

The joins use prefix filtering (Chaudhuri et al., "A Primitive Operator for Similarity Joins",
2006). If an item must share ``k`` groups with a partner, its ``k - 1`` largest groups (the suffix)
can be skipped during candidate generation: at least one shared group must be among the rest (the
prefix). A very large group, such as a session or viewer that touches every video, therefore
generates no pairs. Suffixes are checked afterwards, and only for candidates that can still reach
the required overlap.

Most items that co-occur in a group share few other groups. A short bitmask of each item's groups
prunes such pairs before they are counted or shuffled (Sandes et al., "Bitmap Filter", 2020).
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from viewlake.functions.numbers import ceil_div, sum_or_zero
from viewlake.operators.skew import find_hot_keys, skew_join
from viewlake.session import task_count_by_size
from viewlake.storage.scratch import checkpoint_dataframe, stage_as_parquet

MinOverlapFn = Callable[[Column], Column]
"""Maps an item's size to the minimum number of groups it must share with any partner."""

RequiredOverlapFn = Callable[[Column, Column], Column]
"""Maps the sizes of two items to the minimum number of groups they must share."""

# Groups larger than this are split into blocks so that pair generation spans several tasks.
MEMBERS_PER_BLOCK = 500

# An item's bitmask, stored as 64-bit words. Each of its groups sets one bit.
_MASK_COLUMNS = ["mask_0", "mask_1"]

# Approximate size of a pair during aggregation: two ids and six numbers.
_PAIR_BYTES = 100


class OverlapSearch:
    """Overlap search over memberships split into prefixes and suffixes for a minimum overlap."""

    def __init__(self, members: DataFrame, min_overlap: MinOverlapFn):
        self._least_overlap = min_overlap
        self._members = _assign_group_ids(members)
        self._items = stage_as_parquet(
            _compute_prefix_cutoffs(self._members, min_overlap)
        )

    def pairs(
        self,
        needed_overlap: RequiredOverlapFn | None = None,
        crowd_size: int | None = None,
        block_members: int = MEMBERS_PER_BLOCK,
    ) -> DataFrame:
        """Return ``a, b, size_a, size_b, shared`` once for each pair that shares enough groups.

        ``needed_overlap(size, size)`` can raise a pair's threshold above either item's minimum. It
        must be symmetric and non-decreasing in both sizes. The smaller item then needs at least the
        overlap required of two items of its size, which shortens its prefix further (Xiao et al.,
        "Efficient Similarity Joins for Near Duplicate Detection", 2008).

        If ``crowd_size`` is set, pairs that share only groups above that size are omitted; the
        caller can find them from :meth:`crowd_members`. Suffixes then contain only those large
        groups, so a pair needs a suffix check only if both of its items belong to one.
        """
        min_overlap = self._least_overlap
        smaller_cutoffs = larger_cutoffs = self._below_crowds(self._items, crowd_size)
        if needed_overlap is not None:
            cutoffs = _compute_prefix_cutoffs(
                self._members, lambda n: greatest(min_overlap(n), needed_overlap(n, n))
            )
            smaller_cutoffs = self._below_crowds(stage_as_parquet(cutoffs), crowd_size)

        shared_groups = self._members.filter("group_size > 1")
        smaller, larger = (
            shared_groups.join(items, "item")
            for items in (smaller_cutoffs, larger_cutoffs)
        )
        prefixes = [side.filter("group_size <= cut") for side in (smaller, larger)]
        skip_blocking = crowd_size is not None and crowd_size <= block_members
        if skip_blocking:
            num_tasks = _estimate_pairing_tasks(
                shared_groups.filter(col("group_size") <= crowd_size)
            )
            prefixes = [side.repartition(num_tasks, "group") for side in prefixes]
        pair_columns = ["a", "b", "size_a", "size_b", "needed"]
        candidates = stage_as_parquet(
            _head_pairs(
                *prefixes, needed_overlap, None if skip_blocking else block_members
            )
            .groupBy(*pair_columns, "cut_a", "tail_a")
            .agg(count("*").alias("shared"))
            .filter("shared + tail_a >= needed")
        )
        verified = candidates.filter("tail_a = 0")
        unverified = candidates.filter("tail_a > 0")
        suffix_groups = shared_groups.filter(col("group_size") > (crowd_size or 1))
        suffixes = suffix_groups.join(smaller_cutoffs, "item").filter(
            "group_size > cut"
        )
        suffix_matches = (
            unverified.join(
                suffixes.selectExpr("item AS a", "group", "group_size"), "a"
            )
            .filter("group_size > cut_a")
            .join(
                suffix_groups.selectExpr("item AS b", "group"),
                ["b", "group"],
                "left_semi",
            )
            .selectExpr(*pair_columns, "1 AS shared")
        )
        return (
            unverified.drop("cut_a", "tail_a")
            .unionByName(suffix_matches)
            .groupBy(*pair_columns)
            .agg(F.sum("shared").alias("shared"))
            .filter("shared >= needed")
            .unionByName(verified.drop("cut_a", "tail_a"))
            .drop("needed")
        )

    def crowd_members(self, crowd_size: int) -> DataFrame:
        """Return ``item, size, group, group_size`` for groups larger than ``crowd_size``, limited
        to items that could qualify through those groups alone. ``group`` is the surrogate id.
        """
        eligible_items = self._items.filter(col("cut") > crowd_size)
        large_group_members = self._members.filter(col("group_size") > crowd_size)
        return large_group_members.join(eligible_items, "item").select(
            "item", "size", "group", "group_size"
        )

    def _below_crowds(self, items: DataFrame, crowd_size: int | None) -> DataFrame:
        """Adjust the cutoffs so that each suffix holds exactly the groups above ``crowd_size``.

        Generating a small group's pairs is cheaper than checking every candidate against it later.
        """
        if crowd_size is None:
            return items
        large_group_counts = (
            self._members.filter(col("group_size") > crowd_size).groupBy("item").count()
        )
        cutoff_exprs = f"{crowd_size} AS cut", "coalesce(count, 0) AS tail"
        unchanged = "item", "size", "need", *_MASK_COLUMNS
        return stage_as_parquet(
            items.join(large_group_counts, "item", "left").selectExpr(
                *unchanged, *cutoff_exprs
            )
        )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair in both directions as ``item, partner, size, partner_size, shared``."""
    stack_expr = "stack(2, a, b, size_a, size_b, b, a, size_b, size_a)"
    return pairs.selectExpr(
        f"{stack_expr} AS (item, partner, size, partner_size)", "shared"
    )


def _assign_group_ids(members: DataFrame) -> DataFrame:
    """Return ``item, group, group_size``, replacing potentially wide group keys with numeric ids.

    A single shuffle computes each group's size and id. Hot groups are aggregated separately and
    joined back so that their rows stay spread across tasks. The ids are nondeterministic, so they
    are materialized before use.
    """
    members = checkpoint_dataframe(members.filter(col("group").isNotNull()))
    is_hot = find_hot_keys(members, ["group"])
    group_window = Window.partitionBy("group")
    with_ids = (
        (members if is_hot is None else members.filter(~is_hot))
        .repartition("group")
        .withColumn("row", monotonically_increasing_id())
        .select("item", F.min("row").over(group_window), count("*").over(group_window))
    )
    if is_hot is not None:
        hot_members = members.filter(is_hot)
        negative_id = -1 - monotonically_increasing_id()
        sizes = stage_as_parquet(
            hot_members.groupBy("group").count().withColumn("number", negative_id)
        )
        with_ids = with_ids.union(
            skew_join(hot_members, sizes, "group").select("item", "number", "count")
        )
    return checkpoint_dataframe(with_ids.toDF("item", "group", "group_size"))


def _compute_prefix_cutoffs(members: DataFrame, min_overlap: MinOverlapFn) -> DataFrame:
    """Return ``item, size, need, cut, tail`` and the bitmask columns.

    ``need`` is the item's minimum overlap. Groups with more than ``cut`` members form its suffix,
    whose length is ``tail``. The cutoff is computed from the item's histogram of group sizes, which
    stays small even for a hot item.
    """
    item_window = Window.partitionBy("item")
    largest_first = item_window.orderBy(desc("group_size"))
    larger_group_count = F.sum("count").over(largest_first) - col("count")
    mask_aggs = [
        expr(
            f"bit_or(if(bit div 64 = {index}, shiftleft(1L, int(bit % 64)), 0L)) AS {word}"
        )
        for index, word in enumerate(_MASK_COLUMNS)
    ]
    mask = {word: bit_or(word).over(item_window) for word in _MASK_COLUMNS}
    return (
        members.withColumn("bit", pmod(xxhash64("group"), lit(64 * len(_MASK_COLUMNS))))
        .groupBy("item", "group_size")
        .agg(count("*").alias("count"), *mask_aggs)
        .withColumns(
            {"size": F.sum("count").over(item_window), "tail": larger_group_count}
            | mask
        )
        .withColumn("need", min_overlap(col("size")))
        .filter("need BETWEEN tail + 1 AND size")
        .groupBy("item", "size", "need", *_MASK_COLUMNS)
        .agg(F.min("group_size").alias("cut"), F.max("tail").alias("tail"))
    )


def _estimate_pairing_tasks(members: DataFrame) -> int:
    """Estimate the task count for pair generation. Adaptive execution would size tasks by input
    rows, but their runtime and memory depend on the number of pairs."""
    pair_count = members.agg(sum_or_zero(col("group_size") - 1)).first()[0] // 2
    return task_count_by_size(members.sparkSession, pair_count, _PAIR_BYTES)


def _head_pairs(
    smaller: DataFrame,
    larger: DataFrame,
    needed_overlap: RequiredOverlapFn | None,
    block_members: int | None,
) -> DataFrame:
    """Return one row per shared prefix group for each pair that can reach its ``needed`` overlap.

    ``a`` is the item with the lower cutoff, or the shorter suffix on a tie. All other shared groups
    are in the suffix of ``a``.

    The join condition runs for every pair in a group, so per-item values are precomputed with the
    cutoffs. If ``block_members`` is None, groups are not split into blocks. Both sides then get the
    same transformations, so identical prefixes are shuffled only once.
    """

    def select_side(prefixes: DataFrame, alias: str, *block: Column) -> DataFrame:
        item_struct = struct(
            "size", "item", "cut", "tail", "need", *_MASK_COLUMNS
        ).alias(alias)
        return prefixes.select("group", *block, item_struct)

    def overlap_upper_bound(side: str, other: str) -> Column:
        """Bound the overlap: each bit missing from the other mask means at least one unshared group."""
        missing_bits = (
            f"bit_count({side}.{word} & ~{other}.{word})" for word in _MASK_COLUMNS
        )
        return expr(" - ".join([f"{side}.size", *missing_bits]))

    required = greatest("x.need", "y.need")
    if needed_overlap is not None:
        required = greatest(required, needed_overlap(col("x.size"), col("y.size")))
    if block_members is None:
        joined = select_side(smaller, "x").join(select_side(larger, "y"), "group")
    else:
        num_blocks = ceil_div(col("group_size"), block_members)
        item_block = pmod(xxhash64("item"), num_blocks).alias("block")
        all_blocks = explode(sequence(lit(0).cast("bigint"), num_blocks - 1)).alias(
            "block"
        )
        joined = select_side(smaller, "x", item_block).join(
            select_side(larger, "y", all_blocks), ["group", "block"]
        )
    x_is_low = "x.cut < y.cut OR x.cut = y.cut AND x.tail <= y.tail"
    return (
        joined.filter("x.size < y.size OR x.size = y.size AND x.item < y.item")
        .filter("y.need <= x.size AND x.need <= y.size")
        .withColumn("needed", required)
        .filter(
            least(overlap_upper_bound("x", "y"), overlap_upper_bound("y", "x"))
            >= col("needed")
        )
        .selectExpr(
            f"if({x_is_low}, x, y) AS low", f"if({x_is_low}, y, x) AS high", "needed"
        )
        .select(
            "low.item",
            "high.item",
            "low.size",
            "high.size",
            "needed",
            "low.cut",
            "low.tail",
        )
        .toDF("a", "b", "size_a", "size_b", "needed", "cut_a", "tail_a")
    )
