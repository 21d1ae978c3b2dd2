"""Comparing sets whose elements are all very common, block by block and without storing a pair.

Sets are rows with an array ``elements``, rarest first. Two sets meet in a tile of the first element
that they share, where one matrix product counts the overlaps of a block of *guests* with a block of
*hosts*. A set goes only to the tiles of those elements after which enough others remain for the
overlap that it needs. A task keeps just what was asked for: each guest's best, or a spanning tree.
"""

import sys
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    xxhash64,
)

from viewlake.functions.numbers import ceil_div
from viewlake.operators.ranking import top_per_key
from viewlake.operators.skew import skew_join
from viewlake.storage.scratch import stage_as_parquet

# These functions travel with their tasks, so executors need not have the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SETS_PER_BLOCK = 1500

_ELEMENT_BATCH_SIZE = 2048


def find_top_overlaps(
    sets: DataFrame,
    count: int,
    min_shared: int,
    order: Sequence[str],
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """``id, other, shared``: for each set the ``count`` that share most with it, itself included.

    Ties go by the columns in ``order``, which together are unique. A first pass over each set's
    rarest element shows how much its partners must share at least, which rules out most others.
    """

    def best_in_tile(element: int, guests: pa.Table, hosts: pa.Table) -> pa.Table:
        hosts = hosts.sort_by([(name, "ascending") for name in order])
        shared = _count_overlaps(element, guests, hosts)
        merit = shared * len(hosts) - np.arange(len(hosts))
        best = np.argpartition(-merit, min(count, len(hosts)) - 1, axis=1)[:, :count]
        guest, host = np.repeat(np.arange(len(guests)), best.shape[1]), best.ravel()
        enough = shared[guest, host] >= guests["need"].to_numpy()[guest]
        guest, host = guest[enough], host[enough]
        found = {"id": guests["id"].take(guest), "other": hosts["id"].take(host)}
        found["shared"] = shared[guest, host]
        return pa.table(found | {name: hosts[name].take(host) for name in order})

    def best_of(offers: DataFrame) -> DataFrame:
        return top_per_key(offers, ["id"], [desc("shared"), *order], count, "rank")

    hosts = sets.withColumn("need", lit(min_shared))
    shape = sets.selectExpr("id", "id AS other", "0L AS shared", *order)
    rarest = _explode_prefix_elements(hosts).filter("place = 0")
    first = stage_as_parquet(
        best_of(_apply_to_tiles(rarest, hosts, best_in_tile, shape, block_sets))
    )
    floors = first.filter(col("rank") == count).selectExpr("id", "shared AS need")
    guests = sets.join(floors, "id", "left").fillna({"need": min_shared})
    later = _apply_to_tiles(
        _explode_prefix_elements(guests).filter("place > 0"),
        hosts,
        best_in_tile,
        shape,
        block_sets,
    )
    return best_of(later.unionByName(first.drop("rank"))).select(
        "id", "other", "shared"
    )


def find_spanning_edges(sets: DataFrame, block_sets: int = SETS_PER_BLOCK) -> DataFrame:
    """Edges ``a, b`` between ids that connect the same sets as all pairs would that share as many
    elements as the ``need`` of both."""

    def tree_of_tile(element: int, guests: pa.Table, hosts: pa.Table) -> pa.Table:
        needed = np.maximum.outer(guests["need"].to_numpy(), hosts["need"].to_numpy())
        guest, host = np.nonzero(_count_overlaps(element, guests, hosts) >= needed)
        ids = pa.chunked_array([*guests["id"].chunks, *hosts["id"].chunks])
        roots = np.arange(len(ids))
        union_components(roots, guest, host + len(guests))
        return pa.table({"a": ids.take(roots), "b": ids}).filter(
            roots != np.arange(len(ids))
        )

    shape = sets.selectExpr("id AS a", "id AS b")
    return _apply_to_tiles(
        _explode_prefix_elements(sets),
        sets,
        tree_of_tile,
        shape,
        block_sets,
        symmetric=True,
    )


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Update ``roots``, each row's least connected row, for new links between rows.

    A task reports these stars in place of its links, so it writes at most one edge per row.
    """
    while (apart := roots[left] != roots[right]).any():
        left, right = left[apart], right[apart]
        ends = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*ends), np.minimum(*ends))
        while ((further := roots[roots]) != roots).any():
            roots[:] = further


def _explode_prefix_elements(sets: DataFrame) -> DataFrame:
    """Each set once for every ``element``, at its ``place``, that can be a first shared one."""
    usable = greatest(size("elements") - col("need") + 1, lit(0)).cast("int")
    return sets.select(
        "*", posexplode(F.slice("elements", 1, usable)).alias("place", "element")
    )


def _apply_to_tiles(
    visits: DataFrame,
    hosts: DataFrame,
    compare: Callable[[int, pa.Table, pa.Table], pa.Table],
    shape: DataFrame,
    block_sets: int,
    symmetric: bool = False,
) -> DataFrame:
    """Apply ``compare``, which returns the columns of ``shape``, to all tiles with both sides."""
    hosts, tile = _explode_prefix_elements(hosts), [
        "element",
        "guest_block",
        "host_block",
    ]

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("element").agg(
            ceil_div(F.count("*"), block_sets).alias(name)
        )

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        every = explode(sequence(lit(0).cast("bigint"), col(other) - 1))
        placed = skew_join(rows, layout, "element").withColumn(
            own, pmod(xxhash64("id"), own)
        )
        wanted = "guest_block <= host_block" if symmetric else "true"
        return placed.withColumn(other, every).filter(wanted).toDF(*placed.columns)

    def in_tile(key: tuple, guests: pa.Table, hosts: pa.Table) -> pa.Table:
        return (
            compare(key[0].as_py(), guests, hosts)
            if len(guests) and len(hosts)
            else nothing
        )

    layout = stage_as_parquet(
        blocks(visits, "guest_block").join(blocks(hosts, "host_block"), "element")
    )
    nothing = shape.limit(0).toArrow()
    guests = dealt(visits, "guest_block", "host_block").groupBy(*tile)
    both = guests.cogroup(dealt(hosts, "host_block", "guest_block").groupBy(*tile))
    return both.applyInArrow(in_tile, shape.schema)


def _count_overlaps(element: int, guests: pa.Table, hosts: pa.Table) -> np.ndarray:
    """How many elements each guest shares with each host; 0 if they meet at an earlier one."""
    lists = [side["elements"].combine_chunks() for side in (guests, hosts)]
    sides = [
        (side.value_parent_indices().to_numpy(), side.flatten().to_numpy())
        for side in lists
    ]
    rows, elements = sides[0]
    earlier = elements[np.arange(len(rows)) < np.flatnonzero(elements == element)[rows]]
    common = np.intersect1d(elements, sides[1][1])

    shared = np.zeros((len(guests), len(hosts)), np.int64)
    met_before = np.zeros(shared.shape, bool)
    for strip in np.array_split(common, len(common) // _ELEMENT_BATCH_SIZE + 1):
        left, right = (_build_incidence_matrix(*side, strip) for side in sides)
        is_earlier = np.isin(strip, earlier)
        shared += (left @ right.T).astype(np.int64)
        met_before |= left[:, is_earlier] @ right[:, is_earlier].T > 0
    return np.where(met_before, 0, shared)


def _build_incidence_matrix(
    rows: np.ndarray, elements: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    matrix = np.zeros((rows[-1] + 1, len(columns)), np.float32)
    held = np.isin(elements, columns)
    matrix[rows[held], columns.searchsorted(elements[held])] = 1
    return matrix
