"""Near-duplicate vector detection using lattice hashing, verified by cosine similarity.

1. Identical vectors are deduplicated, then hashed to their home and probe cells
   (:mod:`viewlake.llm.lattice`).
2. Cells are shuffled with a 16-byte sketch instead of the full vector. A member's vector is fetched
   only if its sketch is close to another sketch in the same cell.
3. Cosine similarities are computed per tile (:mod:`viewlake.llm.tiles`) in double precision. A pair
   counts only in the lowest cell where it collides, so links are counted without materializing them.
4. Connected components are computed with alternating large-star and small-star steps.

Ids must be integers. Rows with a null id are never linked, nor are vectors that are null, empty,
all zero or contain a null or non-finite value. Vectors of different lengths are never linked to
each other. Repeated rows are linked like any other duplicates. Empty input produces empty output.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    exists,
    expr,
    first,
    forall,
    lit,
    posexplode,
    when,
    xxhash64,
)

from viewlake.llm.batches import map_groups, column_to_numpy
from viewlake.llm.lattice import LatticeHasher
from viewlake.llm.tiles import (
    BLOCK_LOAD,
    HOT_BUCKET_THRESHOLD,
    TILE_COLUMNS,
    build_small_bucket_tiles,
    iter_comparison_batches,
    build_hot_bucket_tiles,
    assign_leaders,
    with_clique,
)
from viewlake.operators.graph import connected_components
from viewlake.operators.set_blocks import union_components
from viewlake.operators.skew import skew_join, prevent_broadcast
from viewlake.storage.scratch import stage_as_parquet

_VECTOR_BATCH_SIZE = 128


def find_near_duplicate_vectors(
    rows: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    crowded_above: int = HOT_BUCKET_THRESHOLD,
    block_load: int = BLOCK_LOAD,
) -> DataFrame:
    """Return the id and ``n_links, component_id, kept`` for every row, ignoring other columns.

    Pairs below ``threshold`` are never linked. A pair exactly at the threshold is found with
    probability ``recall``, regardless of table size. ``component_id`` is the minimum id in the
    connected component, and that vector is kept. ``crowded_above`` (the hot bucket threshold) and
    ``block_load`` control the amount of work per task.
    """
    vector = col(vector_column)
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = col(id_column).isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    digest = concat_ws(":", *(F.hex(xxhash64(lit(salt), vector)) for salt in range(2)))
    hashed = rows.select(
        col(id_column).cast("long").alias("id"),
        vector.alias("vector"),
        when(is_valid, digest).alias("digest"),
    )
    valid_df = hashed.filter("digest IS NOT NULL")
    hasher = LatticeHasher.sized_for(rows.count(), threshold, recall)
    distinct_vectors = valid_df.groupBy("digest").agg(
        F.min("id").alias("id"),
        count("*").alias("copies"),
        first("vector").alias("vector"),
    )
    vectors = stage_as_parquet(_with_cells(distinct_vectors, hasher))

    links = stage_as_parquet(
        _find_partial_links(vectors, hasher, crowded_above, block_load)
    )
    components = connected_components(links.selectExpr("id AS a", "root AS b"))
    link_counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    results_by_digest = (
        vectors.join(link_counts, "id", "left")
        .join(components.toDF("id", "least"), "id", "left")
        .selectExpr(
            "digest",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(least, id) AS component_id",
        )
    )
    invalid_df = hashed.filter("digest IS NULL").selectExpr("id", "0L", "id")
    return (
        skew_join(valid_df, results_by_digest, "digest")
        .select("id", "n_links", "component_id")
        .union(invalid_df)
        .withColumn("kept", col("id").eqNullSafe(col("component_id")))
        .withColumnRenamed("id", id_column)
    )


def _with_cells(vectors: DataFrame, hasher: LatticeHasher) -> DataFrame:
    """Add ``cells``, ordered by hash table, and the sketch halves ``sketch_a`` and ``sketch_b``."""

    def add_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["vector"].value_lengths().to_numpy()
            for length_group in (
                batch.filter(lengths == length) for length in np.unique(lengths)
            ):
                for start in range(0, len(length_group), _VECTOR_BATCH_SIZE):
                    chunk = length_group[start : start + _VECTOR_BATCH_SIZE]
                    values, norms = _values_and_norms(chunk["vector"])
                    unit_vectors = values / norms[:, None]
                    cells = pa.array(
                        list(hasher.cells(unit_vectors).reshape(len(chunk), -1))
                    )
                    new_columns = [
                        cells,
                        *map(pa.array, hasher.sketches(unit_vectors).T),
                    ]
                    yield pa.record_batch([*chunk.columns, *new_columns], column_names)

    schema = (
        f"{vectors.schema.toDDL()}, cells array<long>, sketch_a long, sketch_b long"
    )
    column_names = [*vectors.columns, "cells", "sketch_a", "sketch_b"]
    return vectors.mapInArrow(add_cells, schema)


def _find_partial_links(
    vectors: DataFrame, hasher: LatticeHasher, crowded_above: int, block_load: int
) -> DataFrame:
    """Return ``id, links, root`` rows: a partial link count and an id in the same component."""
    is_home = col("slot") % (hasher.probes + 1) == 0
    bucketed = vectors.select("*", posexplode("cells").alias("slot", "bucket")).select(
        "bucket", "id", "sketch_a", "sketch_b", is_home.alias("home")
    )
    bucket_stats = bucketed.groupBy("bucket").agg(
        count("*").alias("bucket_load"), F.max("home").alias("inhabited")
    )
    candidate_buckets = bucket_stats.filter("inhabited AND bucket_load > 1").drop(
        "inhabited"
    )
    members = stage_as_parquet(
        skew_join(prevent_broadcast(bucketed), candidate_buckets, "bucket")
    ).withColumn("load", lit(1))

    is_hot = col("bucket_load") > crowded_above
    hot_members = members.filter(is_hot)
    cliques = stage_as_parquet(
        _assign_cliques(assign_leaders(hot_members), vectors, hasher.threshold)
    )
    tiles = build_small_bucket_tiles(
        _filter_by_sketch_distance(members.filter(~is_hot), hasher)
    ).unionByName(build_hot_bucket_tiles(hot_members, cliques, block_load))
    labelled = with_clique(vectors.select("id", "copies", "vector", "cells"), cliques)
    sizes = labelled.groupBy("clique").agg(F.sum("copies").alias("size"))
    clique_links = skew_join(labelled, sizes, "clique").selectExpr(
        "id", "size - copies", "clique"
    )
    verified_links = _verify_candidates(
        skew_join(prevent_broadcast(tiles), labelled, "id"), hasher
    )
    return verified_links.union(clique_links).filter("links > 0")


def _filter_by_sketch_distance(members: DataFrame, hasher: LatticeHasher) -> DataFrame:
    """Keep small-bucket members whose sketch is close to another member's by Hamming distance."""
    join_condition = expr(f"""
        own.bucket = other.bucket AND own.id != other.id AND (own.home OR other.home)
        AND bit_count(own.sketch_a ^ other.sketch_a) + bit_count(own.sketch_b ^ other.sketch_b)
            <= {hasher.max_sketch_distance()}""")
    return members.alias("own").join(
        members.alias("other"), join_condition, "left_semi"
    )


def _assign_cliques(
    assignments: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Return ``id, clique`` for vectors within half the threshold angle of their leader.

    By the triangle inequality, every pair of vectors in a clique is linked.
    """
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + 1e-12

    def filter_near_leader(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            member_values, member_norms = _values_and_norms(batch["vector"])
            leader_values, leader_norms = _values_and_norms(batch["leading"])
            cosines = np.vecdot(member_values, leader_values) / (
                member_norms * leader_norms
            )
            yield batch.select(["id", "clique"]).filter(cosines >= half_angle_cosine)

    vectors_by_id = vectors.select("id", "vector")
    members = (
        assignments.filter("id != leader")
        .toDF("id", "clique")
        .join(vectors_by_id, "id")
    )
    pairs = members.join(vectors_by_id.toDF("clique", "leading"), "clique")
    same_length_pairs = pairs.filter("size(vector) = size(leading)")
    return same_length_pairs.mapInArrow(filter_near_leader, "id long, clique long")


def _verify_candidates(candidates: DataFrame, hasher: LatticeHasher) -> DataFrame:
    def verify(batch: pa.RecordBatch, bounds: np.ndarray) -> pa.RecordBatch:
        ids, copies, bucket = (
            column_to_numpy(batch, name) for name in ("id", "copies", "bucket")
        )
        values, norms = _values_and_norms(batch["vector"])
        cells = batch["cells"].flatten().to_numpy().reshape(len(batch), -1)
        home_cells = cells[:, :: hasher.probes + 1]
        is_home = (home_cells == bucket[:, None]).any(axis=1)
        lower_home_cells = np.where(home_cells < bucket[:, None], home_cells, -1)
        links = np.zeros_like(copies)
        roots = np.arange(len(batch))
        for left, right, is_linked in iter_comparison_batches(batch, bounds):
            cosines = (
                values[left] @ values[right].T / np.outer(norms[left], norms[right])
            )
            is_linked &= (cosines >= hasher.threshold) & (
                is_home[left, None] | is_home[right]
            )
            is_linked &= ~_share_a_cell(lower_home_cells[left], cells[right])
            is_linked &= ~_share_a_cell(cells[left], lower_home_cells[right])
            a, b = np.nonzero(is_linked)
            np.add.at(links, left[a], copies[right[b]])
            np.add.at(links, right[b], copies[left[a]])
            union_components(roots, left[a], right[b])
        return pa.record_batch({"id": ids, "links": links, "root": ids[roots]}).filter(
            links > 0
        )

    return map_groups(
        candidates, TILE_COLUMNS, ["id"], verify, "id long, links long, root long"
    )


def _share_a_cell(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a boolean matrix marking the pairs of left and right rows that share a cell."""
    common_cells = np.intersect1d(left, right)

    def build_incidence_matrix(cells: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(cells), len(common_cells)), np.float32)
        rows, slots = np.nonzero(np.isin(cells, common_cells))
        matrix[rows, common_cells.searchsorted(cells[rows, slots])] = 1
        return matrix

    return build_incidence_matrix(left) @ build_incidence_matrix(right).T > 0


def _values_and_norms(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-padded float64 rows and their norms, scaled by powers of 2 to avoid overflow."""
    lengths = vectors.value_lengths().to_numpy()
    values = np.zeros((len(vectors), lengths.max()))
    values[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    _, exponents = np.frexp(np.abs(values).max(axis=1, keepdims=True))
    values = np.ldexp(values, -exponents)
    return values, np.linalg.norm(values, axis=1)
