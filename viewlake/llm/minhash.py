"""Near-duplicate document detection with MinHash LSH.

1. Compute signatures in one pass and deduplicate documents with identical shingle sets.
2. Bucket documents by signature band, shuffling only ids.
3. Compare signatures within each tile of a bucket (:mod:`viewlake.llm.tiles`) to find candidates.
   Fetch only the candidates' texts and verify matches on the full shingle sets.
4. Group the matches into connected components with the large-star/small-star algorithm.

Ids are integers. Rows with a null id, a null text or no words never match. Duplicate rows are each
reported, and all rows with the same id are kept or dropped together. Empty input produces no rows.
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
    count,
    explode,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from viewlake.functions.numbers import ceil_div
from viewlake.llm.batches import (
    map_groups,
    binary_to_matrix,
    column_to_numpy,
    map_texts,
    sanitize_text,
)
from viewlake.llm.bloom import split_by_ids
from viewlake.llm.reach import prune_unmatchable_members
from viewlake.llm.shingles import ShingleSimilarity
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
from viewlake.operators.ranking import first_per_key
from viewlake.operators.set_blocks import union_components
from viewlake.operators.skew import skew_join, prevent_broadcast
from viewlake.storage.scratch import stage_as_parquet

# A document with more shingles than this counts as multiple rows when sizing tiles.
_SHINGLES_PER_LOAD = 2048
_PAIR_BATCH_SIZE = 1024


def find_near_duplicates(
    docs: DataFrame,
    similarity: ShingleSimilarity | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    crowded_above: int = HOT_BUCKET_THRESHOLD,
    block_load: int = BLOCK_LOAD,
) -> DataFrame:
    """Return the id and ``n_shingles, component_id, kept`` per row, ignoring other columns.

    ``component_id`` is the smallest id in the connected component, and that document is kept.
    ``crowded_above`` and ``block_load`` control task size and do not affect the result.
    """
    similarity = similarity or ShingleSimilarity()
    texts = docs.select(
        col(id_column).cast("long").alias("id"),
        sanitize_text(text_column).alias("text"),
    )
    profile = map_texts(
        "text",
        lambda batch: map(similarity.profile, batch),
        "n_shingles long, digest binary, signature binary",
    )
    profiles = stage_as_parquet(
        texts.select("id", profile.alias("profile")).select("id", "profile.*")
    )
    is_matchable = col("id").isNotNull() & (col("n_shingles") > 0)
    unique_profiles = stage_as_parquet(
        first_per_key(profiles.filter(is_matchable), ["digest"], ["id"])
    )

    edges = _build_duplicate_edges(
        unique_profiles, texts, similarity, crowded_above, block_load
    )
    components = connected_components(edges).toDF("id", "component_id")
    digest_components = unique_profiles.join(components, "id", "left").select(
        "digest", coalesce("component_id", "id").alias("component_id")
    )
    unmatchable = profiles.filter(~is_matchable).withColumn("component_id", col("id"))
    return (
        skew_join(profiles.filter(is_matchable), digest_components, "digest")
        .unionByName(unmatchable)
        .select(
            col("id").alias(id_column),
            "n_shingles",
            "component_id",
            col("id").eqNullSafe(col("component_id")).alias("kept"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: ShingleSimilarity | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows :func:`find_near_duplicates` keeps, with all columns regardless of name.

    A Bloom filter of the dropped ids lets nearly all other rows bypass the join.
    """
    report = find_near_duplicates(docs, similarity, id_column, text_column).toDF(
        "id", "n", "least", "kept"
    )
    dropped_ids = stage_as_parquet(report.filter("NOT kept").select("id"))
    bloom_hits, bloom_misses = split_by_ids(docs, id_column, dropped_ids)
    return bloom_misses.union(
        bloom_hits.join(
            dropped_ids, bloom_hits[id_column] == dropped_ids["id"], "left_anti"
        )
    )


def _build_duplicate_edges(
    profiles: DataFrame,
    texts: DataFrame,
    similarity: ShingleSimilarity,
    crowded_above: int,
    block_load: int,
) -> DataFrame:
    """Return edges ``a, b`` that yield the same connected components as all verified matches."""
    members = stage_as_parquet(_find_candidate_buckets(profiles, similarity))
    member_ids = stage_as_parquet(members.select("id").distinct())
    bloom_hits, _ = split_by_ids(texts, "id", member_ids)
    texts = stage_as_parquet(bloom_hits.join(member_ids, "id", "left_semi").distinct())

    is_hot = col("bucket_load") > crowded_above
    hot_members = members.filter(is_hot)
    cliques = stage_as_parquet(
        _assign_cliques(assign_leaders(hot_members), texts, similarity)
    )
    tile_members = build_small_bucket_tiles(members.filter(~is_hot)).unionByName(
        build_hot_bucket_tiles(
            prune_unmatchable_members(hot_members, texts, similarity),
            cliques,
            block_load,
        )
    )
    signatures = with_clique(profiles.select("id", "signature"), cliques)
    candidates = _plausible_members(
        skew_join(prevent_broadcast(tile_members), signatures, "id"), similarity
    )
    return _verify_candidates(
        prevent_broadcast(candidates).join(texts, "id"), similarity
    ).union(cliques)


def _find_candidate_buckets(
    profiles: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Return ``bucket, id, load, bucket_load`` for buckets with more than one shingle set.

    A bucket id is a hash of one band; the id modulo the number of bands is the band index.
    """
    band_bytes = 2 * similarity.band_width
    num_bands = similarity.bands
    band = col("band")
    band_hash = xxhash64(substring("signature", band * band_bytes + 1, lit(band_bytes)))
    members = profiles.withColumn(
        "band", explode(sequence(lit(0), lit(num_bands - 1)))
    ).select(
        (pmod(band_hash, lit((1 << 62) // num_bands)) * num_bands + band).alias(
            "bucket"
        ),
        "id",
        ceil_div(col("n_shingles"), _SHINGLES_PER_LOAD).alias("load"),
    )
    buckets = members.groupBy("bucket").agg(
        F.sum("load").alias("bucket_load"), count("*").alias("sets")
    )
    return skew_join(
        prevent_broadcast(members), buckets.filter("sets > 1").drop("sets"), "bucket"
    )


def _assign_cliques(
    doc_leaders: DataFrame, texts: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Return ``id, clique`` for documents that are verified near-duplicates of their leader."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["text"], batch["leader_text"])
            is_match = [
                similarity.links([a.as_py(), b.as_py()])[0, 1] for a, b in pairs
            ]
            yield batch.select(["id", "clique"]).filter(pa.array(is_match, pa.bool_()))

    followers = (
        doc_leaders.filter("id != leader").toDF("id", "clique").join(texts, "id")
    )
    text_pairs = followers.join(texts.toDF("clique", "leader_text"), "clique")
    return text_pairs.mapInArrow(verify_pairs, "id long, clique long")


def _plausible_members(placed: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    """Return the tile and id of each member whose signature is similar to another in its tile."""

    def filter_by_signature(
        batch: pa.RecordBatch, bounds: np.ndarray
    ) -> pa.RecordBatch:
        signatures = binary_to_matrix(batch, "signature", "<u2")
        band = column_to_numpy(batch, "bucket") % similarity.bands
        is_candidate = np.zeros(len(batch), bool)
        for left, right, pair_mask in iter_comparison_batches(batch, bounds):
            pairs = np.argwhere(pair_mask)
            for pair_batch in np.array_split(pairs, len(pairs) // _PAIR_BATCH_SIZE + 1):
                a = left[pair_batch[:, 0]]
                b = right[pair_batch[:, 1]]
                passed = similarity.plausible(signatures[a], signatures[b], band[a])
                is_candidate[a[passed]] = is_candidate[b[passed]] = True
        return batch.select([*TILE_COLUMNS, "id"]).filter(is_candidate)

    schema = ", ".join(f"{name} long" for name in [*TILE_COLUMNS, "id"])
    return map_groups(placed, TILE_COLUMNS, [], filter_by_signature, schema)


def _verify_candidates(placed: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    """Compare full shingle sets per tile and link each member to its component's smallest id."""

    def build_edges(batch: pa.RecordBatch, bounds: np.ndarray) -> pa.RecordBatch:
        ids = column_to_numpy(batch, "id")
        roots = np.arange(len(batch))
        for start, end in pairwise(bounds):
            adjacency = similarity.links(batch["text"][start:end].to_pylist())
            tile_roots = np.arange(end - start)
            union_components(tile_roots, *np.nonzero(np.triu(adjacency, 1)))
            roots[start:end] = start + tile_roots
        return pa.record_batch({"a": ids, "b": ids[roots]}).filter(ids != ids[roots])

    return map_groups(placed, TILE_COLUMNS, ["id"], build_edges, "a long, b long")
