"""Candidate pruning for hot buckets, based on the number of shingles unique to each document."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, floor, log, struct, xxhash64

from viewlake.llm.batches import column_to_numpy, iter_text_slices
from viewlake.llm.shingles import ShingleSimilarity
from viewlake.operators.skew import skew_join
from viewlake.storage.scratch import stage_as_parquet


def prune_unmatchable_members(
    hot_members: DataFrame, texts: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Drop the members of hot buckets that provably cannot match any other member.

    Shingles unique to a document put an upper bound on the size of its matches, and the smaller
    document of a matching pair must be within its own bound. This avoids pairwise comparison of
    templated pages that each contain some unique words.
    """
    size_bounds = _compute_match_size_bounds(
        texts.join(hot_members.select("id").distinct(), "id"), similarity
    )
    members = hot_members.join(stage_as_parquet(size_bounds), "id")
    size_bin = floor(log(1.01, "size"))
    bucket_bounds = (
        members.filter("size <= max_partner")
        .groupBy("bucket", size_bin)
        .agg(F.min("size").alias("size"), F.max("max_partner").alias("max_partner"))
        .groupBy("bucket")
        .agg(collect_list(struct("size", "max_partner")).alias("partners"))
    )
    can_match = "exists(partners, other -> other.size <= max_partner AND size <= other.max_partner)"
    return stage_as_parquet(
        skew_join(members, bucket_bounds, "bucket")
        .filter(can_match)
        .select(hot_members.columns)
    )


def _compute_match_size_bounds(
    texts: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Return ``id, size, max_partner``, where ``max_partner`` is the size of the largest set a
    document could match given its shared shingles."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield one row per distinct shingle in each batch, plus a sentinel (``mark``) per text."""
        for batch in (
            full_batch[rows]
            for full_batch in batches
            for rows in iter_text_slices(full_batch["text"])
        ):
            shingle_sets = [
                similarity.shingles(text).view(np.int64)
                for text in batch["text"].to_pylist()
            ]
            sizes, rows = np.array(
                [len(shingles) for shingles in shingle_sets]
            ), np.arange(len(batch))
            all_shingles = np.concatenate(
                [*shingle_sets, column_to_numpy(batch, "mark")]
            )
            shingles, first_indices, doc_freqs = np.unique(
                all_shingles, return_index=True, return_counts=True
            )
            doc_indices = np.append(np.repeat(rows, sizes), rows)[first_indices]
            id_columns = {
                name: batch[name].take(doc_indices) for name in ("id", "mark")
            }
            stat_columns = {
                "size": sizes[doc_indices],
                "shingle": shingles,
                "holders": doc_freqs,
            }
            yield pa.record_batch(id_columns | stat_columns)

    numerator, denominator = similarity.threshold.as_integer_ratio()
    max_match_size = expr(
        f"(size - (count(*) - 1)) * {numerator + denominator} div {numerator} - size"
    )
    doc_columns = ["id", "mark", "size"]
    return (
        texts.withColumn("mark", xxhash64("id", "text"))
        .mapInArrow(
            count_doc_frequencies,
            "id long, mark long, size long, shingle long, holders long",
        )
        .groupBy("shingle")
        .agg(
            F.sum("holders").alias("holders"),
            *(F.min(name).alias(name) for name in doc_columns),
        )
        .filter("holders = 1")
        .groupBy(doc_columns)
        .agg(max_match_size.alias("max_partner"))
        .groupBy("id")
        .agg(F.min("size").alias("size"), F.max("max_partner").alias("max_partner"))
    )
