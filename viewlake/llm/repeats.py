"""Find passages repeated across documents using a sparse suffix array.

1. Hash the prefix (``head``) of each sampled suffix (:mod:`viewlake.llm.suffixes`). A prefix that
   occurs in only one document cannot be part of a repeat, which filters out most of the corpus.
2. Sort the remaining suffixes in Spark, each with the surrounding words that a window can span.
3. Compare adjacent suffixes and extend their matches left and right. Frequent prefixes are salted
   into slices; each slice emits each distinct window once, to be compared by digest.
4. Merge the repeated windows of each document into passages.

The result covers every word in a window that also occurs in another document. Words are matched
exactly, by hash, ignoring the whitespace between them. Ids are integers; rows with the same id are
one document, and rows with a null id or text are ignored. Empty input produces no rows.
"""

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode_outer,
    lit,
    make_valid_utf8,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from viewlake.functions.numbers import ceil_div
from viewlake.llm.batches import (
    matrix_to_binary,
    coalesce_batches,
    map_groups,
    binary_to_matrix,
    column_to_numpy,
    map_texts,
    find_run_starts,
    sanitize_text,
)
from viewlake.llm.bloom import split_by_ids
from viewlake.llm.suffixes import SuffixSampler, assign_window_class_ids
from viewlake.llm.words import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    generate_hash_multipliers,
)
from viewlake.operators.skew import skew_join
from viewlake.storage.scratch import stage_as_parquet

_SUFFIX_SCHEMA = """id long, head long, slices long, position long, min_left long, max_left long,
    before binary, suffix binary"""
_WINDOW_SCHEMA = (
    "id long, start long, end long, first_id long, last_id long, digest binary"
)
_SUFFIX_BATCH_SIZE = 10_000


def find_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    slice_rows: int = 2000,
) -> DataFrame:
    """Return the id and ``start_word, end_word, kept`` of each passage shared between documents.

    Word offsets are zero-based and end-exclusive. A passage is ``kept`` in the document with the
    lowest id that contains it. Passages are maximal, but a kept passage may overlap one that is
    not kept. Documents without repeats produce no rows. Other columns are ignored, and
    ``slice_rows`` only controls task size.
    """
    sampler = SuffixSampler(min_words)
    texts = docs.select(
        col(id_column).cast("long").alias("id"),
        sanitize_text(text_column).alias("text"),
    ).filter("id IS NOT NULL")
    shared_prefixes = stage_as_parquet(
        _find_shared_prefixes(texts, sampler, slice_rows)
    )
    candidates, _ = split_by_ids(texts, "id", shared_prefixes)
    suffixes = _extract_suffixes(candidates.join(shared_prefixes, "id"), sampler)
    windows = stage_as_parquet(_find_repeated_windows(suffixes, sampler))
    return _merge_windows_into_passages(
        _resolve_across_slices(windows)
    ).withColumnRenamed("id", id_column)


def remove_repeated_passages(
    docs: DataFrame,
    passages: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove passages not marked ``kept`` from the text, preserving all rows and columns."""
    word_regex = re.compile(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*")

    def remove_spans(text: str, spans: list[list[int]]) -> str:
        starts = [match.start() for match in word_regex.finditer(text)] + [len(text)]
        bounds = [
            starts[min(index, len(starts) - 1)]
            for span in sorted(spans)
            for index in span
        ]
        return "".join(
            text[a:b] for a, b in zip([0, *bounds[1::2]], [*bounds[::2], len(text)])
        )

    def remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [remove_spans(t, s) if t and s else t for t, s in rows], pa.string()
        )

    duplicates = passages.filter("NOT kept").groupBy(col(id_column).alias("id"))
    removals = stage_as_parquet(
        duplicates.agg(collect_list(array("start_word", "end_word")).alias("spans"))
    )
    candidates, unaffected = split_by_ids(docs, id_column, removals)
    nested = candidates.select(struct("*").alias("row"), col(id_column).alias("id"))
    text = make_valid_utf8(col("row")[text_column])
    deduplicated_text = arrow_udf(remove_spans_batch, "string")(text, "spans")
    updated_row = col("row").withField(text_column, deduplicated_text).alias("row")
    return unaffected.union(
        nested.join(removals, "id", "left").select(updated_row).select("row.*")
    )


def _find_shared_prefixes(
    texts: DataFrame, sampler: SuffixSampler, slice_rows: int
) -> DataFrame:
    """Return ``id, heads``: the prefix hashes shared with other documents, with slice counts."""
    hashes = map_texts(
        "text", lambda batch: [sampler.anchors(t).head for t in batch], "array<long>"
    )
    prefixes = stage_as_parquet(texts.select("id", explode_outer(hashes).alias("head")))
    shared = (
        prefixes.groupBy("head")
        .agg(
            ceil_div(count("*"), slice_rows).alias("slices"),
            (F.min("id") < F.max("id")).alias("is_shared"),
        )
        .filter("is_shared")
    )
    sorted_prefixes = sort_array(collect_set(struct("head", "slices")))
    return (
        skew_join(prefixes, shared, "head")
        .groupBy("id")
        .agg(sorted_prefixes.alias("heads"))
    )


def _extract_suffixes(candidates: DataFrame, sampler: SuffixSampler) -> DataFrame:
    """Extract the suffixes whose prefix is in the document's ``heads`` and assign each a slice."""

    def iter_suffix_chunks(batch: pa.RecordBatch) -> Iterator[dict[str, np.ndarray]]:
        for doc_id, text, shared_prefixes in zip(*batch.columns):
            hashes, slice_counts = (
                field.to_numpy() for field in shared_prefixes.values.flatten()
            )
            anchors = sampler.anchors(text.as_py())
            before, suffix = sampler.contexts(anchors.words)
            hash_indices = hashes.searchsorted(anchors.head).clip(max=len(hashes) - 1)
            shared_indices = np.flatnonzero(hashes[hash_indices] == anchors.head)
            for start in range(0, len(shared_indices), _SUFFIX_BATCH_SIZE):
                chunk = shared_indices[start : start + _SUFFIX_BATCH_SIZE]
                yield {
                    "id": np.full(len(chunk), doc_id.as_py()),
                    "head": anchors.head[chunk],
                    "slices": slice_counts[hash_indices[chunk]],
                    "position": anchors.position[chunk],
                    "min_left": anchors.min_left[chunk],
                    "max_left": anchors.max_left[chunk],
                    "before": before[anchors.position[chunk]],
                    "suffix": suffix[anchors.position[chunk]],
                }

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return coalesce_batches(
            chain.from_iterable(map(iter_suffix_chunks, batches)), _SUFFIX_BATCH_SIZE
        )

    suffixes = candidates.select("id", "text", "heads").mapInArrow(
        process_partition, _SUFFIX_SCHEMA
    )
    return suffixes.withColumn("slice", pmod(xxhash64("id", "position"), col("slices")))


def _find_repeated_windows(suffixes: DataFrame, sampler: SuffixSampler) -> DataFrame:
    """Return runs of windows with the min and max id that contain them within their slice.

    When a prefix has several slices, a window in the document with the lowest id may have an
    earlier occurrence, or its only duplicate, in another slice. Such a window is emitted on its
    own, with a digest for matching across slices.
    """
    multipliers = generate_hash_multipliers(3 * sampler.min_words, seed=5).reshape(
        -1, 3
    )

    def match_windows(batch: pa.RecordBatch, bounds: np.ndarray) -> pa.RecordBatch:
        before = binary_to_matrix(batch, "before", "u4")
        after = binary_to_matrix(batch, "suffix", "u4")
        counts = (
            column_to_numpy(batch, "max_left") - column_to_numpy(batch, "min_left") + 1
        )
        rows = np.repeat(np.arange(len(batch)), counts)
        left = (column_to_numpy(batch, "max_left") + np.cumsum(counts) - counts)[
            rows
        ] - np.arange(len(rows))
        group_ids = np.repeat(bounds[:-1], np.diff(bounds))
        ids = column_to_numpy(batch, "id")[rows]
        starts = column_to_numpy(batch, "position")[rows] - left
        min_ids, max_ids = _get_id_ranges(
            assign_window_class_ids(before, after, group_ids, rows, left), ids
        )

        unresolved = (column_to_numpy(batch, "slices")[rows] > 1) & (ids == min_ids)
        runs = find_run_starts(
            rows, min_ids, min_ids < max_ids, np.where(unresolved, starts, -1)
        )
        ends = starts[np.append(runs[1:], len(rows)) - 1] + sampler.min_words
        should_emit = ((min_ids < max_ids) | unresolved)[runs]
        runs, ends = runs[should_emit], ends[should_emit]

        unresolved_runs = runs[unresolved[runs]]
        columns = (
            sampler.reach - left[unresolved_runs, None] + np.arange(sampler.min_words)
        )
        words = np.hstack([before[:, ::-1], after])[
            rows[unresolved_runs, None], columns
        ]
        digest_indices = pa.array(
            np.cumsum(unresolved[runs]) - 1, mask=~unresolved[runs]
        )
        return pa.record_batch(
            {
                "id": ids[runs],
                "start": starts[runs],
                "end": ends,
                "first_id": min_ids[runs],
                "last_id": max_ids[runs],
                "digest": matrix_to_binary(
                    (words @ multipliers >> 32).astype("u4")
                ).take(digest_indices),
            }
        )

    return map_groups(
        suffixes, ["head", "slice"], ["suffix"], match_windows, _WINDOW_SCHEMA
    )


def _get_id_ranges(
    class_ids: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the min and max id in each entry's equivalence class."""
    _, first_indices, inverse = np.unique(
        class_ids, return_index=True, return_inverse=True
    )
    min_ids = ids[first_indices]
    max_ids = ids[first_indices]
    np.minimum.at(min_ids, inverse, ids)
    np.maximum.at(max_ids, inverse, ids)
    return min_ids[inverse], max_ids[inverse]


def _resolve_across_slices(windows: DataFrame) -> DataFrame:
    unresolved = windows.filter("digest IS NOT NULL")
    id_ranges = unresolved.groupBy("digest").agg(
        F.min("first_id").alias("first_id"), F.max("last_id").alias("last_id")
    )
    shared = id_ranges.filter("first_id < last_id")
    resolved = skew_join(unresolved.drop("first_id", "last_id"), shared, "digest")
    return windows.filter("digest IS NULL").unionByName(resolved)


def _merge_windows_into_passages(windows: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent windows per document and ``kept`` flag."""
    window_spec = Window.partitionBy("id", "kept").orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rangeBetween(Window.unboundedPreceding, -1)
    )
    passage_start = when(coalesce(col("start") > prev_max_end, lit(True)), col("start"))
    return (
        windows.withColumn("kept", col("id") == col("first_id"))
        .withColumn("opening", passage_start)
        .withColumn("start_word", F.max("opening").over(window_spec))
        .groupBy("id", "kept", "start_word")
        .agg(F.max("end").alias("end_word"))
        .select("id", "start_word", "end_word", "kept")
    )
