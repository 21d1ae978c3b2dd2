from itertools import chain

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import ODD_TEXTS, documents
from tests.support import collect_tuples
from viewlake.llm.batches import (
    map_groups,
    column_to_numpy,
    map_texts,
    iter_text_batches,
)
from viewlake.session import temporary_settings

ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.mark.parametrize("batch_rows", [1, 7, 1000])
def test_text_batches_are_independent_of_arrow_batch_size(batch_rows):
    texts = pa.array(["é" * (n * 37 % 400) for n in range(200)])
    arrow_batches = [
        texts[start : start + batch_rows] for start in range(0, len(texts), batch_rows)
    ]
    text_batches = list(iter_text_batches([texts[:0], *arrow_batches], 2000))
    assert text_batches == list(iter_text_batches([texts], 2000))
    assert list(chain.from_iterable(text_batches)) == texts.to_pylist()
    assert all(len("".join(batch[:-1]).encode()) < 2000 for batch in text_batches)


def test_empty_texts_count_toward_batch_size_limit():
    assert max(map(len, iter_text_batches([pa.array([""] * 10_000)], 6400))) == 100


@pytest.mark.parametrize("slice_bytes", [1, 500, 1 << 20])
def test_map_texts_preserves_row_alignment_across_batches(spark, slice_bytes):
    texts = ODD_TEXTS * 30
    length_col = map_texts("text", lambda batch: map(len, batch), "long", slice_bytes)
    with temporary_settings(spark, {ARROW_BATCH_SIZE_KEY: 3}):
        actual = collect_tuples(
            documents(spark, texts).select("doc_id", length_col.alias("length"))
        )
    assert actual == [(doc_id, len(text or "")) for doc_id, text in enumerate(texts)]


def test_map_groups_does_not_split_groups_across_batches(spark):
    def count_per_group(batch, bounds):
        return pa.record_batch(
            {"key": column_to_numpy(batch, "key")[bounds[:-1]], "size": np.diff(bounds)}
        )

    df = spark.range(400).selectExpr("floor(sqrt(id)) AS key")
    with temporary_settings(spark, {ARROW_BATCH_SIZE_KEY: 3}):
        actual = collect_tuples(
            map_groups(df, ["key"], [], count_per_group, "key long, size long")
        )
    assert actual == [(key, 2 * key + 1) for key in range(20)]
