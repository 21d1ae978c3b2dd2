from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import xxhash64

from tests.llm.corpus import ODD_TEXTS, documents, uses_python_udf, expected_sql_result
from tests.support import assert_same_rows, data_dir, collect_tuples
from viewlake.llm import queries
from viewlake.llm.bloom import MAX_WORDS, build_duplicate_filter
from viewlake.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from viewlake.sources.literals import create_local_dataframe


@pytest.mark.parametrize(
    "filter_words", [MAX_WORDS, 1], ids=["roomy filter", "full filter"]
)
def test_duplicate_groups_of_varying_size_match_brute_force(spark, filter_words):
    texts = [f"text {size}" for size in (*range(1, 20), 256, 257) for _ in range(size)]
    texts += [
        *ODD_TEXTS,
        "One",
        "one ",
        *2 * ["long " * 200_000],
        *map(str, range(500)),
    ]
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[sha256((text or "").encode()).hexdigest()].append(doc_id)
    expected = [
        (i, g[-1], len(g), i == g[-1], digest)
        for digest, g in groups.items()
        for i in g
    ]

    docs = documents(spark, texts).repartition(7)
    report_df = find_exact_duplicates(docs, filter_words=filter_words)
    deduplicated_df = drop_exact_duplicates(docs, filter_words=filter_words)
    assert collect_tuples(report_df) == sorted(expected)
    assert collect_tuples(deduplicated_df) == sorted(
        (group[-1], texts[group[-1]]) for group in groups.values()
    )
    assert not uses_python_udf(report_df) and not uses_python_udf(deduplicated_df)


def test_most_unique_rows_bypass_the_shuffle(spark):
    df = spark.range(30_000).union(spark.range(1000))
    candidates_df, unique_df = build_duplicate_filter(df, xxhash64("id")).split(
        df, xxhash64("id")
    )
    assert candidates_df.filter("id < 1000").count() == 2000
    assert unique_df.count() == 31_000 - candidates_df.count() > 0.9 * 29_000


def test_handles_null_ids_duplicate_rows_column_collisions_and_empty_input(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "b")]
    docs = create_local_dataframe(spark, rows, "doc_id long, text string")
    docs = docs.selectExpr(
        "*", "5 AS id", "6 AS hash", "7 AS row", "8 AS `kept.digest`"
    )
    assert collect_tuples(
        find_exact_duplicates(docs), "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (1, 1, 3, True),
        (1, 1, 3, True),
        (None, 1, 3, False),
        (None, None, 1, True),
    ]
    assert collect_tuples(drop_exact_duplicates(docs)) == [
        (1, "a", 5, 6, 7, 8),
        (None, "b", 5, 6, 7, 8),
    ]
    assert (
        collect_tuples(find_exact_duplicates(docs.limit(0)))
        == collect_tuples(drop_exact_duplicates(docs.limit(0)))
        == []
    )


def test_job_matches_reference_sql(spark):
    result_df = queries.exact_duplicates(spark, data_dir("sf0.01"))
    assert_same_rows(result_df, expected_sql_result("sf0.01", "exact_duplicates"))
