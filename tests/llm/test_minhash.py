import random
from itertools import combinations
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tests.llm.corpus import (
    ODD_TEXTS,
    documents,
    replace_random_words,
    min_reachable_ids,
    expected_sql_result,
    words,
)
from tests.support import assert_same_rows, data_dir, collect_tuples
from viewlake.llm import minhash, queries
from viewlake.llm.minhash import drop_near_duplicates, find_near_duplicates
from viewlake.llm.shingles import ShingleSimilarity
from viewlake.llm.tiles import TILE_COLUMNS, build_hot_bucket_tiles
from viewlake.sources.literals import create_local_dataframe


def brute_force_near_duplicates(
    texts: list[str | None], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets = []
    for tokens in ((text or "").encode().lower().split() for text in texts):
        starts = range(max(1, len(tokens) - shingle_size + 1) if tokens else 0)
        shingle_sets.append(
            {tuple(tokens[start : start + shingle_size]) for start in starts}
        )
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap)
    ]
    min_ids = min_reachable_ids(range(len(texts)), edges)
    return [
        (i, len(shingles), min_ids[i], min_ids[i] == i)
        for i, shingles in enumerate(shingle_sets)
    ]


def make_near_duplicate_texts() -> list[str | None]:
    """Generate texts covering several near-duplicate patterns.

    These include a large cluster straddling the similarity threshold, a cluster whose base text
    is absent, a chain of successive edits, and documents sharing a common prefix.
    """
    word_lists = [replace_random_words(words(150, 1), n % 7, n) for n in range(250)]
    word_lists += [
        replace_random_words(words(150, 2), 2 + n % 2, n) for n in range(100)
    ]
    word_lists += [[*words(100, 3), *words(20, 100 + n)] for n in range(80)]
    word_lists += [
        words(30_000, 4),
        replace_random_words(words(30_000, 4), 100, 0),
        words(150, 5),
    ]
    for step in range(25):
        word_lists.append(replace_random_words(word_lists[-1], 3, step))
    texts = [
        *map(" ".join, word_lists),
        *ODD_TEXTS,
        *ODD_TEXTS,
        "two WORDS",
        "ÜBER",
        "über",
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "length, percent, sizes",
    [(5, 80, {}), (3, 85, {"crowded_above": 4, "block_load": 25})],
)
def test_near_duplicate_clusters_match_brute_force(spark, length, percent, sizes):
    similarity = ShingleSimilarity(length, percent / 100)
    report_df = find_near_duplicates(
        documents(spark, make_near_duplicate_texts()), similarity, **sizes
    )
    assert collect_tuples(report_df) == brute_force_near_duplicates(
        make_near_duplicate_texts(), length, percent
    )


def test_threshold_is_inclusive_and_exact():
    tokens = [f"w{n}" for n in range(102)]
    texts = [" ".join(tokens[:count]) for count in (102, 87, 86)]
    assert ShingleSimilarity(3, 0.85).links(texts)[0, 1:].tolist() == [True, False]


def test_large_clique_is_compared_only_with_non_members_in_bounded_tiles(spark):
    hot_bucket_df = spark.range(20_010).selectExpr("id", "0L AS bucket", "1 AS load")
    cliques_df = spark.range(1, 20_000).selectExpr("id", "0L AS clique")
    tiles = build_hot_bucket_tiles(hot_bucket_df, cliques_df, block_load=500).groupBy(
        *TILE_COLUMNS
    )
    tile_sizes = collect_tuples(
        tiles.agg(count_if(col("id") < 20_000), F.count("*")).drop(*TILE_COLUMNS)
    )
    assert sum(member_count for member_count, _ in tile_sizes) == 20_000
    assert all(
        size == member_count + 10 and size < 650 for member_count, size in tile_sizes
    )


def test_templated_pages_and_borderline_duplicates_avoid_all_pairs_comparison(spark):
    pages = [
        [*words(100, seed=0), *(f"own{n}x{i}" for i in range(20))] for n in range(3000)
    ]
    variants = [
        words(100 - n % 30, 1) + [f"{n}x{i}" for i in range(n % 30)]
        for n in range(3000)
    ]
    docs = documents(spark, [" ".join(tokens) for tokens in (*pages, *variants)])
    with mock.patch.object(
        minhash, "_plausible_members", wraps=minhash._plausible_members
    ) as spy:
        report_df = find_near_duplicates(docs)
    assert spy.call_args.args[0].count() < 6000
    duplicate_ids = [3000 + n for n in range(1, 3000) if n % 30 <= 10]
    assert collect_tuples(report_df.filter("NOT kept"), "doc_id", "component_id") == [
        (i, 3000) for i in duplicate_ids
    ]


def test_handles_null_ids_duplicate_rows_column_collisions_and_empty_input(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A  b"),
        (2, "A  b"),
        (3, None),
        (4, ""),
        (None, "a b"),
    ]
    docs = create_local_dataframe(spark, rows, "doc_id int, text string")
    docs = docs.selectExpr("*", "2 AS id", "6 AS hash", "7 AS row")
    assert collect_tuples(drop_near_duplicates(docs)) == [
        (*row, 2, 6, 7) for row in rows if row[0] != 2
    ]
    assert collect_tuples(find_near_duplicates(docs.limit(0))) == []


def test_job_matches_reference_sql(spark):
    result_df = queries.near_duplicates(spark, data_dir("sf0.01"))
    assert_same_rows(result_df, expected_sql_result("sf0.01", "near_duplicates"))
