"""Test the generic operators against brute-force Python reference implementations."""

import math
from collections import defaultdict
from itertools import permutations
from random import Random
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import ceil, col, greatest, lit, spark_partition_id

from tests.support import capture_task_metrics, collect_tuples
from viewlake.analytics import related
from viewlake.functions.numbers import ceil_div, floor_div
from viewlake.operators import ordered, overlap
from viewlake.operators.graph import (
    connected_components,
    pagerank,
    partition_edges_by_source,
    trace_to_roots,
)
from viewlake.operators.overlap import OverlapSearch
from viewlake.operators.partners import find_top_partners, find_connecting_edges
from viewlake.operators.skew import HOT_KEY_ROWS_SETTING, find_hot_keys, skew_join
from viewlake.session import temporary_settings, task_count_by_size
from viewlake.sources.literals import create_local_dataframe


def test_integer_division_is_exact_beyond_53_bits_and_for_negatives(spark):
    numbers = [-7, -6, 0, 1, 2**62 + 1]
    df = create_local_dataframe(spark, [(n,) for n in numbers], "n bigint")
    result = df.select("n", floor_div(col("n"), 3), ceil_div(col("n"), 3))
    assert collect_tuples(result) == [(n, n // 3, -(-n // 3)) for n in numbers]


def test_hot_key_detection_respects_row_threshold(spark):
    df = spark.range(300).selectExpr("if(id < 100, -1, id) AS key")
    assert find_hot_keys(df, ["key"]) is None
    with temporary_settings(spark, {HOT_KEY_ROWS_SETTING: 100}):
        assert collect_tuples(df.filter(find_hot_keys(df, ["key"])).distinct()) == [
            (-1,)
        ]


def test_skew_join_lets_aqe_split_a_hot_key(spark):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 10 = 0, id, 0) AS key", "id"
    )
    skew_settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with temporary_settings(spark, skew_settings):
        joined = skew_join(df, df.groupBy("key").count(), "key", "left")
        partition_sizes = (
            joined.withColumn("task", spark_partition_id())
            .toArrow()["task"]
            .value_counts()
        )
    assert max(partition_sizes.field("counts").to_pylist()) < 15_000


@pytest.mark.parametrize("hot_key_rows", [10, 10_000])
def test_ordered_scans_match_sequential_reference(spark, hot_key_rows):
    rng = Random(0)
    keys = ["hot"] * 12 + ["warm"] * 3 + list("abcdefghijklmnop")
    rows = [(rng.choice(keys), n % 3, n, rng.randint(-9, 9)) for n in range(200)]
    expected = []
    for key in set(keys):
        sorted_rows = sorted(row for row in rows if row[0] == key)
        values = [row[3] for row in sorted_rows]
        for n, row in enumerate(sorted_rows):
            prefix = values[: n + 1]
            lag_and_lead = ([None, *values][n], [*values, None][n + 1])
            expected.append(
                (*row, *lag_and_lead, sum(prefix), max(prefix), min(prefix))
            )

    scan_names = ["previous", "following", "running_sum", "running_max", "running_min"]
    scans = {name: getattr(ordered, name)(col("value")) for name in scan_names}
    df = create_local_dataframe(spark, rows, "key string, time int, id int, value int")
    with temporary_settings(spark, {HOT_KEY_ROWS_SETTING: hot_key_rows}):
        scanned = ordered.scan_in_order(df, ["key"], ["time", "id"], scans)
    assert collect_tuples(scanned) == sorted(expected)


def test_rows_are_numbered_by_count_and_then_by_key(spark):
    rows = [(f"k{n}", n % 3) for n in range(100)]
    df = create_local_dataframe(spark, rows, "key string, views int")
    with temporary_settings(spark, {HOT_KEY_ROWS_SETTING: 10}):
        numbered = ordered.number_by_count(df, "key", "views", "place")
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    assert collect_tuples(numbered) == sorted(
        (*row, n) for n, row in enumerate(sorted_rows, 1)
    )


@pytest.fixture(scope="module")
def groups():
    """Map each item to a random mix of large (five in total), small and singleton groups."""
    rng = Random(0)
    return {
        item: {
            *rng.sample(range(5), rng.randrange(4)),
            *rng.sample(range(10, 70), rng.randrange(7)),
            *range(1000 * item + 100, 1000 * item + 100 + rng.choice([0, 0, 4, 12])),
        }
        for item in range(120)
    }


@pytest.fixture(scope="module")
def members(spark, groups):
    rows = [(item, group) for item in groups for group in groups[item]]
    return create_local_dataframe(spark, rows, "item int, group int")


def qualifying_pairs(groups, min_overlap_ratio):
    """Yield both orderings of each pair that meets the overlap threshold, with its overlap count.

    A pair must share at least two groups and at least ``min_overlap_ratio`` of each item's groups.
    """
    for a, b in permutations(groups, 2):
        shared = len(groups[a] & groups[b])
        if shared >= max(
            2, math.ceil(min_overlap_ratio * max(len(groups[a]), len(groups[b])))
        ):
            yield a, b, shared


@pytest.mark.parametrize("share", [0.0, 0.25])
def test_overlapping_pairs_match_brute_force(groups, members, share):
    search = OverlapSearch(members, lambda size: greatest(lit(2), ceil(size * share)))
    pairs = search.pairs(block_members=4).selectExpr(
        "least(a, b)", "greatest(a, b)", "shared"
    )
    assert collect_tuples(pairs) == [
        pair for pair in qualifying_pairs(groups, share) if pair[0] < pair[1]
    ]


@pytest.mark.parametrize("crowd_size", [6, 20, 1000])
def test_top_partners_are_independent_of_large_group_threshold(
    groups, members, crowd_size
):
    partners = defaultdict(list)
    for a, b, shared in qualifying_pairs(groups, 0):
        partners[a].append((-shared, len(groups[b]), b))
    expected = [
        (item, rank, partner, -neg_shared)
        for item in sorted(partners)
        for rank, (neg_shared, _, partner) in enumerate(sorted(partners[item])[:3], 1)
    ]
    top_partners = find_top_partners(members, 3, 2, crowd_size, block_sets=7)
    assert collect_tuples(top_partners, "item", "rank", "partner", "shared") == expected


@pytest.mark.parametrize(("crowd_size", "share"), [(6, 0.5), (20, 0.25), (20, 0.5)])
def test_connecting_edges_preserve_connected_components(
    groups, members, crowd_size, share
):
    def find_components(edges):
        component_by_node = {}
        for a, b, *_ in edges:
            merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
            component_by_node |= dict.fromkeys(merged, merged)
        return {
            frozenset(nodes) for nodes in component_by_node.values() if len(nodes) > 1
        }

    edges_df = find_connecting_edges(
        members, lambda size: ceil(size * share), 2, crowd_size, 7
    )
    assert find_components(collect_tuples(edges_df)) == find_components(
        qualifying_pairs(groups, share)
    )


def test_large_group_does_not_cause_pair_explosion(spark):
    large_group = spark.range(200_000).selectExpr("id AS item", "0 AS group")
    members = large_group.union(
        create_local_dataframe(spark, [(1, 1), (2, 1)], "item bigint, group int")
    )
    pairs = OverlapSearch(members, lambda _: lit(2)).pairs()
    assert collect_tuples(pairs, "a", "b", "shared") == [(1, 2, 2)]


def test_identical_large_groups_do_not_cause_pair_explosion(spark):
    members = spark.range(100_000).selectExpr(
        "id AS item", "explode(array(0, 1, 2)) AS group"
    )
    partner_counts = (
        find_top_partners(members, 1, 2).groupBy("partner", "shared").count()
    )
    assert collect_tuples(partner_counts) == [(0, 3, 99_999), (1, 3, 1)]
    edges_df = find_connecting_edges(members, lambda _: lit(2), 2).filter("a != b")
    assert collect_tuples(edges_df.groupBy("a").count()) == [(0, 99_999)]


def test_hot_key_handling_does_not_change_overlapping_pairs(spark, groups, members):
    with temporary_settings(spark, {HOT_KEY_ROWS_SETTING: 20}):
        assert find_hot_keys(members, ["group"]) is not None
        pairs = OverlapSearch(members, lambda _: lit(2)).pairs()
    actual = collect_tuples(pairs.selectExpr("least(a, b)", "greatest(a, b)", "shared"))
    assert actual == [pair for pair in qualifying_pairs(groups, 0) if pair[0] < pair[1]]


@pytest.mark.parametrize("hot_key_rows", [2, 10_000])
def test_overlap_search_ignores_null_groups_and_items(spark, hot_key_rows):
    rows = [(item, group) for item in (1, 2, None) for group in (1, 2, None)]
    members = create_local_dataframe(spark, rows, "item int, group int")
    with temporary_settings(spark, {HOT_KEY_ROWS_SETTING: hot_key_rows}):
        pairs = OverlapSearch(members, lambda _: lit(2)).pairs()
    assert collect_tuples(pairs) == [(1, 2, 2, 2, 2)]


def test_co_watching_handles_nulls_blanks_duplicates_and_empty_input(spark):
    sessions = [("u", "s"), ("u", "s"), (None, "s"), ("", "s"), ("u", ""), ("u", None)]
    rows = [(video, *session) for video in ("a", "b", None) for session in sessions]
    rows += [("a", "u", f"alone{n}") for n in range(9)] + [
        ("c", "u", "s"),
        ("c", "u", "S"),
    ]
    history = create_local_dataframe(
        spark, rows, "video_id string, user_id string, session_id string"
    )
    assert collect_tuples(related.find_co_watched_videos(history)) == [
        ("a", 1, "b", 3, 0.5),
        ("b", 1, "a", 3, 0.5),
    ]
    assert collect_tuples(related.find_co_watched_videos(history.limit(0))) == []


def test_co_watching_shuffles_session_keys_twice_and_does_not_reprocess_small_sessions(
    spark,
):
    history = spark.range(30_000).selectExpr(
        "string(pmod(hash(id), 300)) AS video_id",
        "sha2(string(id % 10000), 512) AS user_id",
        "sha2(string(-id % 10000), 512) AS session_id",
    )
    with capture_task_metrics(spark) as baseline:
        history.distinct().count()
    with temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ), capture_task_metrics(spark) as metrics:
        assert collect_tuples(related.find_co_watched_videos(history))
    assert metrics.bytes_shuffled < 3 * baseline.bytes_shuffled
    assert metrics.rows_shuffled < 8 * baseline.rows_shuffled


def test_task_count_scales_with_data_size(spark):
    assert task_count_by_size(spark, 0, 100) == 1
    with temporary_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"}
    ):
        assert [task_count_by_size(spark, n * 1024, 1024) for n in (10, 1000)] == [
            11,
            1001,
        ]


def history_from_matrix(spark, incidence: np.ndarray):
    """Build a history where viewer ``g``'s only session has video ``v`` if ``incidence[v, g]``."""
    rows = [(f"v{v:05}", f"u{g}", "s") for v, g in np.argwhere(incidence).tolist()]
    return create_local_dataframe(
        spark, rows, "video_id string, user_id string, session_id string"
    )


def test_viewers_of_every_video_do_not_cause_pair_explosion(spark):
    exclusive_views = spark.range(200_000).selectExpr(
        "string(id div 5) AS video_id", "string(id) AS user_id"
    )
    heavy_user_views = exclusive_views.selectExpr(
        "video_id", "explode(array('x', 'y', 'z'))"
    )
    small_audience_views = spark.sql(
        "SELECT 'small', explode(array('35', '36', 'x', 'p', 'q'))"
    )
    history = exclusive_views.union(heavy_user_views).union(small_audience_views)
    assert collect_tuples(related.find_similar_audiences(history)) == [
        ("7", "small", 3, 0.3)
    ]


def test_low_overlap_candidates_are_pruned_before_counting(spark):
    incidence = np.random.default_rng(0).random((1500, 1000)) < 0.012
    incidence[1] |= incidence[0]
    shared = incidence.astype(float) @ incidence.T.astype(float)
    sizes = incidence.sum(axis=1)
    is_similar = 10 * shared >= 3 * (np.add.outer(sizes, sizes) - shared)
    similar_pairs = np.argwhere(
        np.triu(is_similar & (np.minimum.outer(sizes, sizes) >= 5), 1)
    )
    candidate_counts = []
    original_head_pairs = overlap._head_pairs

    def head_pairs_spy(*args):
        pairs = original_head_pairs(*args)
        candidate_counts.append(pairs.count())
        return pairs

    with mock.patch.object(overlap, "_head_pairs", head_pairs_spy):
        actual = related.find_similar_audiences(
            history_from_matrix(spark, incidence)
        ).drop("jaccard")
    assert collect_tuples(actual) == [
        (f"v{a:05}", f"v{b:05}", shared[a, b]) for a, b in similar_pairs
    ]
    assert 0 < sum(candidate_counts) < np.count_nonzero(np.triu(shared, 1)) / 50


def test_distinct_large_sessions_produce_exact_partners_and_clusters(spark):
    incidence = np.random.default_rng(0).random((8000, 16)) < 0.5
    incidence[:3] = np.eye(3, 16)
    sizes, expected = incidence.sum(axis=1), []
    for video, session_mask in enumerate(incidence):
        shared = incidence[:, session_mask].sum(axis=1) * (np.arange(8000) != video)
        top_partners = [
            other for other in np.lexsort((sizes, -shared))[:10] if shared[other] >= 2
        ]
        expected += [
            (f"v{video:05}", n, f"v{b:05}", shared[b])
            for n, b in enumerate(top_partners, 1)
        ]

    history = history_from_matrix(spark, incidence)
    assert (
        collect_tuples(related.find_co_watched_videos(history).drop("similarity"))
        == expected
    )
    cluster_size = (sizes >= 2).sum()
    expected = [
        (f"v{v:05}", cluster_size if size >= 2 else 1)
        for v, size in enumerate(sizes)
        if size
    ]
    assert (
        collect_tuples(related.cluster_videos(history), "video_id", "cluster_size")
        == expected
    )


def test_hub_edges_are_split_across_partitions_and_all_propagate_its_score(spark):
    num_leaves = 50_000
    out_edges = spark.range(1, num_leaves + 1).selectExpr(
        "0L", "id", f"1D / {num_leaves}"
    )
    star = out_edges.union(out_edges.selectExpr("id", "0L", "1D")).toDF(
        "source", "target", "weight"
    )
    partition_sizes = (
        partition_edges_by_source(star, 8).groupBy(spark_partition_id()).count()
    )
    assert max(edge_count for _, edge_count in collect_tuples(partition_sizes)) <= 2 * (
        2 * num_leaves / 8
    )

    hub_score = 1 / (num_leaves + 1)
    for _ in range(3):
        hub_score = 0.15 / (num_leaves + 1) + 0.85 * (1 - hub_score)
    scores = [score for _, score in collect_tuples(pagerank(star, iterations=3))]
    assert scores == pytest.approx(
        [hub_score, *[(1 - hub_score) / num_leaves] * num_leaves], rel=1e-9
    )


def test_pagerank_matches_power_iteration(spark):
    edges = [
        ("a", "b", 0.25),
        ("a", "c", 0.75),
        ("b", "a", 1.0),
        ("", "a", 0.5),
        ("", "d", 0.5),
    ]
    scores = dict.fromkeys(["a", "b", "c", "d", ""], 0.2)
    for _ in range(20):
        base_score = 0.15 / 5 + 0.85 * (scores["c"] + scores["d"]) / 5
        scores = {
            node: base_score
            + 0.85 * sum(scores[s] * weight for s, t, weight in edges if t == node)
            for node in scores
        }
    graph = create_local_dataframe(
        spark, edges, "source string, target string, weight double"
    )
    assert dict(collect_tuples(pagerank(graph))) == pytest.approx(scores, rel=1e-12)


def test_connected_components_of_long_paths_stars_and_cycles(spark):
    path = Random(0).sample(range(100), 100)
    star = [(150, n) for n in range(100, 150)]
    cycle = [(200, 201), (201, 202), (202, 200)]
    edges = [*zip(path, path[1:]), *star, *cycle, (201, 200), (202, 202)]
    components = connected_components(
        create_local_dataframe(spark, edges, "a int, b int")
    )
    assert collect_tuples(components) == [
        (n, n // 100 * 100) for n in [*range(151), 200, 201, 202]
    ]


def test_trace_to_roots_matches_sequential_parent_traversal(spark):
    rng = Random(0)
    parents = {n: n - rng.choice([1, 1, 1, 2]) for n in range(2, 300)} | {
        0: None,
        1: None,
    }
    parents |= {n: 300 + (n + 1) % 20 for n in range(300, 320)} | {320: 300, 321: 321}
    initial_marks = {290, 320}

    chains = defaultdict(list)
    for start in parents:
        node = start
        while node is not None and node not in chains[start]:
            chains[start].append(node)
            node = parents[node]
    propagated_marks = {node for mark in initial_marks for node in chains[mark]}
    expected = []
    for node, chain in chains.items():
        root_and_depth = (
            (chain[-1], len(chain) - 1) if parents[chain[-1]] is None else (None, None)
        )
        expected.append((node, *root_and_depth, node in propagated_marks))

    nodes = [(node, parent, node in initial_marks) for node, parent in parents.items()]
    traced = trace_to_roots(
        create_local_dataframe(spark, nodes, "node int, parent int, marked boolean")
    )
    assert collect_tuples(traced) == sorted(expected)
