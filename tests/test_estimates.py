"""Compare approximate aggregates with exact results on the largest dataset and on edge-case data."""

import math

import pytest

from tests.support import data_dir, sql_tuples, collect_tuples
from viewlake.analytics.estimates import estimate_audience_overlap
from viewlake.plans import audience


@pytest.fixture(params=["sf0.1", "odd rows"])
def folder(request, odd_data):
    return odd_data if request.param == "odd rows" else data_dir(request.param)


def index_by_key(rows):
    values_by_key = {row[:-1]: row[-1] for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


def test_approx_unique_viewers_within_error_bounds(spark, folder):
    query = """
        SELECT video_id, week, count(DISTINCT user_id)
        FROM (SELECT *, date_trunc('week', event_ts)::DATE AS week FROM watch_history)
        GROUP BY GROUPING SETS ((video_id, week), video_id)"""
    exact = index_by_key(sql_tuples(folder, query))
    estimates = index_by_key(
        collect_tuples(audience.approx_unique_viewers(spark, folder))
    )

    def fraction_within_tolerance(rel_tol, abs_tol):
        is_close = [
            abs(estimates[key] - n) <= max(rel_tol * n, abs_tol)
            for key, n in exact.items()
        ]
        return sum(is_close) / len(is_close)

    assert estimates.keys() == exact.keys()
    assert (
        fraction_within_tolerance(0.05, 2) >= 0.99
        and fraction_within_tolerance(0.15, 5) == 1
    )


def test_approx_ingest_lag_within_error_bounds(spark, folder):
    query = """
        SELECT ingested_at::DATE,
            list_sort(list((epoch_us(ingested_at) - epoch_us(event_ts)) / 1e6))
        FROM watch_history GROUP BY 1"""
    exact = sql_tuples(folder, query)
    estimates = collect_tuples(audience.approx_ingest_lag(spark, folder))
    for (day, lags), (estimated_day, event_count, *quantiles) in zip(
        exact, estimates, strict=True
    ):
        assert (estimated_day, event_count) == (day, len(lags))
        for probability, estimate in zip([0.5, 0.95, 0.99], quantiles, strict=True):
            min_rank = max(math.floor((probability - 0.002) * event_count) - 1, 0)
            max_rank = min(
                math.ceil((probability + 0.002) * event_count), event_count - 1
            )
            assert lags[min_rank] <= estimate <= lags[max_rank]


def test_approx_heavy_hitters_within_error_bounds(spark, folder):
    query = """
        SELECT name, value, count(*)
        FROM (UNPIVOT watch_history ON video_id, user_id, session_id) GROUP BY ALL"""
    exact = index_by_key(sql_tuples(folder, query))
    ((row_count,),) = sql_tuples(folder, "SELECT count(*) FROM watch_history")
    estimates = index_by_key(
        collect_tuples(audience.approx_heavy_hitters(spark, folder))
    )
    assert {
        key for key, count in exact.items() if count >= row_count / 1000
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert exact[key] >= row_count / 2000 >= abs(estimate - exact[key])


def test_approx_audience_overlap_within_error_bounds(spark, folder):
    query = """
        SELECT video_id, list(DISTINCT user_id) FROM watch_history
        GROUP BY 1 ORDER BY count(*) DESC, video_id LIMIT 50"""
    viewers = {
        video_id: set(user_ids) for video_id, user_ids in sql_tuples(folder, query)
    }
    pairs = collect_tuples(audience.approx_audience_overlap(spark, folder))
    assert len(pairs) == len({pair[:2] for pair in pairs}) == math.comb(len(viewers), 2)
    for a, b, reach, overlap in pairs:
        union_size = len(viewers[a] | viewers[b])
        intersection_size = len(viewers[a] & viewers[b])
        assert a < b and 0 <= overlap <= reach
        assert max(abs(reach - union_size), abs(overlap - intersection_size)) <= max(
            0.08 * union_size, 3
        )


def test_audience_overlap_when_cardinality_exceeds_sketch_size(spark):
    video_a_df = spark.range(0, 200_000).selectExpr(
        "'a' AS video_id", "string(id) AS user_id"
    )
    video_b_df = spark.range(100_000, 300_000).selectExpr("'b'", "string(id)")
    ((_, _, reach, overlap),) = collect_tuples(
        estimate_audience_overlap(video_a_df.union(video_b_df))
    )
    assert (reach, overlap) == pytest.approx((300_000, 100_000), abs=0.08 * 300_000)
