"""Evaluate models on held-out events and check for data leakage."""

from collections import Counter, defaultdict
from itertools import islice
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, lit, lower, timestamp_seconds

from tests.samples import make_event_row, make_events_df
from tests.support import data_dir, expected_job_result, sql_tuples, collect_tuples
from viewlake.functions.times import timestamp_literal
from viewlake.learning.churn import predict_churn
from viewlake.learning.completion import predict_completions
from viewlake.learning.embeddings import embed_videos
from viewlake.learning.forecast import forecast_traffic
from viewlake.learning.quality import load_metrics
from viewlake.learning.recommendations import Recommender, recommend_videos
from viewlake.plans import predictions
from viewlake.plans.audience import video_pagerank
from viewlake.plans.defaults import TRAINING_END
from viewlake.sources.datasets import Dataset
from viewlake.sources.literals import create_local_dataframe


def roc_area(labels: pd.Series, probabilities: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (probabilities.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def videos_by_viewer(data_path: str, comparison: str) -> dict[str, set[str]]:
    query = f"""SELECT user_id, list(video_id) FROM watch_history
        WHERE event_ts {comparison} '{TRAINING_END}' GROUP BY 1"""
    return {
        user_id: set(video_ids) for user_id, video_ids in sql_tuples(data_path, query)
    }


def validate_recommendations(
    recommendations: list[tuple], seen: dict[str, set[str]]
) -> dict[str, set[str]]:
    """Assert that recommendations are complete, unseen and sorted by score; return them by user."""
    catalogue = set().union(*seen.values())
    rows = defaultdict(list)
    for user_id, *row in recommendations:
        rows[user_id].append(row)
    recs_by_user = {
        user_id: {video_id for _, video_id, _ in rows[user_id]} for user_id in seen
    }
    for user_id, videos in recs_by_user.items():
        assert len(videos) == min(10, len(catalogue) - len(seen[user_id]))
        assert videos <= catalogue and not videos & seen[user_id]
        assert [rank for rank, _, _ in rows[user_id]] == list(range(1, len(videos) + 1))
        scores = [score for _, _, score in rows[user_id]]
        assert scores == sorted(scores, reverse=True)
    return recs_by_user


@pytest.fixture
def odd_history(spark, odd_data):
    return Dataset(spark, odd_data).read("watch_history")


def test_recommendations_approach_baseline_hit_rate_with_higher_coverage(
    spark, tmp_path
):
    data_path = data_dir("sf0.1")
    seen = videos_by_viewer(data_path, "<")
    held_out = videos_by_viewer(data_path, ">=")
    viewer_counts = Counter(video_id for videos in seen.values() for video_id in videos)
    by_popularity = sorted(
        viewer_counts, key=lambda video_id: (-viewer_counts[video_id], video_id)
    )
    baseline = {
        user: set(islice((v for v in by_popularity if v not in seen[user]), 10))
        for user in seen
    }
    relevant = {
        user: {v for v in held_out.get(user, ()) if v in viewer_counts} - seen[user]
        for user in seen
    }

    recs_df = predictions.video_recommendations(spark, data_path, folder=str(tmp_path))
    recs_by_user = validate_recommendations(collect_tuples(recs_df), seen)

    def hit_rate(recs):
        return np.mean(
            [bool(recs[user] & videos) for user, videos in relevant.items() if videos]
        )

    assert hit_rate(recs_by_user) >= 0.9 * hit_rate(baseline)
    assert len(set().union(*recs_by_user.values())) >= 2 * len(
        set().union(*baseline.values())
    )
    expected_metrics = {
        "hit_rate": hit_rate(recs_by_user),
        "baseline_hit_rate": hit_rate(baseline),
    }
    assert load_metrics(spark, str(tmp_path)) == pytest.approx(expected_metrics)


def test_recommendations_ignore_events_after_cutoff(odd_data, odd_history, tmp_path):
    train_df = odd_history.where(col("event_ts") < timestamp_literal(TRAINING_END))
    recommended = collect_tuples(
        recommend_videos(odd_history, TRAINING_END, str(tmp_path / "all"))
    )
    validate_recommendations(recommended, videos_by_viewer(odd_data, "<"))
    assert recommended == collect_tuples(
        recommend_videos(train_df, TRAINING_END, str(tmp_path / "past"))
    )


def test_candidate_rows_are_generated_only_for_users_who_exhaust_truncated_rankings(
    spark, tmp_path
):
    seen = {f"u{user}": {f"v{user * n}" for n in range(1, 12)} for user in range(100)}
    seen["avid"] = {f"v{n}" for n in range(1, 3000)}
    rows = [(user, video) for user in seen for video in seen[user]]
    history = create_local_dataframe(spark, rows, "user_id string, video_id string")
    history = history.withColumn("event_ts", timestamp_seconds(lit(0)))
    users_with_candidates = set()
    original_candidates = Recommender.candidates

    def candidates_spy(*args):
        candidates_df = original_candidates(*args)
        users_with_candidates.update(collect_tuples(candidates_df, "user_id"))
        return candidates_df

    with mock.patch.object(Recommender, "candidates", candidates_spy):
        validate_recommendations(
            collect_tuples(recommend_videos(history, TRAINING_END, str(tmp_path))), seen
        )
    assert users_with_candidates == {("avid",)}


@pytest.mark.parametrize("head_places", [1, 27, 100])
def test_recommendations_are_independent_of_ranking_truncation(spark, head_places):
    rng = np.random.default_rng(0)
    # Coarse binary fractions avoid floating-point rounding errors and produce many ties.
    user_factors = rng.integers(3, size=(61, 4)) / 2
    item_factors = rng.integers(4, size=(60, 4)) / 2
    popularity = rng.integers(1, 4, size=60) / 64
    seen = [set(rng.permutation(60)[:user].tolist()) for user in range(61)]

    def argsort_desc(values):
        return np.argsort(-values, kind="stable").tolist()

    expected = []
    for user, watched in enumerate(seen):
        rankings = [
            argsort_desc(item_factors[:, factor])
            for factor in argsort_desc(user_factors[user])[:2]
        ] + [argsort_desc(popularity)]
        candidates = {
            video for videos in rankings for video in videos[: len(watched) + 10]
        } - watched
        scores = item_factors @ user_factors[user] + 20 * popularity
        top_videos = [video for video in argsort_desc(scores) if video in candidates][
            :10
        ]
        popular = [video for video in argsort_desc(popularity) if video not in watched]
        expected += [
            (user, n + 1, video, scores[video], popular[n])
            for n, video in enumerate(top_videos)
        ]

    viewers = [
        (user, len(watched), user_factors[user].tolist())
        for user, watched in enumerate(seen)
    ]
    videos = [
        (video, popularity[video], item_factors[video].tolist()) for video in range(60)
    ]
    model = Recommender(
        create_local_dataframe(
            spark, viewers, "user_id int, seen_videos bigint, tastes array<float>"
        ),
        create_local_dataframe(
            spark, videos, "video_id int, share double, appeal array<float>"
        ),
    )
    views = [(user, video) for user, watched in enumerate(seen) for video in watched]
    recs_df = model.best(
        create_local_dataframe(spark, views, "user_id int, video_id int"),
        10,
        head_places,
    )
    assert collect_tuples(recs_df) == expected


def test_completion_model_meets_auc_and_calibration_thresholds(spark, tmp_path):
    result = predictions.completion_prediction(
        spark, data_dir("sf0.1"), folder=str(tmp_path)
    )
    playbacks = result.toPandas()
    auc = roc_area(playbacks.completed, playbacks.probability)
    assert auc >= 0.68
    assert playbacks.probability.mean() == pytest.approx(
        playbacks.completed.mean(), abs=0.05
    )
    assert load_metrics(spark, str(tmp_path))["roc_area"] == pytest.approx(
        auc, abs=1e-3
    )
    assert PipelineModel.load(str(tmp_path / "model"))


def test_completion_probabilities_ignore_completions_after_cutoff(
    spark, odd_data, odd_history, tmp_path
):
    videos = Dataset(spark, odd_data).read("video_index")
    is_before_cutoff = col("event_ts") < timestamp_literal(TRAINING_END)
    censored_df = odd_history.where(
        is_before_cutoff | lower("event_type").contains("started")
    )
    full_result = predict_completions(
        odd_history, videos, TRAINING_END, str(tmp_path / "all")
    )
    censored_result = predict_completions(
        censored_df, videos, TRAINING_END, str(tmp_path / "blind")
    )

    playbacks_sql = f"""
        SELECT user_id, coalesce(session_id, ''), video_id,
            min(event_ts) FILTER (event_type IN ('watch.started', 'WATCH_STARTED')) AS started_at,
            bool_or(event_type IN ('watch.completed', 'WATCH_COMPLETED'))
        FROM watch_history GROUP BY ALL HAVING started_at >= '{TRAINING_END}'"""
    assert collect_tuples(full_result.drop("probability")) == sql_tuples(
        odd_data, playbacks_sql
    )
    probabilities = [row[-1] for row in collect_tuples(full_result)]
    assert all(0 <= probability <= 1 for probability in probabilities)
    assert probabilities == pytest.approx(
        [row[-1] for row in collect_tuples(censored_result)]
    )


def test_churn_model_meets_auc_threshold(spark):
    viewers = predictions.viewer_churn_prediction(spark, data_dir("sf0.1")).toPandas()
    assert roc_area(viewers.churned, viewers.churn_probability) >= 0.68


def test_churn_probabilities_ignore_events_after_cutoff(
    odd_data, odd_history, tmp_path
):
    cutoff = predictions.CHURN_CUTOFF
    train_df = odd_history.where(col("event_ts") < timestamp_literal(cutoff))
    full_result = collect_tuples(
        predict_churn(odd_history, cutoff, str(tmp_path / "all"))
    )
    censored_result = collect_tuples(
        predict_churn(train_df, cutoff, str(tmp_path / "past"))
    )

    viewers_sql = f"""
        SELECT user_id, count(DISTINCT day) FILTER (day BETWEEN -14 AND -1) AS active_days,
            NOT bool_or(day BETWEEN 0 AND 13)
        FROM (SELECT *, event_ts::DATE - DATE '{cutoff.date()}' AS day FROM watch_history)
        GROUP BY 1 HAVING active_days > 0"""
    assert [row[:-1] for row in full_result] == sql_tuples(odd_data, viewers_sql)
    assert [row[-1] for row in full_result] == pytest.approx(
        [row[-1] for row in censored_result]
    )


def test_six_segments_explain_most_of_the_variance(spark, tmp_path):
    viewers = predictions.viewer_segments(
        spark, data_dir("sf0.01"), str(tmp_path)
    ).toPandas()
    features = np.log(viewers[["events", "active_days", "videos"]]).join(
        viewers.completion_share
    )
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(viewers.segment).transform("mean")

    assert set(viewers.segment) == set(range(6))
    assert (residuals**2).sum().sum() <= 0.25 * (features**2).sum().sum()
    saved_counts = collect_tuples(
        spark.read.parquet(str(tmp_path / "segments")), "segment", "viewers"
    )
    assert dict(saved_counts) == viewers.segment.value_counts().to_dict()


def test_every_viewer_in_edge_case_data_gets_a_segment(spark, odd_data):
    features_sql = """
        SELECT user_id, count(*), count(DISTINCT event_ts::DATE), count(DISTINCT video_id),
            count(*) FILTER (event_type IN ('watch.completed', 'WATCH_COMPLETED')) / count(*)
        FROM watch_history GROUP BY 1"""
    viewers = collect_tuples(predictions.viewer_segments(spark, odd_data))
    assert [row[:-1] for row in viewers] == sql_tuples(odd_data, features_sql)
    assert {row[-1] for row in viewers} <= set(range(6))


def test_forecast_outperforms_constant_baseline(spark, tmp_path):
    data_path = data_dir("sf0.1")
    ((baseline,),) = sql_tuples(
        data_path,
        f"""SELECT count(*) / (28 * 24) FROM watch_history
        WHERE DATE '{TRAINING_END.date()}' - event_ts::DATE BETWEEN 1 AND 28""",
    )
    forecast = predictions.traffic_forecast(
        spark, data_path, folder=str(tmp_path)
    ).toPandas()
    errors = {
        "mean_error": (forecast.forecast_events - forecast.actual_events).abs().mean(),
        "baseline_mean_error": (baseline - forecast.actual_events).abs().mean(),
    }
    assert errors["mean_error"] <= 0.6 * errors["baseline_mean_error"]
    assert load_metrics(spark, str(tmp_path)) == pytest.approx(errors)


def test_forecast_covers_every_hour_and_ignores_events_after_cutoff(
    odd_data, odd_history, tmp_path
):
    train_df = odd_history.where(col("event_ts") < timestamp_literal(TRAINING_END))
    full_result = collect_tuples(
        forecast_traffic(odd_history, TRAINING_END, str(tmp_path / "all"))
    )
    censored_result = collect_tuples(
        forecast_traffic(train_df, TRAINING_END, str(tmp_path / "past"))
    )

    hourly_counts_sql = f"""SELECT date_trunc('hour', event_ts), count(*) FROM watch_history
        WHERE event_ts::DATE - DATE '{TRAINING_END.date()}' BETWEEN 0 AND 6 GROUP BY 1"""
    assert len(full_result) == 168 and min(row[-1] for row in full_result) >= 0
    assert [row[:-1] for row in full_result if row[1]] == sql_tuples(
        odd_data, hourly_counts_sql
    )
    assert [row[-1] for row in full_result] == [row[-1] for row in censored_result]


def test_nearest_embedding_belongs_to_same_series(spark):
    rows = [
        make_event_row(
            f"2024-01-01T10:0{step}",
            f"u{series}{viewer}",
            f"{series}{(viewer + step) % 5}",
        )
        for series in "aé 😀"
        for viewer in range(10)
        for step in (0, 1, 1, 2)
    ]
    videos = collect_tuples(
        embed_videos(make_events_df(spark, rows), dimensions=8), "video_id", "embedding"
    )
    series = [video_id[0] for video_id, _ in videos]
    vectors = np.array([vector for _, vector in videos])
    similarity = vectors @ vectors.T
    assert np.diag(similarity) == pytest.approx(np.ones(20), abs=1e-5)
    assert [series[n] for n in (similarity - 2 * np.eye(20)).argmax(axis=1)] == series


def test_every_watched_video_has_a_unit_norm_embedding(spark):
    data_path = data_dir("sf0.01")
    videos = collect_tuples(predictions.video_embeddings(spark, data_path))
    watched = sql_tuples(data_path, "SELECT DISTINCT video_id FROM watch_history")
    assert [row[:1] for row in videos] == watched and min(row[1] for row in videos) == 0
    assert np.linalg.norm([row[2] for row in videos], axis=1) == pytest.approx(
        1, abs=1e-5
    )


def test_consecutive_videos_in_held_out_sessions_have_similar_embeddings(spark):
    data_path = data_dir("sf0.1")
    history = Dataset(spark, data_path).read("watch_history")
    embeddings_df = embed_videos(
        history.where(col("event_ts") < timestamp_literal(TRAINING_END))
    )
    vectors = dict(collect_tuples(embeddings_df, "video_id", "embedding"))
    transitions_sql = f"""
        SELECT video_id, lead(video_id) OVER (PARTITION BY user_id, session_id ORDER BY event_ts)
        FROM watch_history WHERE event_ts >= '{TRAINING_END}' AND session_id <> ''"""
    pairs = [
        (a, b)
        for a, b in sql_tuples(data_path, transitions_sql)
        if a != b and {a, b} <= vectors.keys()
    ]
    sources, targets = (
        np.array([vectors[video_id] for video_id in video_ids])
        for video_ids in zip(*pairs)
    )
    shuffled = np.random.default_rng(0).permutation(targets)
    assert (
        np.mean((sources * targets).sum(axis=1) > (sources * shuffled).sum(axis=1))
        > 0.6
    )


def test_video_pagerank_matches_power_iteration_on_transition_matrix(spark, odd_data):
    edges = expected_job_result(odd_data, "next_video_transitions").to_pandas()
    videos = sorted({*edges.from_video_id, *edges.to_video_id})
    transitions = edges.pivot(
        index="from_video_id", columns="to_video_id", values="probability"
    )
    transitions = (
        transitions.reindex(index=videos, columns=videos).fillna(0).to_numpy(copy=True)
    )
    transitions[transitions.sum(axis=1) == 0] = 1 / len(videos)
    scores = np.full(len(videos), 1 / len(videos))
    for _ in range(20):
        scores = 0.15 / len(videos) + 0.85 * scores @ transitions
    expected = dict(zip(videos, scores, strict=True))
    assert dict(collect_tuples(video_pagerank(spark, odd_data))) == pytest.approx(
        expected, rel=1e-9
    )
