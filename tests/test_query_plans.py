"""Physical plan checks for performance issues that small datasets would not reveal."""

from datetime import datetime
from unittest import mock

import pytest

from tests.samples import NOW, make_event_row, make_events_df
from tests.support import data_dir
from viewlake.history.cleanup import append_new_events
from viewlake.history.loading import read_range
from viewlake.messages.video import parse_video_changes
from viewlake.messages.watch import parse_watch_events
from viewlake.plans import audience, logs, metadata
from viewlake.session import temporary_settings
from viewlake.sources.datasets import Dataset
from viewlake.storage.parquet import ParquetTable
from viewlake.videos.state import get_latest_changes


@pytest.fixture
def plan_of(spark, capsys):
    def get_formatted_plan(df):
        with temporary_settings(spark, {"spark.sql.debug.maxToStringFields": 1000}):
            df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture
def messages(spark):
    return Dataset(spark, data_dir("sf0.001")).read("watch_log")


@pytest.mark.parametrize(
    "validate", [lambda log_df: parse_watch_events(log_df, NOW), parse_video_changes]
)
def test_validation_parses_json_once_without_shuffle_or_python_udf(
    plan_of, messages, validate
):
    plan = plan_of(validate(messages).filter("video_id = 'v1'"))
    assert plan.count("parseJson") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_offset_filter_is_pushed_down_to_log_scan(plan_of, messages):
    assert "GreaterThan(log_offset,5)" in plan_of(
        parse_watch_events(messages).filter("log_offset > 5")
    )


def test_latest_changes_applies_partial_window_limit_before_shuffle(plan_of, messages):
    plan = plan_of(get_latest_changes(parse_video_changes(messages)))
    assert "row_number(), 1, Partial" in plan


def test_range_read_prunes_day_partitions(spark, plan_of, history):
    history.append(
        make_events_df(
            spark, [make_event_row(f"2024-01-0{day}T12:00") for day in range(1, 6)]
        )
    )
    start, end = map(
        datetime.fromisoformat, ["2024-01-01T19:30-05:00", "2024-01-04T02:00+02:00"]
    )
    events_df = read_range(history, start, end)
    partitions = sorted(path.split("/")[-2] for path in events_df.inputFiles())
    assert partitions == ["event_day=2024-01-02", "event_day=2024-01-03"]
    assert "GreaterThanOrEqual(event_ts" in plan_of(events_df)


def test_duplicate_lookup_is_limited_to_batch_time_ranges(spark, plan_of, history):
    batch_df = make_events_df(
        spark, [make_event_row("2024-01-01T03:00"), make_event_row("2024-01-01T20:00")]
    )
    history.append(batch_df)
    with mock.patch.object(ParquetTable, "append") as mock_append:
        append_new_events(history, batch_df)
    assert (
        plan_of(mock_append.call_args.args[0]).count("And(GreaterThanOrEqual(event_ts")
        == 2
    )


def test_similar_audiences_does_not_recompute_video_pairs(spark, plan_of):
    assert "explode" not in plan_of(
        audience.approx_similar_audiences(spark, data_dir("sf0.001"))
    )


def test_cohort_retention_prunes_unused_columns(spark, plan_of):
    plan = plan_of(audience.cohort_retention(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<user_id:string,event_ts:timestamp>" in plan


@pytest.mark.parametrize(
    "job",
    [
        audience.approx_audience_overlap,
        audience.rolling_active_viewers,
        audience.traffic_anomalies,
        logs.consumer_lag,
        metadata.storage_by_table,
    ],
)
def test_pair_range_and_prefix_matching_use_equi_joins(spark, plan_of, job):
    plan = plan_of(job(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
