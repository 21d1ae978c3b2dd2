"""Test that live tables converge regardless of batching, event order, crashes and replays."""

from contextlib import contextmanager
from functools import partial
from random import Random
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from tests.samples import NOW, MessageArchive, watch_message
from tests.support import (
    Crash,
    assert_same_rows,
    expected_job_result,
    collect_tuples,
    utc,
)
from viewlake.messages.watch import parse_watch_events
from viewlake.session import temporary_settings
from viewlake.sources.datasets import Dataset
from viewlake.sources.logs import union_logs
from viewlake.streaming import live_playbacks, live_sessions, live_totals, monitoring
from viewlake.streaming.batches import COMPACTION_BATCHES_SETTING, start_stream


@contextmanager
def crash_before_checkpoint(module):
    def start_failing_stream(stream_df, write_batch, *args):
        def write_and_crash(batch_df, batch_name):
            write_batch(batch_df, batch_name)
            raise Crash

        return start_stream(stream_df, write_and_crash, *args)

    with mock.patch.object(module, "start_stream", start_failing_stream):
        with pytest.raises(StreamingQueryException, match="Crash"):
            yield


@pytest.fixture
def data(spark, odd_data):
    return Dataset(spark, odd_data)


@pytest.fixture
def check(spark, data, warehouse, tmp_path):
    """Yield a helper that streams the shuffled watch log in three runs and checks the result.

    The second run crashes before checkpointing and is replayed. The table is compacted before
    every micro-batch.
    """

    def run_and_verify(job_name, module, start_query, read_result):
        messages = collect_tuples(data.read("watch_log"))
        archive = MessageArchive(spark, tmp_path / "inbox")
        Random(0).shuffle(messages)
        checkpoint = warehouse.checkpoint("live")
        for run in range(3):
            archive.send_rows(messages[run::3])
            if run == 1:
                with crash_before_checkpoint(module):
                    start_query(archive.stream(), checkpoint).awaitTermination()
            start_query(archive.stream(), checkpoint).awaitTermination()
        expected = expected_job_result(data.folder, job_name)
        assert_same_rows(read_result().select(expected.column_names), expected)

    with temporary_settings(spark, {COMPACTION_BATCHES_SETTING: 1}):
        yield run_and_verify


def make_event_stream_starter(track_fn, *tables):
    return lambda messages, checkpoint: track_fn(
        parse_watch_events(messages, NOW), *tables, checkpoint
    )


def test_video_windows(check, warehouse):
    table = live_totals.VIDEO_WINDOWS.create(warehouse)
    start_query = make_event_stream_starter(live_totals.track_video_windows, table)
    check("stream_video_windows", live_totals, start_query, table.read)


def test_length_bands(check, warehouse, data):
    table = live_totals.LENGTH_BAND_TOTALS.create(warehouse)
    start_query = make_event_stream_starter(
        live_totals.track_length_bands, data.read("video_index"), table
    )
    check("stream_enriched_watches", live_totals, start_query, table.read)


def test_viewer_profiles(check, warehouse, data):
    table = live_totals.VIEWER_PROFILES.create(warehouse)
    live_totals.seed_viewer_profiles(table, data.read("watch_history"))
    start_query = make_event_stream_starter(live_totals.track_viewer_profiles, table)
    check("stream_viewer_state", live_totals, start_query, table.read)


def test_viewing_sessions(check, warehouse):
    table = live_sessions.VIEWING_SESSIONS.create(warehouse)
    start_query = make_event_stream_starter(live_sessions.track_viewing_sessions, table)
    check("stream_viewing_sessions", live_sessions, start_query, table.read)


def test_playbacks(check, warehouse):
    table = live_playbacks.PLAYBACKS.create(warehouse)
    start_query = make_event_stream_starter(live_playbacks.track_playbacks, table)
    read_result = partial(live_playbacks.get_current_playbacks, table)
    check("stream_playback_join", live_playbacks, start_query, read_result)


def test_reject_alerts(check, warehouse):
    table = monitoring.REJECT_ALERTS.create(warehouse)

    def start_query(messages, checkpoint):
        return monitoring.track_reject_alerts(messages, table, checkpoint)

    check("stream_reject_alerts", monitoring, start_query, table.read)


def test_log_totals(check, warehouse, data):
    table = monitoring.LOG_TOTALS.create(warehouse)

    def start_query(messages, checkpoint):
        logs = union_logs(watch_log=messages, video_log=data.stream("video_log"))
        return monitoring.track_log_totals(logs, table, checkpoint)

    check("event_log_source", monitoring, start_query, table.read)


def test_outcomes(check, warehouse, data):
    table = warehouse.create(monitoring.BATCH_OUTCOMES)

    def start_query(messages, checkpoint):
        return monitoring.track_outcomes(
            messages, data.stream("video_log"), table, checkpoint
        )

    check(
        "ingest_metrics",
        monitoring,
        start_query,
        lambda: monitoring.summarize_outcomes(table.read()),
    )


def test_late_event_merges_two_sessions_across_midnight(spark, warehouse, tmp_path):
    table = live_sessions.VIEWING_SESSIONS.create(warehouse)
    archive = MessageArchive(spark, tmp_path)
    start_query = make_event_stream_starter(live_sessions.track_viewing_sessions, table)
    first_ts = "2024-01-01T23:15"
    middle_ts = "2024-01-01T23:45"
    last_ts = "2024-01-02T00:15"

    archive.send(watch_message(timestamp=first_ts), watch_message(timestamp=last_ts))
    start_query(archive.stream(), warehouse.checkpoint("live")).awaitTermination()
    assert table.read().count() == 2
    archive.send(watch_message(timestamp=middle_ts))
    start_query(archive.stream(), warehouse.checkpoint("live")).awaitTermination()
    assert collect_tuples(table.read(), "started_at", "ended_at", "events") == [
        (utc(first_ts), utc(last_ts), 3)
    ]
    table.fold(drained=True)
    assert collect_tuples(table.read(), "started_at", "ended_at", "events") == [
        (utc(first_ts), utc(last_ts), 3)
    ]
