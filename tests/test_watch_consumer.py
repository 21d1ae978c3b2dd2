"""Tests for the watch consumer and related batch loads, including restarts and crash recovery."""

import time
from datetime import timedelta
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import PySparkException, StreamingQueryException

from tests.samples import (
    ABSENT,
    NOW,
    SENT_AT,
    MessageArchive,
    make_event_row,
    make_events_df,
    make_log_df,
    watch_message,
)
from tests.support import (
    Crash,
    assert_same_rows,
    crash_after_call,
    sql_tuples,
    collect_tuples,
)
from viewlake.history.loading import backfill, redrive
from viewlake.history.rollup import Rollup
from viewlake.maintenance.compaction import compact
from viewlake.messages.delivery import BatchDelivery
from viewlake.messages.watch import parse_watch_events
from viewlake.plans.ingestion import bounded_micro_batches
from viewlake.plans.statements import load_statement
from viewlake.sources.literals import create_local_dataframe
from viewlake.sources.logs import from_kafka_records, stream_backlog
from viewlake.storage.files import Folder
from viewlake.storage.parquet import ParquetTable
from viewlake.storage.tables import MissingTableError
from viewlake.streaming.batches import stop_after_batch
from viewlake.streaming.watch_ingest import (
    ingest_watch_events,
    ingest_deduplicated_watch_events,
)


@pytest.fixture
def inbox(spark, tmp_path):
    return MessageArchive(spark, tmp_path / "inbox")


@pytest.fixture
def start(inbox, warehouse, history, quarantine):
    def start_consumer(consumer=ingest_watch_events, group="writer", **options):
        checkpoint = warehouse.checkpoint(group)
        return consumer(inbox.stream(), history, quarantine, checkpoint, NOW, **options)

    return start_consumer


def read_user_ids(table):
    return [user_id for (user_id,) in collect_tuples(table.read(), "user_id")]


def test_missing_table_raises_before_stream_starts(spark, start, history):
    spark.sql(f"DROP TABLE {history.name}")
    with pytest.raises(MissingTableError):
        start()


def test_batch_without_valid_messages_writes_no_history_files(
    start, inbox, history, quarantine
):
    inbox.send(b"not-json", watch_message(version="0.9"))
    start().awaitTermination()
    assert not list(Path(history.location.removeprefix("file:")).rglob("*.parquet"))
    assert collect_tuples(quarantine.read(), "log_offset", "reason", "msg_value") == [
        (0, "malformed", b"not-json"),
        (1, "bad_version", watch_message(version="0.9")),
    ]


def test_optional_key_is_added_to_schema_before_stream_starts(start, inbox, history):
    inbox.send(watch_message(version="1.1", device="tv"))
    start(versions=["1.0", "1.1"], optional_keys=["device"]).awaitTermination()
    assert collect_tuples(history.read(), "device") == [("tv",)]


def test_each_consumer_group_resumes_from_its_own_checkpoint(start, inbox, history):
    inbox.send(watch_message(user_id="first"))
    start().awaitTermination()
    inbox.send(watch_message(user_id="second"))
    start().awaitTermination()
    assert read_user_ids(history) == ["first", "second"]
    start(group="newcomer").awaitTermination()
    assert read_user_ids(history) == ["first", "first", "second", "second"]


def test_failed_write_does_not_advance_checkpoint(start, inbox, history):
    inbox.send(watch_message())
    with mock.patch.object(ParquetTable, "append", side_effect=Crash):
        with pytest.raises(StreamingQueryException):
            start().awaitTermination()
    start().awaitTermination()
    assert read_user_ids(history) == ["u1"]


@pytest.mark.parametrize(
    ("consumer", "copies"),
    [(ingest_watch_events, 3), (ingest_deduplicated_watch_events, 1)],
)
def test_crash_before_checkpoint_causes_no_data_loss(
    start, inbox, history, quarantine, consumer, copies
):
    inbox.send(watch_message(session_id=None), b"not-json")
    with crash_after_call(BatchDelivery, "deliver"), pytest.raises(
        StreamingQueryException
    ):
        start(consumer).awaitTermination()
    inbox.send(watch_message(session_id=None, timestamp="2024-01-15T11:30+01:00"))
    start(consumer).awaitTermination()
    assert read_user_ids(history) == ["u1"] * copies
    assert quarantine.read().count() == 1


def test_extreme_timestamps_are_partitioned_by_day(start, inbox, history):
    timestamps = ["0001-01-01T00:00+05:00", "1582-10-10", "9999-12-31T23:59-05:00"]
    for user_id in ("first", "second"):
        inbox.send(
            *(
                watch_message(timestamp=ts, user_id=user)
                for ts in timestamps
                for user in ("both", user_id)
            )
        )
        start(ingest_deduplicated_watch_events).awaitTermination()
    compact(history)
    daily_counts_df = history.read().groupBy(history.partition_name()).count()
    assert collect_tuples(daily_counts_df) == [
        ("+10000-01-01", 3),
        ("0000-12-31", 3),
        ("1582-10-10", 3),
    ]
    assert len(history.read().inputFiles()) == 3


def test_corrupt_source_file_fails_stream(start, inbox):
    (inbox.folder / "cut-off.parquet").write_bytes(b"PAR1, corrupted on purpose")
    with pytest.raises(StreamingQueryException):
        start().awaitTermination()


def test_running_consumer_ingests_new_messages_and_stops_gracefully(
    start, inbox, history
):
    query = start(interval="100 milliseconds")
    inbox.send(watch_message())
    while not query.status["isDataAvailable"]:
        time.sleep(0.01)
    stop_after_batch(query)
    assert read_user_ids(history) == ["u1"]
    start().awaitTermination()
    assert read_user_ids(history) == ["u1"]


def test_backlog_micro_batches_respect_max_rows(spark, odd_data):
    progress_df = bounded_micro_batches(spark, odd_data, max_rows=250)
    expected_sql = f"""
        SELECT log_partition, count(*), count(*) - count(reason), max(log_offset) + 1
        FROM watch_log LEFT JOIN ({load_statement("watch_rejects")}) USING (log_partition, log_offset)
        GROUP BY 1"""
    assert collect_tuples(progress_df.drop("batches", "largest_batch")) == sql_tuples(
        odd_data, expected_sql
    )
    ((batch_count, max_batch_size),) = set(
        collect_tuples(progress_df, "batches", "largest_batch")
    )
    assert batch_count >= 3 and 0 < max_batch_size <= 250


def test_backlog_segmentation_reruns_after_failure(
    spark, warehouse, history, quarantine
):
    backlog_df = make_log_df(spark, [watch_message()] * 3)
    segments_dir = warehouse.folder("segments")
    with pytest.raises(PySparkException):
        stream_backlog(
            backlog_df.repartition(2).selectExpr("*", "1 div log_offset"),
            segments_dir,
            10,
        )
    for _ in range(2):
        messages_df = stream_backlog(backlog_df, segments_dir, 10)
        checkpoint = warehouse.checkpoint("writer")
        ingest_watch_events(
            messages_df, history, quarantine, checkpoint
        ).awaitTermination()
        assert read_user_ids(history) == ["u1"] * 3


def test_kafka_records_map_to_message_schema(spark):
    kafka_schema = """key binary, value binary, topic string, partition int, offset bigint,
        timestamp timestamp, timestampType int"""
    kafka_df = create_local_dataframe(
        spark, [(None, watch_message(), "topic", 0, 0, SENT_AT, 0)], kafka_schema
    )
    assert_same_rows(
        from_kafka_records(kafka_df), make_log_df(spark, [watch_message()])
    )


def test_redrive_recovers_each_message_once(spark, history, quarantine):
    messages_df = make_log_df(
        spark,
        [
            watch_message(version="1.1", device="tv"),
            watch_message(version="1.1", user_id=""),
        ],
    )
    for _ in range(2):
        backfill(messages_df, history, quarantine, NOW)
    for expected_count in (1, 0):
        assert (
            redrive(quarantine, history, ["1.0", "1.1"], ["device"], NOW).count()
            == expected_count
        )
        assert collect_tuples(history.read(), "device") == [("tv",)]
        assert collect_tuples(quarantine.read(), "log_offset", "reason") == [
            (1, "missing_key")
        ]


@pytest.mark.parametrize(
    "last_step",
    [(Folder, "touch"), (ParquetTable, "append"), (ParquetTable, "_write_version")],
)
def test_redrive_resumes_after_crash_without_adding_duplicates(
    spark, history, quarantine, last_step
):
    same_event_messages = [
        watch_message(),
        watch_message(version="1.1"),
        watch_message(version="1.1"),
        watch_message(version="1.1", device="tv"),
    ]
    backfill(make_log_df(spark, same_event_messages), history, quarantine, NOW)
    with crash_after_call(*last_step), pytest.raises(Crash):
        redrive(quarantine, history, ["1.0", "1.1"], ["device"], NOW)
    new_messages_df = make_log_df(
        spark, [*same_event_messages, watch_message(version="1.1", device="car")]
    ).filter("log_offset = 4")
    backfill(new_messages_df, history, quarantine, NOW)

    recovered_df = redrive(
        quarantine, history, ["1.0", "1.1"], ["device"], NOW + timedelta(days=1)
    )
    assert recovered_df.count() == 4 and quarantine.read().isEmpty()
    assert collect_tuples(history.read(), "device") == [
        ("car",),
        ("tv",),
        (None,),
        (None,),
        (None,),
    ]


@pytest.mark.parametrize("crashes", [False, True])
def test_rollup_merge_is_idempotent(spark, warehouse, crashes):
    rollup = Rollup.create(warehouse)
    rollup.build(
        make_events_df(
            spark, [make_event_row("2024-01-14"), make_event_row("2024-01-15")]
        )
    )
    files_before = set(rollup.summary.stored.read().inputFiles())
    messages_df = make_log_df(
        spark,
        [
            watch_message(),
            watch_message(),
            watch_message(user_id="u2"),
            watch_message(timestamp=ABSENT),
        ],
    )

    if crashes:
        with crash_after_call(ParquetTable, "append"), pytest.raises(Crash):
            rollup.merge(parse_watch_events(messages_df, NOW))
    for elapsed_days in (crashes, 2):
        rollup.merge(
            parse_watch_events(messages_df, NOW + timedelta(days=elapsed_days))
        )
        daily_metrics = collect_tuples(
            rollup.summary.read().selectExpr("day(event_day)", "events", "viewers")
        )
        assert daily_metrics == [(1, 1, 1), (14, 1, 1), (15, 4, 2)]
    new_files = set(rollup.summary.stored.read().inputFiles()) ^ files_before
    assert len(new_files) == 2 and not new_files & files_before
