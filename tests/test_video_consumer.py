"""Tests for the video consumer and search export, including out-of-order batches and failures."""

import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random
from unittest import mock

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from tests.samples import (
    ABSENT,
    NOW,
    MessageArchive,
    make_log_df,
    make_log_rows,
    video_message,
)
from tests.support import (
    Crash,
    assert_same_rows,
    crash_after_call,
    data_dir,
    expected_job_result,
    collect_tuples,
)
from viewlake.messages.delivery import BatchDelivery
from viewlake.messages.video import parse_video_changes
from viewlake.plans.videos import stream_search_export
from viewlake.session import temporary_settings
from viewlake.sources.datasets import Dataset
from viewlake.storage import declarations
from viewlake.storage.declarations import VIDEO_COUNTS, VIDEO_QUARANTINE, VIDEO_STATE
from viewlake.storage.live import LiveTable
from viewlake.streaming import video_sync
from viewlake.streaming.batches import COMPACTION_BATCHES_SETTING, with_retries
from viewlake.videos.bulk_export import export_changes, replay_batches
from viewlake.videos.state import (
    REBUILT_VIDEOS,
    get_current_documents,
    rebuild_documents,
    seed_state,
)


def delete(video_id):
    return video_message(type="video.deleted", payload={"id": video_id})


@pytest.fixture
def inbox(spark, tmp_path):
    return MessageArchive(spark, tmp_path / "inbox")


@pytest.fixture
def sync(inbox, warehouse):
    """Return a function that consumes all available messages and returns the current documents."""
    state = VIDEO_STATE.create(warehouse)
    quarantine, counts = map(warehouse.create, [VIDEO_QUARANTINE, VIDEO_COUNTS])

    def run_sync(processing_time=NOW):
        messages_df = inbox.stream()
        checkpoint = warehouse.checkpoint("writer")
        video_sync.sync_videos(
            messages_df, state, quarantine, checkpoint, processing_time, counts=counts
        ).awaitTermination()
        return get_current_documents(state)

    return run_sync


@pytest.fixture
def export(inbox, warehouse, tmp_path):
    """Return a function that exports all available messages and returns the output directory."""
    exported_positions = declarations.EXPORTED_POSITIONS.create(warehouse)
    output_dir = tmp_path / "bulk"
    tables = exported_positions, warehouse.create(declarations.EXPORT_QUARANTINE)
    counts = warehouse.create(declarations.EXPORT_COUNTS)
    checkpoint = warehouse.checkpoint("bulk")

    def run_export():
        video_sync.export_videos(
            inbox.stream(),
            "clips",
            str(output_dir),
            *tables,
            checkpoint,
            NOW,
            counts=counts,
        ).awaitTermination()
        return output_dir

    return run_export


@pytest.mark.parametrize("step", [1, -1], ids=["in order", "in reverse"])
def test_sync_keeps_latest_change_regardless_of_batch_order(sync, inbox, step):
    older = [
        video_message(id="replaced"),
        video_message(id="gone"),
        delete("back"),
        video_message(id="kept"),
    ]
    newer = [
        video_message(id="replaced", description=ABSENT),
        delete("gone"),
        video_message(id="back"),
    ]
    newer += [video_message(id="kept", type="video.unknown"), delete("never seen")]
    for batch in [make_log_rows(older), make_log_rows(newer, first_offset=10)][::step]:
        inbox.send_rows(batch)
        documents_df = sync()
    expected = [("back", "D"), ("kept", "D"), ("replaced", "")]
    assert collect_tuples(documents_df, "video_id", "description") == expected


def test_sync_appends_changes_to_large_table_without_rewriting_files(
    spark, sync, inbox, warehouse
):
    state = VIDEO_STATE.create(warehouse)
    seed_state(
        state,
        spark.range(200_000).selectExpr("'v' || id AS video_id", "'old' AS title"),
    )
    files_before = set(state.stored.read().inputFiles())
    inbox.send(*(video_message(id=f"v{n % 100}") for n in range(300)))
    assert collect_tuples(sync().groupBy("title").count()) == [
        ("T", 100),
        ("old", 199_900),
    ]
    (new_file,) = set(state.stored.read().inputFiles()) ^ files_before
    assert spark.read.parquet(new_file).count() == 100


@pytest.mark.parametrize("last_step", [(LiveTable, "add"), (BatchDelivery, "deliver")])
def test_batch_replay_after_crash_is_idempotent(sync, inbox, warehouse, last_step):
    inbox.send(video_message(), video_message(), delete("v2"), b"not-json")
    with crash_after_call(*last_step), pytest.raises(StreamingQueryException):
        sync()
    assert collect_tuples(sync(NOW + timedelta(hours=1)), "video_id", "indexed_at") == [
        ("v1", NOW)
    ]
    assert collect_tuples(
        warehouse.table(VIDEO_QUARANTINE.name).read(), "log_offset"
    ) == [(3,)]
    counts = collect_tuples(
        warehouse.table(VIDEO_COUNTS.name).read(), "outcome", "messages"
    )
    assert counts == [("deleted", 1), ("indexed", 2), ("rejected", 1)]


def test_failed_write_retries_and_raises_after_max_attempts():
    flaky_write = mock.Mock(side_effect=[Crash, Crash, None])
    with_retries(flaky_write, attempts=3, pause=0)("rows")
    assert flaky_write.call_args_list == [mock.call("rows")] * 3
    with pytest.raises(Crash):
        with_retries(mock.Mock(side_effect=Crash), attempts=3, pause=0)("rows")


def test_rebuild_overwrites_documents_and_quarantine(spark, warehouse):
    target = warehouse.create(REBUILT_VIDEOS)
    quarantine = warehouse.create(VIDEO_QUARANTINE)
    for messages, expected_ids in [
        ([video_message(id="a")], [("a",)]),
        ([video_message(id="b")], [("b",)]),
        ([], []),
    ]:
        rebuild_documents(
            make_log_df(spark, [b"not-json", *messages]), target, quarantine, NOW
        )
        assert collect_tuples(target.read(), "video_id") == expected_ids
        assert quarantine.read().count() == 1


def read_bulk_actions(folder: Path) -> dict[str, dict | None]:
    """Read bulk files in path order and map each ID to its latest document, or None if deleted."""
    actions = {}
    for path in sorted(folder.rglob("part-*")):
        *lines, trailing_bytes = path.read_bytes().split(b"\n")
        assert trailing_bytes == b""
        records = map(json.loads, lines)
        for header in records:
            ((action, metadata),) = header.items()
            assert metadata["_index"] == "clips"
            actions[metadata["_id"]] = next(records) if action == "index" else None
    return actions


def test_bulk_files_keep_each_document_with_its_action(spark, tmp_path):
    title = 'é😀 "quoted"\r\n{"delete":{"_index":\u2028'
    messages = [
        video_message(id=f"v{n}", title=title, size_bytes=None) for n in range(9)
    ] + [delete("v0")]
    changes_df = parse_video_changes(make_log_df(spark, messages))
    output_dir = str(tmp_path / "bulk")
    export_changes(changes_df, "clips", output_dir, NOW, max_file_bytes=1500)
    with pytest.raises(AnalysisException, match="already exists"):
        export_changes(changes_df, "clips", output_dir, NOW)

    actions = read_bulk_actions(tmp_path)
    assert len(list(tmp_path.rglob("part-*"))) > 1
    assert actions.pop("v0") is None and len(actions) == 8
    for document in actions.values():
        assert (document["title"], document["size_bytes"], len(document)) == (
            title,
            None,
            8,
        )
        assert datetime.fromisoformat(document["indexed_at"]) == NOW


def test_only_single_action_files_exceed_byte_limit(spark, tmp_path):
    sizes = [*range(200), 900, 3000, 9000, 9000]
    messages = [
        video_message(id=f"v{n}", description="é" * size)
        for n, size in enumerate(sizes)
    ]
    export_changes(
        parse_video_changes(make_log_df(spark, messages)),
        "clips",
        f"{tmp_path}/bulk",
        NOW,
        8000,
    )
    file_contents = [path.read_bytes() for path in tmp_path.rglob("part-*")]
    assert [
        content.count(b"\n") for content in file_contents if len(content) > 8000
    ] == [2, 2]
    assert len(read_bulk_actions(tmp_path)) == len(sizes) > 5 * len(file_contents)


def test_exported_batch_names_sort_in_log_order(inbox, export):
    for batch in (
        [video_message(id="a"), delete("b")],
        [delete("a"), video_message(id="b"), b"not-json"],
    ):
        inbox.send(*batch)
        output_dir = export()
    actions = read_bulk_actions(output_dir)
    assert actions["a"] is None and actions["b"]["title"] == "T"


def test_stale_upsert_does_not_restore_deleted_video(inbox, export):
    for rows in (
        make_log_rows([delete("a")], first_offset=100),
        make_log_rows([video_message(id="a")], 5),
    ):
        inbox.send_rows(rows)
        output_dir = export()
    assert read_bulk_actions(output_dir) == {"a": None}


@pytest.mark.parametrize(
    "last_step",
    [(video_sync, "write_actions"), (LiveTable, "add"), (BatchDelivery, "deliver")],
)
def test_export_retry_does_not_duplicate_actions_rejects_or_counts(
    inbox, export, warehouse, last_step
):
    inbox.send(video_message(), video_message(), delete("v2"), b"not-json")
    with crash_after_call(*last_step), pytest.raises(StreamingQueryException):
        export()
    assert (
        sum(
            path.read_text().count("_index") for path in export().glob("[!_]*/*/part-*")
        )
        == 2
    )
    assert warehouse.table(declarations.EXPORT_QUARANTINE.name).read().count() == 1
    counts = collect_tuples(
        warehouse.table(declarations.EXPORT_COUNTS.name).read(), "outcome", "messages"
    )
    assert counts == [("deleted", 1), ("indexed", 1), ("rejected", 1)]


def test_replaying_export_of_out_of_order_batches_matches_synced_documents(
    spark, inbox, export, odd_data
):
    dataset = Dataset(spark, odd_data)
    messages = collect_tuples(dataset.read("video_log"))
    Random(0).shuffle(messages)
    with temporary_settings(spark, {COMPACTION_BATCHES_SETTING: 1}):
        for batch_index in range(4):
            inbox.send_rows(messages[batch_index::4])
            output_dir = export()
    replayed_df = replay_batches(dataset.read("video_index"), str(output_dir))
    assert_same_rows(
        replayed_df.drop("batch_no"), expected_job_result(odd_data, "video_sync_stream")
    )


def test_export_job(spark):
    input_dir = data_dir("sf0.01")
    replayed_df = stream_search_export(spark, input_dir)
    assert_same_rows(
        replayed_df.drop("batch_no"),
        expected_job_result(input_dir, "video_sync_stream"),
    )
    batch_timestamps = set(collect_tuples(replayed_df, "batch_no", "indexed_at"))
    assert all(
        (batch_no is None) == (indexed_at != NOW)
        for batch_no, indexed_at in batch_timestamps
    )
    assert len({batch_no for batch_no, _ in batch_timestamps} - {None}) >= 4
