"""Tests for running the watch and video consumers in a single application."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.samples import NOW, MessageArchive, video_message, watch_message
from tests.support import collect_tuples
from viewlake.storage import declarations
from viewlake.streaming.deployment import Deployment
from viewlake.videos.state import get_current_documents


@pytest.fixture
def deployment(warehouse, tmp_path):
    return Deployment(warehouse, f"{tmp_path}/checkpoints", "lake.views", "lake.clips")


@pytest.fixture
def inboxes(spark, tmp_path):
    return MessageArchive(spark, tmp_path / "watches"), MessageArchive(
        spark, tmp_path / "videos"
    )


def test_ingests_both_logs_records_counts_and_compacts(deployment, inboxes, warehouse):
    watch_archive, video_archive = inboxes
    for _ in range(2):
        watch_archive.send(watch_message(), b"not-json")
        video_archive.send(
            video_message(),
            video_message(type="video.deleted", id="v2"),
            video_message(id=""),
        )
        deployment.run(watch_archive.stream(), video_archive.stream(), NOW)

    def read_rows(spec, *columns):
        return collect_tuples(warehouse.table(spec.name).read(), *columns)

    assert deployment.history().read().count() == 2
    assert deployment.history().data_files().count() == 1
    assert read_rows(declarations.WATCH_QUARANTINE, "reason") == [("malformed",)] * 2
    assert read_rows(declarations.VIDEO_QUARANTINE, "reason") == [("missing_key",)] * 2
    assert read_rows(declarations.WATCH_COUNTS, "outcome")[::2] == [
        ("appended",),
        ("rejected",),
    ]
    assert read_rows(declarations.VIDEO_COUNTS, "messages") == [(1,)] * 6


def test_consumer_failure_is_reported_without_stopping_other_consumer(
    deployment, inboxes, caplog
):
    watch_archive, video_archive = inboxes
    (watch_archive.folder / "cut-off.parquet").write_bytes(
        b"PAR1, corrupted on purpose"
    )
    video_archive.send(video_message())
    with pytest.raises(StreamingQueryException):
        deployment.run(watch_archive.stream(), video_archive.stream(), NOW)
    assert "consumer history-writer failed" in caplog.text
    assert collect_tuples(get_current_documents(deployment.videos()), "video_id") == [
        ("v1",)
    ]
