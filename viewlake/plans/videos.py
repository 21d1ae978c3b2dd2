"""Jobs that build documents from the video log, and audit, search and export them."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from viewlake.messages.audit import split_at_commit
from viewlake.messages.checks import filter_rejected
from viewlake.messages.delivery import build_quarantine_report
from viewlake.messages.video import (
    DOCUMENT_FIELDS,
    validate_video_messages,
    parse_video_changes,
)
from viewlake.messages.watch import parse_watch_events
from viewlake.plans.defaults import CLOCK, HISTORY_END, INDEX_CONSUMER_GROUP
from viewlake.sources.datasets import SCHEMAS, Dataset
from viewlake.sources.logs import stream_archive, stream_backlog
from viewlake.storage import declarations
from viewlake.storage.declarations import VIDEO_QUARANTINE, VIDEO_STATE
from viewlake.storage.live import LiveTable
from viewlake.storage.parquet import ParquetTable
from viewlake.storage.warehouse import Warehouse
from viewlake.streaming.video_sync import export_videos, sync_videos
from viewlake.videos import bulk_export, search, state, timeline

INDEX_NAME = "videos"
RESTORE_POINT = datetime(2024, 1, 25, tzinfo=UTC)
SEARCH_QUERIES = ("vlaba", "Zorvath KELUMI", "ZÉLOMÅ", "zhideth bzaveth fjemosk")


def video_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the video log into typed upserts and deletes that any keyed store can apply."""
    return parse_video_changes(Dataset(spark, data_dir).read("video_log"))


def video_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid video messages and return each one's position, reject reason and size."""
    quarantine = Warehouse.scratch(spark).create(VIDEO_QUARANTINE)
    quarantine.append(
        filter_rejected(
            validate_video_messages(Dataset(spark, data_dir).read("video_log"))
        )
    )
    return build_quarantine_report(quarantine.read())


def video_sync_stream(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = CLOCK,
    batches: int | None = None,
) -> DataFrame:
    """Stream the video log into a copy of the index and return the current documents.

    If ``batches`` is set, the log is split into at least that many micro-batches. Otherwise it is
    read file by file.
    """
    dataset = Dataset(spark, data_dir)
    warehouse, videos, quarantine = _create_index_copy(dataset)
    checkpoint = warehouse.checkpoint(INDEX_CONSUMER_GROUP)
    messages = (
        _stream_log_in_batches(dataset, warehouse, batches)
        if batches
        else dataset.stream("video_log")
    )
    sync_videos(messages, videos, quarantine, checkpoint, clock).awaitTermination()
    return state.get_current_documents(videos)


def video_sync_restart(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = CLOCK,
    downtime: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Simulate a video sync restart and return the current documents.

    The first run reads up to the index consumer group's committed offsets. The second resumes
    from the checkpoint after the remaining messages arrive.
    """
    dataset = Dataset(spark, data_dir)
    warehouse, videos, quarantine = _create_index_copy(dataset)
    input_dir = warehouse.folder("inbox")
    checkpoint = warehouse.checkpoint(INDEX_CONSUMER_GROUP)
    log_splits = split_at_commit(
        dataset.read("video_log"),
        dataset.read("consumer_commits"),
        INDEX_CONSUMER_GROUP,
    )
    for new_messages, run_time in zip(
        log_splits, [clock, clock + downtime], strict=True
    ):
        new_messages.write.parquet(input_dir, mode="append")
        messages = stream_archive(spark, input_dir)
        sync_videos(
            messages, videos, quarantine, checkpoint, run_time
        ).awaitTermination()
    return state.get_current_documents(videos)


def video_index_rebuild(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Build a new video table from the full log in one batch and return it."""
    warehouse = Warehouse.scratch(spark)
    videos = warehouse.create(state.REBUILT_VIDEOS)
    quarantine = warehouse.create(VIDEO_QUARANTINE)
    state.rebuild_documents(
        Dataset(spark, data_dir).read("video_log"), videos, quarantine, clock
    )
    return videos.read()


def video_index_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = RESTORE_POINT
) -> DataFrame:
    """Restore the documents as of the given timestamp into a separate table and return it."""
    restored = Warehouse.scratch(spark).create(state.RESTORED_VIDEOS)
    restored.replace(
        state.get_documents_as_of(*_read_index_and_changes(spark, data_dir), moment)
    )
    return restored.read()


def video_index_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the index copy with the log and list missing, obsolete or stale documents."""
    return state.find_index_drift(*_read_index_and_changes(spark, data_dir))


def video_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document version with its validity interval and return the table."""
    versions = Warehouse.scratch(spark).create(timeline.VIDEO_VERSIONS)
    versions.replace(
        timeline.build_version_history(*_read_index_and_changes(spark, data_dir))
    )
    return versions.read()


def stale_video_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the updates that arrived out of order and overwrote newer content."""
    return timeline.find_stale_overwrites(video_change_feed(spark, data_dir))


def video_order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find videos whose latest change was overridden by a change from another log partition."""
    return state.find_ordering_conflicts(video_change_feed(spark, data_dir))


def upload_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize upload status transitions and the time spent in each status."""
    return timeline.summarize_status_transitions(video_change_feed(spark, data_dir))


def watch_video_as_of_join(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Join each event in the watch log to the video version that was current at event time."""
    events = parse_watch_events(Dataset(spark, data_dir).read("watch_log"), clock)
    return timeline.join_videos_as_of_watch_time(
        events, *_read_index_and_changes(spark, data_dir)
    )


def video_text_search(
    spark: SparkSession, data_dir: str, searches: Sequence[str] = SEARCH_QUERIES
) -> DataFrame:
    """Return the top 20 documents for each keyword query."""
    return search.search(Dataset(spark, data_dir).read("video_index"), searches)


def search_index_export(
    spark: SparkSession,
    data_dir: str,
    index_name: str = INDEX_NAME,
    folder: str | None = None,
    clock: datetime = CLOCK,
) -> DataFrame:
    """Export the log's net changes as search index bulk files and return their contents."""
    folder = folder or Warehouse.scratch(spark).folder("bulk")
    bulk_export.export_changes(
        video_change_feed(spark, data_dir), index_name, folder, clock
    )
    fields = [f"document.{name}" for name in [*DOCUMENT_FIELDS, "indexed_at"]]
    exported = bulk_export.read_bulk_files(spark, folder, SCHEMAS["video_index"])
    return exported.select("video_id", "action", "index_name", *fields)


def stream_search_export(
    spark: SparkSession,
    data_dir: str,
    index_name: str = INDEX_NAME,
    folder: str | None = None,
    clock: datetime = CLOCK,
    batches: int = 4,
) -> DataFrame:
    """Export bulk files for each micro-batch of the video log and replay them onto the index."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    folder = folder or warehouse.folder("bulk")
    export_videos(
        _stream_log_in_batches(dataset, warehouse, batches),
        index_name,
        folder,
        declarations.EXPORTED_POSITIONS.create(warehouse),
        warehouse.create(declarations.EXPORT_QUARANTINE),
        warehouse.checkpoint("index-exporter"),
        clock,
        counts=warehouse.create(declarations.EXPORT_COUNTS),
    ).awaitTermination()
    return bulk_export.replay_batches(dataset.read("video_index"), folder)


def search_popularity_export(
    spark: SparkSession,
    data_dir: str,
    index_name: str = INDEX_NAME,
    folder: str | None = None,
    until: datetime = HISTORY_END,
) -> DataFrame:
    """Export each document's recent popularity metrics as bulk updates and read them back."""
    dataset = Dataset(spark, data_dir)
    folder = folder or Warehouse.scratch(spark).folder("bulk")
    metrics = search.compute_popularity(
        dataset.read("video_index"), dataset.read("watch_history"), until
    )
    bulk_export.export_updates(metrics, index_name, folder)
    schema = "doc struct<viewers bigint, popularity double>"
    return bulk_export.read_bulk_files(spark, folder, schema).select(
        "video_id", "document.doc.*"
    )


def _stream_log_in_batches(
    data: Dataset, warehouse: Warehouse, batches: int
) -> DataFrame:
    log = data.read("video_log")
    return stream_backlog(
        log, warehouse.folder("segments"), max(1, log.count() // batches)
    )


def _read_index_and_changes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return Dataset(spark, data_dir).read("video_index"), video_change_feed(
        spark, data_dir
    )


def _create_index_copy(data: Dataset) -> tuple[Warehouse, LiveTable, ParquetTable]:
    warehouse = Warehouse.scratch(data.spark)
    videos = VIDEO_STATE.create(warehouse)
    state.seed_state(videos, data.read("video_index"))
    return warehouse, videos, warehouse.create(VIDEO_QUARANTINE)
