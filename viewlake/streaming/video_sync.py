"""Consumers that turn video create, update and delete messages into documents or bulk files."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from viewlake.functions.times import now
from viewlake.messages.checks import filter_accepted, filter_rejected
from viewlake.messages.delivery import BatchDelivery
from viewlake.messages.video import validate_video_messages, is_upsert
from viewlake.storage.files import Folder
from viewlake.storage.live import LiveTable
from viewlake.storage.scratch import cached
from viewlake.storage.tables import Table
from viewlake.streaming.batches import make_compaction_hook, with_retries, start_stream
from viewlake.videos.bulk_export import MAX_FILE_BYTES, write_actions
from viewlake.videos.state import LOG_ORDER, get_latest_changes


def sync_videos(
    messages: DataFrame,
    state: LiveTable,
    quarantine: Table,
    checkpoint: str,
    clock: datetime | None = None,
    *,
    interval: str | None = None,
    counts: Table | None = None,
) -> StreamingQuery:
    """Merge valid changes into the video ``state`` table and quarantine invalid messages.

    Each batch appends one row per changed video. The table stores log positions, so the result is
    the same however batches are split, ordered or replayed. Failed merges are retried.
    Each batch records in ``counts`` how many messages were indexed, deleted and rejected.
    """
    state.stored.require()
    delivery = BatchDelivery(quarantine, counts)

    def write_batch(batch: DataFrame, batch_name: str) -> None:
        merge = with_retries(lambda changes: state.add(changes, batch_name))
        with cached(batch):
            delivery.deliver(batch, batch_name, merge, _outcome_column())

    validated = validate_video_messages(messages).withColumn("indexed_at", now(clock))
    return start_stream(
        validated, write_batch, checkpoint, interval, make_compaction_hook(state)
    )


def export_videos(
    messages: DataFrame,
    index_name: str,
    folder: str,
    export_state: LiveTable,
    quarantine: Table,
    checkpoint: str,
    clock: datetime | None = None,
    *,
    max_file_bytes: int = MAX_FILE_BYTES,
    interval: str | None = None,
    counts: Table | None = None,
) -> StreamingQuery:
    """Write each batch's net changes as bulk files to keep a search index in sync with the log.

    Each batch gets a subfolder that appears only when complete and is never rewritten. Send the
    subfolders in name order; files within one can be sent in any order. ``export_state`` stores the
    log position of each video's last action, so superseded changes are not exported. Each batch
    records its number of index actions, delete actions and rejects in ``counts``.
    """
    export_state.stored.require()
    delivery = BatchDelivery(quarantine, counts)
    output = Folder(messages.sparkSession, folder)
    output.make()

    def make_exporter(batch_name: str) -> Callable[[DataFrame], None]:
        def export(changes: DataFrame) -> None:
            if not output.holds(batch_name):
                staging_folder = output.subfolder("_attempts").new_subfolder()
                write_actions(changes, index_name, staging_folder.path, max_file_bytes)
                staging_folder.move_to(output.subfolder(batch_name))
            export_state.add(changes.select("video_id", *LOG_ORDER), batch_name)

        return with_retries(export)

    def write_batch(batch: DataFrame, batch_name: str) -> None:
        with cached(batch):
            latest = _drop_superseded_changes(
                filter_accepted(batch), export_state, batch_name
            )
            with cached(
                latest.unionByName(filter_rejected(batch), allowMissingColumns=True)
            ) as pending:
                delivery.deliver(
                    pending, batch_name, make_exporter(batch_name), _outcome_column()
                )

    validated = validate_video_messages(messages).withColumn("indexed_at", now(clock))
    return start_stream(
        validated, write_batch, checkpoint, interval, make_compaction_hook(export_state)
    )


def _outcome_column() -> Column:
    return when(is_upsert(), "indexed").otherwise("deleted")


def _drop_superseded_changes(
    changes: DataFrame, export_state: LiveTable, batch_name: str
) -> DataFrame:
    """Return each video's latest change, unless a prior batch exported the same or a later position.

    File statistics prune files whose offsets are all below the batch's minimum. The remaining rows
    are semi-joined to the batch's videos, so a batch small enough to broadcast adds no shuffle.
    """
    min_offset = changes.agg(F.min("log_offset")).first()[0]
    prior_exports = export_state.stored.read().filter(
        (col("log_offset") >= lit(min_offset)) & ~col("batch").eqNullSafe(batch_name)
    )
    exported_positions = prior_exports.join(changes, "video_id", "left_semi").select(
        col("video_id").alias("rival_id"), struct(*LOG_ORDER).alias("at")
    )
    is_superseded = (col("video_id") == col("rival_id")) & (
        col("at") >= struct(*LOG_ORDER)
    )
    return get_latest_changes(changes).join(
        exported_positions, is_superseded, "left_anti"
    )
