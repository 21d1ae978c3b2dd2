"""Merge upserts and deletes into one document per video.

Conflicts are resolved by log order alone: the change with the greatest ``(log_offset,
log_partition)`` wins. An upsert replaces the whole document. A document that predates the log
is treated as an upsert with a null log position, so any change overrides it.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    col,
    concat_ws,
    desc,
    desc_nulls_last,
    lit,
    struct,
    when,
)

from viewlake.functions.times import timestamp_literal, now
from viewlake.messages.checks import filter_accepted, filter_rejected
from viewlake.messages.video import (
    DOCUMENT_FIELDS,
    UPSERT,
    validate_video_messages,
    is_upsert,
)
from viewlake.operators.ranking import first_per_key
from viewlake.session import run_concurrently
from viewlake.sources.datasets import SCHEMAS
from viewlake.sources.logs import POSITION_COLUMNS
from viewlake.storage.live import LiveTable
from viewlake.storage.parquet import ParquetTable
from viewlake.storage.scratch import checkpoint_dataframe, stage_as_parquet
from viewlake.storage.tables import TableSpec

LOG_ORDER = ["log_offset", "log_partition"]

REBUILT_VIDEOS = TableSpec(
    "search.rebuilt_videos",
    f"{SCHEMAS['video_index']}, log_partition bigint, log_offset bigint",
)
RESTORED_VIDEOS = TableSpec(
    "search.restored_videos", SCHEMAS["video_index"].replace("indexed_at", "changed_at")
)


def get_latest_changes(changes: DataFrame, *tie_breakers: Column) -> DataFrame:
    """Return each video's latest change in log order, whether an upsert or a delete."""
    descending_order = [desc_nulls_last(name) for name in LOG_ORDER]
    return first_per_key(changes, ["video_id"], [*descending_order, *tie_breakers])


def get_deleted_video_ids(changes: DataFrame) -> DataFrame:
    """Return the IDs of videos whose latest change is a delete."""
    return get_latest_changes(changes).filter(~is_upsert()).select("video_id")


def union_documents_with_changes(documents: DataFrame, changes: DataFrame) -> DataFrame:
    """Union existing documents, as upserts with a null log position, with their changes."""
    return documents.withColumn("op", lit(UPSERT)).unionByName(
        changes, allowMissingColumns=True
    )


def deduplicate_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each video's latest change, keeping the earliest ``indexed_at`` among duplicates."""
    return get_latest_changes(changes, asc("indexed_at"))


def seed_state(state: LiveTable, documents: DataFrame) -> None:
    """Initialize the state table from an index snapshot."""
    state.reset(documents.withColumn("op", lit(UPSERT)))


def get_current_documents(state: LiveTable) -> DataFrame:
    """Return the documents in the state table, excluding tombstones and internal columns."""
    return (
        state.read()
        .filter(is_upsert())
        .select("video_id", *DOCUMENT_FIELDS, "indexed_at")
    )


def rebuild_documents(
    messages: DataFrame,
    target: ParquetTable,
    quarantine: ParquetTable,
    clock: datetime | None = None,
) -> None:
    """Replay a full archived log, overwriting ``target`` with the resulting documents and
    ``quarantine`` with the invalid messages."""
    validated = stage_as_parquet(validate_video_messages(messages))
    documents = get_latest_changes(filter_accepted(validated)).filter(is_upsert())
    run_concurrently(
        messages.sparkSession,
        lambda: target.replace(documents.withColumn("indexed_at", now(clock))),
        lambda: quarantine.replace(filter_rejected(validated)),
    )


def get_documents_as_of(
    documents: DataFrame, changes: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the documents after applying the changes that reached the broker at or before ``as_of``."""
    changes_as_of = changes.filter(col("broker_ts") <= timestamp_literal(as_of))
    return (
        get_latest_changes(union_documents_with_changes(documents, changes_as_of))
        .filter(is_upsert())
        .select("video_id", *DOCUMENT_FIELDS, col("broker_ts").alias("changed_at"))
    )


def find_index_drift(documents: DataFrame, changes: DataFrame) -> DataFrame:
    """Compare an index snapshot with the change log to find missing, obsolete or stale documents."""
    snapshot = documents.select("video_id", struct(*DOCUMENT_FIELDS).alias("copy"))
    is_changed, is_blanked = {}, {}
    for name in DOCUMENT_FIELDS:
        old, new = col("copy")[name], col(name)
        is_changed[name] = ~old.eqNullSafe(new)
        is_blanked[name] = ~_is_blank(old) & _is_blank(new)

    in_snapshot = col("copy").isNotNull()
    drift = (
        when(is_upsert() & ~in_snapshot, "missing")
        .when(~is_upsert() & in_snapshot, "obsolete")
        .when(col("changed_fields") != "", "stale")
    )
    return (
        get_latest_changes(changes)
        .join(snapshot, "video_id", "left")
        .withColumn(
            "changed_fields",
            _concat_matching_field_names(is_changed, is_upsert() & in_snapshot),
        )
        .withColumn(
            "blanked_fields",
            _concat_matching_field_names(is_blanked, is_upsert() & in_snapshot),
        )
        .select("video_id", drift.alias("drift"), "changed_fields", "blanked_fields")
        .filter(col("drift").isNotNull())
    )


def find_ordering_conflicts(changes: DataFrame) -> DataFrame:
    """Find videos whose last change to arrive was overridden by an earlier one in another partition.

    Offsets order messages only within a partition, so these documents may be stale. To prevent
    this, the producer should send all of a video's changes with the same message key.
    """

    def select_with_prefix(df: DataFrame, prefix: str) -> DataFrame:
        names = [f"{prefix}_{name}" for name in ("op", "partition", "offset")]
        return df.select("video_id", "op", *POSITION_COLUMNS).toDF("video_id", *names)

    projected = checkpoint_dataframe(
        changes.select("video_id", "op", "broker_ts", *POSITION_COLUMNS)
    )
    latest = first_per_key(
        projected, ["video_id"], [desc(name) for name in ["broker_ts", *LOG_ORDER]]
    )
    return (
        select_with_prefix(get_latest_changes(projected), "deciding")
        .join(select_with_prefix(latest, "latest"), "video_id")
        .filter("deciding_partition != latest_partition")
    )


def _is_blank(value: Column) -> Column:
    return value.isNull() | (value.cast("string") == "")


def _concat_matching_field_names(
    conditions: dict[str, Column], row_filter: Column
) -> Column:
    return concat_ws(
        ",", *(when(row_filter & cond, name) for name, cond in conditions.items())
    )
