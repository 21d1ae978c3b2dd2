"""Video change history: versions, out-of-order updates, upload status transitions and as-of joins.

These jobs scan each video's changes in order. They first checkpoint the columns they need, because
detecting and splitting hot keys rereads the rows and would otherwise parse them again.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    greatest,
    lit,
    struct,
    when,
)

from viewlake.functions.times import (
    ZONED_TIMESTAMP_PATTERN,
    parse_timestamp_sql,
    seconds_between,
)
from viewlake.messages.video import DELETE, UPSERT, is_upsert
from viewlake.operators.ordered import (
    Scan,
    following,
    previous,
    running_max,
    running_sum,
    scan_in_order,
)
from viewlake.sources.logs import POSITION_COLUMNS
from viewlake.storage.scratch import checkpoint_dataframe
from viewlake.storage.tables import TableSpec
from viewlake.videos.state import LOG_ORDER, union_documents_with_changes

VIDEO_VERSIONS = TableSpec(
    "search.video_versions",
    """video_id string, version_no bigint, title string, description string,
    duration_seconds bigint, size_bytes bigint, upload_status string,
    valid_from timestamp, valid_to timestamp, ended_by string, is_current boolean""",
)

DELETED_STATUS = "(deleted)"

_VERSIONED_FIELDS = [
    "title",
    "description",
    "duration_seconds",
    "size_bytes",
    "upload_status",
]
_LOOKUP_FIELDS = ["title", "size_bytes", "upload_status"]


def build_version_history(documents: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with each version's validity period and the operation that ended it."""
    valid_from = coalesce("broker_ts", "indexed_at").alias("valid_from")
    changelog = union_documents_with_changes(documents, changes)
    scanned = _scan_in_log_order(
        changelog.select("video_id", *LOG_ORDER, "op", *_VERSIONED_FIELDS, valid_from),
        version_no=running_sum(is_upsert().cast("bigint")),
        successor=following(struct("valid_from", "op")),
    )
    return scanned.filter(is_upsert()).select(
        "video_id",
        "version_no",
        *_VERSIONED_FIELDS,
        "valid_from",
        col("successor.valid_from").alias("valid_to"),
        col("successor.op").alias("ended_by"),
        col("successor").isNull().alias("is_current"),
    )


def find_stale_overwrites(changes: DataFrame) -> DataFrame:
    """Find upserts whose ``updated_at`` is older than that of an earlier upsert in the log."""
    updated_ts = expr(parse_timestamp_sql("updated_at", ZONED_TIMESTAMP_PATTERN)).alias(
        "updated_ts"
    )
    scanned = _scan_in_log_order(
        changes.select("video_id", *LOG_ORDER, updated_ts),
        newest_seen_ts=running_max(col("updated_ts")),
        next_offset=following(col("log_offset")),
    )
    return scanned.filter(col("updated_ts") < col("newest_seen_ts")).select(
        *POSITION_COLUMNS,
        "video_id",
        "updated_ts",
        "newest_seen_ts",
        col("next_offset").isNull().alias("still_current"),
    )


def summarize_status_transitions(changes: DataFrame) -> DataFrame:
    """Count upload status transitions and summarize the time spent in the previous status."""
    status = (
        when(is_upsert(), col("upload_status"))
        .otherwise(DELETED_STATUS)
        .alias("status")
    )
    statuses = changes.select("video_id", *LOG_ORDER, "broker_ts", status).filter(
        "status != ''"
    )
    run_starts = (
        _scan_in_log_order(statuses, status_before=previous(col("status")))
        .filter(~col("status").eqNullSafe(col("status_before")))
        .drop("status_before")
    )
    status_runs = _scan_in_log_order(
        run_starts, run_before=previous(struct("status", "broker_ts"))
    )
    wait_seconds = greatest(
        seconds_between("run_before.broker_ts", "broker_ts"), lit(0.0)
    )
    return (
        status_runs.filter(col("run_before").isNotNull())
        .withColumns(
            {"from_status": col("run_before.status"), "to_status": col("status")}
        )
        .groupBy("from_status", "to_status")
        .agg(
            count("*").alias("transitions"),
            count_distinct("video_id").alias("videos"),
            avg(wait_seconds).alias("mean_wait_seconds"),
            F.max(wait_seconds).alias("max_wait_seconds"),
        )
    )


def join_videos_as_of_watch_time(
    events: DataFrame, documents: DataFrame, changes: DataFrame
) -> DataFrame:
    """Join each watch event to its video's document as of ``event_ts``.

    Changes and watch events are unioned into one timeline per video, and the change with the greatest
    log position so far is forward-filled. This avoids joining each watch event to every change.
    """
    versions = union_documents_with_changes(documents, changes).select(
        "video_id",
        col("broker_ts").alias("event_ts"),
        lit(False).alias("is_watch"),
        *POSITION_COLUMNS,
        struct(*LOG_ORDER, "op", *_LOOKUP_FIELDS).alias("version"),
    )
    watches = events.select(
        "video_id", "event_ts", lit(True).alias("is_watch"), *POSITION_COLUMNS
    )
    scanned = scan_in_order(
        checkpoint_dataframe(versions.unionByName(watches, allowMissingColumns=True)),
        keys=["video_id"],
        order=["event_ts", "is_watch", *POSITION_COLUMNS],
        scans={"held": running_max(col("version"))},
    )
    op = col("held.op")
    state = (
        when(op == UPSERT, "live").when(op == DELETE, "deleted").otherwise("unknown")
    )
    return scanned.filter("is_watch").select(
        *POSITION_COLUMNS,
        "video_id",
        "event_ts",
        state.alias("video_state"),
        *(f"held.{name}" for name in _LOOKUP_FIELDS),
    )


def _scan_in_log_order(changes: DataFrame, **scans: Scan) -> DataFrame:
    return scan_in_order(checkpoint_dataframe(changes), ["video_id"], LOG_ORDER, scans)
