"""Newline-delimited files for the bulk API of Elasticsearch and OpenSearch.

An action and its document are written as one row, so they are never split across files.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    from_json,
    get,
    lit,
    octet_length,
    regexp_extract,
    rtrim,
    spark_partition_id,
    split,
    struct,
    to_json,
    when,
)

from viewlake.functions.numbers import floor_div
from viewlake.functions.times import format_iso_timestamp, now
from viewlake.messages.video import DOCUMENT_FIELDS, is_upsert
from viewlake.operators.ranking import max_per_key
from viewlake.videos.state import get_latest_changes

# Keeps each file small enough to be sent as one bulk request.
MAX_FILE_BYTES = 10 * 1024 * 1024

_ACTION_LINE_PATTERN = r'\{"(?:index|update|delete)":\{"_index":'


def export_changes(
    changes: DataFrame,
    index_name: str,
    folder: str,
    clock: datetime | None = None,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> None:
    """Write each video's latest change as an index or delete action.

    The folder must not already exist, so that no stale actions are sent with the export.
    """
    latest_changes = get_latest_changes(changes).withColumn("indexed_at", now(clock))
    write_actions(latest_changes, index_name, folder, max_file_bytes)


def write_actions(
    changes: DataFrame, index_name: str, folder: str, max_file_bytes: int
) -> None:
    """Write bulk actions to a new folder. Expects at most one change per video, with ``indexed_at`` set."""
    document = struct(
        *DOCUMENT_FIELDS, format_iso_timestamp(col("indexed_at")).alias("indexed_at")
    )
    entry = when(
        is_upsert(), _build_bulk_entry("index", index_name, document)
    ).otherwise(_build_bulk_entry("delete", index_name))
    _write_bulk_files(changes, entry, folder, max_file_bytes)


def export_updates(
    updates: DataFrame,
    index_name: str,
    folder: str,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> None:
    """Write a partial update per ``video_id``, setting all other columns, to a new folder."""
    document = struct(struct(*updates.drop("video_id").columns).alias("doc"))
    _write_bulk_files(
        updates,
        _build_bulk_entry("update", index_name, document),
        folder,
        max_file_bytes,
    )


def replay_batches(documents: DataFrame, folder: str) -> DataFrame:
    """Return the index contents after applying a stream's bulk files to ``documents`` in batch order.

    ``batch_no`` is the last batch that wrote the document, or null if none did.
    """
    batch_no = regexp_extract("file_path", r"(\d+)/[^/]+/[^/]+$", 1).cast("bigint")
    actions = read_bulk_files(
        documents.sparkSession, folder, documents.schema.toDDL()
    ).select(
        "video_id",
        *(f"document.{name}" for name in documents.drop("video_id").columns),
        batch_no.alias("batch_no"),
        "action",
    )
    combined = documents.unionByName(actions, allowMissingColumns=True)
    latest = max_per_key(combined, ["video_id"], "batch_no")
    return latest.filter(~col("action").eqNullSafe("delete")).drop("action")


def read_bulk_files(
    spark: SparkSession, folder: str, document_schema: str
) -> DataFrame:
    """Read exported files as rows of ``video_id, action, index_name, document, file_path``.

    File sizes are bounded, so each file is read whole. This pairs each action with its document
    line without a shuffle.
    """
    entries = split(rtrim("value", lit("\n")), rf"\n(?={_ACTION_LINE_PATTERN})")
    lines = split("entry", "\n")
    header = from_json(get(lines, 0), "map<string, struct<_index string, _id string>>")
    return (
        spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
        .select(explode(entries).alias("entry"), "_metadata.file_path")
        .select(
            explode(header).alias("action", "target"),
            from_json(get(lines, 1), document_schema).alias("document"),
            "file_path",
        )
        .select(
            col("target._id").alias("video_id"),
            "action",
            col("target._index").alias("index_name"),
            "document",
            "file_path",
        )
    )


def _build_bulk_entry(
    action: str, index_name: str, document: Column | None = None
) -> Column:
    target = struct(lit(index_name).alias("_index"), col("video_id").alias("_id"))
    header = to_json(struct(target.alias(action)))
    if document is None:
        return header
    return concat_ws("\n", header, to_json(document, {"ignoreNullFields": "false"}))


def _write_bulk_files(
    df: DataFrame, entry: Column, folder: str, max_file_bytes: int
) -> None:
    """Write each file to a ``request=<name>`` subfolder. Only a single-entry file can exceed the limit.

    Each task's entries are bucketed by starting byte offset, with one file per bucket. Buckets
    reserve headroom for their last entry; an entry larger than the headroom gets its own file.
    """
    headroom = max_file_bytes // 4
    size = octet_length("entry") + 1
    window = Window.partitionBy("task").orderBy(size > headroom, "video_id")
    offset = F.sum(size).over(window.rowsBetween(Window.unboundedPreceding, 0)) - size
    bucket = when(size > headroom, -offset - 1).otherwise(
        floor_div(offset, max_file_bytes - headroom)
    )
    entries = df.select(
        "video_id", entry.alias("entry"), spark_partition_id().alias("task")
    )
    bucketed = entries.select("entry", concat_ws("_", "task", bucket).alias("request"))
    bucketed.write.partitionBy("request").text(folder)
