"""Jobs over the inventory of the warehouse's versioned object store. None modifies an object.

A path may have many entries: object versions, delete markers and incomplete uploads. The current
entry is the latest non-upload entry, ordered by ``modified_at`` and then ``version_id``.
"""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    desc,
    explode_outer,
    length,
    lit,
    regexp_extract,
    size,
    split,
    substring_index,
    transform,
    when,
)

from viewlake.functions.numbers import sum_or_zero
from viewlake.functions.times import timestamp_literal, utc_day
from viewlake.maintenance.inventory import get_current_snapshots, file_aggregates
from viewlake.operators.ordered import following, scan_in_order
from viewlake.operators.ranking import first_per_key
from viewlake.operators.skew import skew_join
from viewlake.storage.tables import TableSpec

LIFECYCLE_PLAN = TableSpec(
    "maintenance.lifecycle_plan",
    """version_id string, object_path string, object_state string, age_days int, action string,
    size_bytes bigint""",
)
LIFECYCLE_TOTALS = TableSpec(
    "maintenance.lifecycle_totals", "action string, entries bigint, size_bytes bigint"
)

_ENTRY_ORDER = ["modified_at", "version_id"]
_DATA_FOLDER = "/data/"


@dataclass(frozen=True)
class LifecycleThresholds:
    """Age thresholds, in days, for the warehouse's lifecycle rules."""

    infrequent_access: int = 90
    archive: int = 365
    abort_upload: int = 7
    expire_noncurrent: int = 30


def get_current_versions(objects: DataFrame) -> DataFrame:
    """Return the current entry for each object path."""
    latest_first = [desc(name) for name in _ENTRY_ORDER]
    return first_per_key(
        objects.filter(~_is_entry_kind("upload")), ["object_path"], latest_first
    )


def build_lifecycle_plan(
    objects: DataFrame,
    today: date,
    thresholds: LifecycleThresholds = LifecycleThresholds(),
) -> DataFrame:
    """Return each entry's state, its age in that state, and the lifecycle action due, if any."""
    completed = scan_in_order(
        objects.filter(~_is_entry_kind("upload")),
        keys=["object_path"],
        order=_ENTRY_ORDER,
        scans={"replaced_at": following(col("modified_at"))},
    )
    entries = completed.unionByName(
        objects.filter(_is_entry_kind("upload")), allowMissingColumns=True
    )

    is_noncurrent = col("replaced_at").isNotNull()
    state = (
        when(_is_entry_kind("upload"), "incomplete")
        .when(is_noncurrent, "noncurrent")
        .otherwise("current")
    )
    age = datediff(lit(today), utc_day(coalesce("replaced_at", "modified_at")))
    can_transition = _is_entry_kind("version") & ~is_noncurrent
    tier = _storage_class()
    action = (
        when(_is_entry_kind("upload") & (age >= thresholds.abort_upload), "abort")
        .when(is_noncurrent & (age >= thresholds.expire_noncurrent), "expire")
        .when(
            can_transition & (age >= thresholds.archive) & (tier != "GLACIER"),
            "to_archive",
        )
        .when(
            can_transition
            & (age >= thresholds.infrequent_access)
            & (tier == "STANDARD"),
            "to_infrequent",
        )
        .otherwise("keep")
    )
    return entries.select(
        "version_id",
        "object_path",
        state.alias("object_state"),
        age.alias("age_days"),
        action.alias("action"),
        "size_bytes",
    )


def summarize_lifecycle_plan(plan: DataFrame) -> DataFrame:
    """Return the entry count and total bytes for each action in a lifecycle plan."""
    return plan.groupBy("action").agg(*_entry_aggregates())


def find_orphan_files(
    objects: DataFrame, tables: DataFrame, files: DataFrame, cutoff: datetime
) -> DataFrame:
    """Find data files modified before ``cutoff`` that no snapshot references.

    Newer files are skipped because they may belong to a commit in progress.
    """
    referenced = files.select(col("file_path").alias("object_path")).distinct()
    orphans = (
        get_current_versions(objects.filter(col("object_path").contains(_DATA_FOLDER)))
        .filter(
            _is_entry_kind("version") & (col("modified_at") < timestamp_literal(cutoff))
        )
        .join(referenced, "object_path", "left_anti")
        .withColumn("table_location", substring_index("object_path", _DATA_FOLDER, 1))
    )
    return skew_join(
        orphans, _get_location_owners(tables), "table_location", "left"
    ).select("object_path", "table_ref", "size_bytes", "modified_at")


def find_unreadable_files(
    objects: DataFrame, tables: DataFrame, files: DataFrame
) -> DataFrame:
    """Find files in current snapshots that are missing, deleted, archived or the wrong size."""
    current_objects = get_current_versions(objects).withColumnsRenamed(
        {"object_path": "file_path", "size_bytes": "stored_bytes"}
    )
    problem = (
        when(col("entry_kind").isNull(), "missing")
        .when(_is_entry_kind("delete_marker"), "deleted")
        .when(col("storage_class") == "GLACIER", "archived")
        .when(~col("stored_bytes").eqNullSafe(col("size_bytes")), "size_mismatch")
    )
    return (
        files.join(get_current_snapshots(tables), "snapshot_id")
        .join(current_objects, "file_path", "left")
        .select(
            "table_ref",
            "file_path",
            problem.alias("problem"),
            "partition_day",
            "record_count",
        )
        .filter(col("problem").isNotNull())
    )


def find_live_files_due_for_archive(
    objects: DataFrame,
    tables: DataFrame,
    files: DataFrame,
    until: date,
    thresholds: LifecycleThresholds = LifecycleThresholds(),
) -> DataFrame:
    """Summarize, per table, the files in its current snapshot due to be archived by ``until``.

    Lifecycle rules consider only age, and archived files are unreadable, so these tables will break.
    """
    due_on = date_add(utc_day("modified_at"), thresholds.archive)
    due_files = (
        get_current_versions(objects)
        .filter(
            _is_entry_kind("version")
            & (_storage_class() != "GLACIER")
            & (due_on <= until)
        )
        .select(col("object_path").alias("file_path"), due_on.alias("due_on"))
    )
    per_snapshot = files.join(due_files, "file_path").groupBy("snapshot_id")
    totals = per_snapshot.agg(*file_aggregates(), F.min("due_on").alias("first_due_on"))
    return get_current_snapshots(tables).join(totals, "snapshot_id").drop("snapshot_id")


def compute_usage_by_table(
    objects: DataFrame, tables: DataFrame, files: DataFrame
) -> DataFrame:
    """Total entries and bytes by owning table, purpose and storage class, counting each entry once.

    The owner is the table whose location is the path's deepest ancestor. Entries are pre-aggregated
    per folder, and each folder's few ancestors are equi-joined to table locations, which avoids a
    prefix match against every table.
    """
    group_keys = ["folder", "kept_for", "storage_class"]
    per_folder = (
        _with_purpose(objects, tables, files)
        .groupBy(*group_keys)
        .agg(*_entry_aggregates())
    )

    parts = split("folder", "/")
    ancestors = transform(
        F.slice(parts, 1, size(parts) - 1),
        lambda _, index: array_join(F.slice(parts, 1, index + 1), "/"),
    )
    candidates = per_folder.withColumn("table_location", explode_outer(ancestors))
    with_owners = skew_join(
        candidates, _get_location_owners(tables), "table_location", "left"
    )
    deepest_owner_first = [col("table_ref").isNull(), length("table_location").desc()]
    return (
        first_per_key(with_owners, group_keys, deepest_owner_first)
        .groupBy("table_ref", "kept_for", "storage_class")
        .agg(F.sum("entries").alias("entries"), F.sum("size_bytes").alias("size_bytes"))
    )


def _with_purpose(objects: DataFrame, tables: DataFrame, files: DataFrame) -> DataFrame:
    """Label each entry with its folder, including the trailing slash, and its retention reason."""
    current_snapshots = get_current_snapshots(tables).select(
        "snapshot_id", lit(True).alias("is_current")
    )
    referenced = (
        skew_join(files, current_snapshots.distinct(), "snapshot_id", "left")
        .groupBy(col("file_path").alias("object_path"))
        .agg(bool_or(col("is_current").isNotNull()).alias("is_live"))
    )
    paths = (
        get_current_versions(objects)
        .select("object_path", col("version_id").alias("current_version"))
        .join(referenced, "object_path", "left")
    )
    retention_reason = (
        when(_is_entry_kind("upload"), "upload")
        .when(col("version_id") != col("current_version"), "old_version")
        .when(_is_entry_kind("delete_marker"), "marker")
        .when(col("is_live"), "live")
        .when(~col("is_live"), "history")
        .otherwise("unlisted")
    )
    return skew_join(objects, paths, "object_path", "left").select(
        regexp_extract("object_path", r"(?s)\A.*/", 0).alias("folder"),
        retention_reason.alias("kept_for"),
        _storage_class().alias("storage_class"),
        "size_bytes",
    )


def _is_entry_kind(entry_kind: str) -> Column:
    return col("entry_kind") == entry_kind


def _storage_class() -> Column:
    return coalesce("storage_class", lit("STANDARD"))


def _get_location_owners(tables: DataFrame) -> DataFrame:
    return tables.groupBy("table_location").agg(F.min("table_ref").alias("table_ref"))


def _entry_aggregates() -> list[Column]:
    return [count("*").alias("entries"), sum_or_zero("size_bytes").alias("size_bytes")]
