"""Snapshot maintenance jobs: expiry, per-commit changes, time travel and ancestry."""

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    struct,
    unix_micros,
    when,
)

from viewlake.functions.numbers import sum_or_zero
from viewlake.functions.times import timestamp_literal, now
from viewlake.maintenance.inventory import get_current_snapshots, number_property
from viewlake.operators.graph import trace_to_roots
from viewlake.operators.ranking import first_per_key
from viewlake.operators.skew import skew_join
from viewlake.session import run_concurrently
from viewlake.sources.datasets import SCHEMAS
from viewlake.storage.scratch import stage_as_parquet
from viewlake.storage.tables import (
    DEFAULT_MAX_SNAPSHOT_AGE_MS,
    MAX_SNAPSHOT_AGE_PROPERTY,
    TableSpec,
)
from viewlake.storage.warehouse import Warehouse

REMAINING_SNAPSHOTS = TableSpec(
    "maintenance.remaining_snapshots", SCHEMAS["table_snapshots"]
)
REMAINING_FILES = TableSpec("maintenance.remaining_files", SCHEMAS["snapshot_files"])
FREED_FILES = TableSpec(
    "maintenance.freed_files",
    """file_path string, table_ref string, size_bytes bigint, expired_snapshots bigint,
    last_listed_at timestamp""",
)


@dataclass(frozen=True)
class WarehouseMetadata:
    """A warehouse's tables, their snapshots, and the data files each snapshot references."""

    tables: DataFrame
    snapshots: DataFrame
    files: DataFrame


def find_expired_snapshots(
    metadata: WarehouseMetadata,
    clock: datetime | None = None,
    table_ref: str | None = None,
) -> DataFrame:
    """Return snapshots older than their table's maximum age, optionally for a single table.

    Current snapshots and snapshots of unknown tables never expire.
    """
    tables = metadata.tables
    if table_ref is not None:
        tables = tables.filter(col("table_ref") == table_ref)
    configured_age_ms = number_property(MAX_SNAPSHOT_AGE_PROPERTY)
    max_age_ms = coalesce(configured_age_ms, lit(DEFAULT_MAX_SNAPSHOT_AGE_MS)).alias(
        "max_age_ms"
    )
    retention_policies = tables.select("table_ref", "current_snapshot_id", max_age_ms)
    age_micros = unix_micros(now(clock)) - unix_micros("committed_at")
    return (
        metadata.snapshots.join(retention_policies, "table_ref")
        .filter(age_micros > col("max_age_ms") * 1000)
        .filter(~col("snapshot_id").eqNullSafe(col("current_snapshot_id")))
        .select("snapshot_id", "table_ref", "committed_at", "max_age_ms")
    )


def find_reclaimable_files(files: DataFrame, expired: DataFrame) -> DataFrame:
    """Return files referenced only by expired snapshots, checking references from all tables."""
    return (
        files.join(expired, "snapshot_id", "left")
        .groupBy("file_path")
        .agg(
            F.min("table_ref").alias("table_ref"),
            F.max("size_bytes").alias("size_bytes"),
            count("table_ref").alias("expired_snapshots"),
            F.max("committed_at").alias("last_listed_at"),
            count("*").alias("listings"),
        )
        .filter(col("expired_snapshots") == col("listings"))
        .drop("listings")
    )


def run_snapshot_expiry(
    metadata: WarehouseMetadata,
    output: Warehouse,
    clock: datetime | None = None,
    table_ref: str | None = None,
) -> DataFrame:
    """Write retained snapshots, their file lists and reclaimable files to tables in ``output``.

    Returns the expired snapshots with their file counts. The input is not modified.
    """
    expired = stage_as_parquet(find_expired_snapshots(metadata, clock, table_ref))
    outputs = [
        (
            REMAINING_SNAPSHOTS,
            metadata.snapshots.join(expired, "snapshot_id", "left_anti"),
        ),
        (REMAINING_FILES, metadata.files.join(expired, "snapshot_id", "left_anti")),
        (FREED_FILES, find_reclaimable_files(metadata.files, expired)),
    ]
    writes = [partial(output.create(spec).replace, df) for spec, df in outputs]
    run_concurrently(output.spark, *writes)
    file_counts = metadata.files.groupBy("snapshot_id").agg(
        count("*").alias("listed_files")
    )
    return expired.join(file_counts, "snapshot_id", "left").fillna({"listed_files": 0})


def compute_commit_changes(snapshots: DataFrame, files: DataFrame) -> DataFrame:
    """Count the files, rows and bytes each commit added and removed relative to its parent.

    Removals are computed as the parent's total minus what the commit retained. This avoids
    replicating a parent's file list for each of its children.
    """
    metrics = {
        "files": lit(1),
        "records": col("record_count"),
        "bytes": col("size_bytes"),
    }
    file_metrics = struct(*(value.alias(name) for name, value in metrics.items()))
    parent_key = col("snapshot_id").alias("parent_id")
    added = when(col("in_parent").isNull(), col("own"))

    commit_diffs = (
        files.select("snapshot_id", "file_path", file_metrics.alias("own"))
        .join(snapshots.select("snapshot_id", "parent_id"), "snapshot_id")
        .join(
            files.select(parent_key, "file_path", file_metrics.alias("in_parent")),
            ["parent_id", "file_path"],
            "left",
        )
        .groupBy("snapshot_id")
        .agg(
            *(sum_or_zero(added[name]).alias(f"{name}_added") for name in metrics),
            *(
                sum_or_zero(col("in_parent")[name]).alias(f"{name}_kept")
                for name in metrics
            ),
        )
    )
    parent_totals = files.groupBy(parent_key).agg(
        *(F.sum(value).alias(f"{name}_before") for name, value in metrics.items())
    )
    parents = snapshots.select(parent_key, lit(True).alias("has_parent"))
    removed = {name: col(f"{name}_before") - col(f"{name}_kept") for name in metrics}
    return (
        skew_join(
            snapshots,
            parents.join(parent_totals, "parent_id", "left"),
            "parent_id",
            "left",
        )
        .filter(col("parent_id").isNull() | col("has_parent"))
        .join(commit_diffs, "snapshot_id", "left")
        .fillna(0)
        .select(
            "snapshot_id",
            "table_ref",
            "commit_kind",
            *(f"{name}_added" for name in metrics),
            *(value.alias(f"{name}_removed") for name, value in removed.items()),
        )
    )


def get_files_as_of(metadata: WarehouseMetadata, as_of: datetime) -> DataFrame:
    """Return the files in each table's latest snapshot at ``as_of``, flagging those still live."""
    committed = metadata.snapshots.filter(
        col("committed_at") <= timestamp_literal(as_of)
    )
    newest_first = [desc("committed_at"), desc("snapshot_id")]
    latest = first_per_key(committed, ["table_ref"], newest_first)
    as_of_snapshots = latest.join(metadata.tables, "table_ref", "left_semi")
    live_files = metadata.files.join(
        get_current_snapshots(metadata.tables), "snapshot_id"
    ).select("table_ref", "file_path", lit(True).alias("still_live"))
    return (
        metadata.files.join(
            as_of_snapshots.select("table_ref", "snapshot_id"), "snapshot_id"
        )
        .select(
            "table_ref", "file_path", "snapshot_id", "partition_day", "record_count"
        )
        .join(live_files, ["table_ref", "file_path"], "left")
        .fillna({"still_live": False})
    )


def trace_snapshot_ancestry(tables: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return each snapshot's root and depth, and whether it is in its table's current lineage.

    A snapshot is treated as a root if its parent is missing or belongs to another table.
    """
    node = col("snapshot_id")
    parents = snapshots.select(
        "table_ref", node.alias("parent_id"), node.alias("parent")
    )
    current = get_current_snapshots(tables, lit(True).alias("marked"))
    nodes = (
        snapshots.join(parents, ["table_ref", "parent_id"], "left")
        .join(current, ["table_ref", "snapshot_id"], "left")
        .select(
            node.alias("node"), "parent", coalesce("marked", lit(False)).alias("marked")
        )
    )
    ancestry = trace_to_roots(nodes).toDF(
        "snapshot_id", "root_id", "depth", "on_current_line"
    )
    return snapshots.select("snapshot_id", "table_ref").join(ancestry, "snapshot_id")
