"""Jobs that operate on warehouse metadata: tables, snapshots, files and storage objects."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from viewlake.maintenance import drift, inventory, object_store, snapshots
from viewlake.plans.defaults import CLOCK
from viewlake.sources.datasets import Dataset
from viewlake.storage.declarations import WATCH_HISTORY
from viewlake.storage.warehouse import Warehouse

TIME_TRAVEL_TIMESTAMP = datetime(2024, 1, 28, tzinfo=UTC)
# Commits finish in under three days, so older unreferenced files are safe to treat as orphans.
ORPHAN_CUTOFF = CLOCK - timedelta(days=3)


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every table with its column count, snapshot count and current size."""
    metadata = _metadata(spark, data_dir)
    return inventory.compute_table_sizes(
        metadata.tables, metadata.snapshots, metadata.files
    )


def describe_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe every table: location, schema, partitioning, properties and snapshot count."""
    metadata = _metadata(spark, data_dir)
    return inventory.describe_table_metadata(metadata.tables, metadata.snapshots)


def table_declaration_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each table for schema drift from the history declaration before ingesting into it."""
    return drift.detect_schema_drift(_metadata(spark, data_dir).tables, WATCH_HISTORY)


def partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row, file and byte counts per partition for each table's current snapshot."""
    metadata = _metadata(spark, data_dir)
    return inventory.compute_partition_sizes(metadata.tables, metadata.files)


def compaction_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the partitions worth compacting and the resulting reduction in file count."""
    metadata = _metadata(spark, data_dir)
    return inventory.find_compaction_candidates(metadata.tables, metadata.files)


def expire_snapshots(
    spark: SparkSession,
    data_dir: str,
    table_ref: str | None = None,
    clock: datetime = CLOCK,
    folder: str | None = None,
) -> DataFrame:
    """Expire and return the old snapshots of one or all tables, and write out the retained ones."""
    output = Warehouse.scratch(spark, folder)
    return snapshots.run_snapshot_expiry(
        _metadata(spark, data_dir), output, clock, table_ref
    )


def reclaimable_files(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Find the data files that can be deleted after snapshot expiry."""
    metadata = _metadata(spark, data_dir)
    return snapshots.find_reclaimable_files(
        metadata.files, snapshots.find_expired_snapshots(metadata, clock)
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the additions and removals in each commit."""
    metadata = _metadata(spark, data_dir)
    return snapshots.compute_commit_changes(metadata.snapshots, metadata.files)


def table_time_travel(
    spark: SparkSession, data_dir: str, moment: datetime = TIME_TRAVEL_TIMESTAMP
) -> DataFrame:
    """List each table's data files as of the given timestamp."""
    return snapshots.get_files_as_of(_metadata(spark, data_dir), moment)


def snapshot_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace snapshots to their roots and separate the current lineage from abandoned branches."""
    metadata = _metadata(spark, data_dir)
    return snapshots.trace_snapshot_ancestry(metadata.tables, metadata.snapshots)


def storage_lifecycle_plan(
    spark: SparkSession,
    data_dir: str,
    today: date = CLOCK.date(),
    limits: object_store.LifecycleThresholds = object_store.LifecycleThresholds(),
) -> DataFrame:
    """Write the lifecycle action due for each object and totals per action, and return the plan."""
    warehouse = Warehouse.scratch(spark)
    plan = warehouse.create(object_store.LIFECYCLE_PLAN)
    plan.replace(
        object_store.build_lifecycle_plan(
            _read_storage_objects(spark, data_dir), today, limits
        )
    )
    totals = warehouse.create(object_store.LIFECYCLE_TOTALS)
    totals.replace(object_store.summarize_lifecycle_plan(plan.read()))
    return plan.read()


def lifecycle_conflicts(
    spark: SparkSession, data_dir: str, until: date = CLOCK.date() + timedelta(days=30)
) -> DataFrame:
    """Find tables with live files that lifecycle rules will archive, by default within 30 days."""
    metadata = _metadata(spark, data_dir)
    objects = _read_storage_objects(spark, data_dir)
    return object_store.find_live_files_due_for_archive(
        objects, metadata.tables, metadata.files, until
    )


def orphan_files(
    spark: SparkSession, data_dir: str, before: datetime = ORPHAN_CUTOFF
) -> DataFrame:
    """Find data files that no snapshot references, left by failed commits or dropped tables."""
    metadata = _metadata(spark, data_dir)
    return object_store.find_orphan_files(
        _read_storage_objects(spark, data_dir), metadata.tables, metadata.files, before
    )


def unreadable_live_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files in current snapshots that are unreadable or do not match their metadata."""
    metadata = _metadata(spark, data_dir)
    return object_store.find_unreadable_files(
        _read_storage_objects(spark, data_dir), metadata.tables, metadata.files
    )


def storage_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down storage usage by table, retention reason and storage tier."""
    metadata = _metadata(spark, data_dir)
    return object_store.compute_usage_by_table(
        _read_storage_objects(spark, data_dir), metadata.tables, metadata.files
    )


def _metadata(spark: SparkSession, data_dir: str) -> snapshots.WarehouseMetadata:
    dataset = Dataset(spark, data_dir)
    return snapshots.WarehouseMetadata(
        dataset.read("catalog_tables"),
        dataset.read("table_snapshots"),
        dataset.read("snapshot_files"),
    )


def _read_storage_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read("storage_objects")
