"""Admin commands for a live warehouse. Each is safe to retry after a failure."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, lit

from viewlake.maintenance.compaction import compact, get_partition_stats
from viewlake.maintenance.retention import expire_files
from viewlake.sources.literals import create_local_dataframe
from viewlake.storage.declarations import TABLE_REGISTRY
from viewlake.storage.iceberg import IcebergTable
from viewlake.storage.tables import (
    DEFAULT_MAX_SNAPSHOT_AGE_MS,
    MAX_SNAPSHOT_AGE_PROPERTY,
    Table,
    TableSpec,
)
from viewlake.storage.warehouse import Warehouse

COMMAND_HELP = {
    "create-tables": "create the declared tables that are missing",
    "list": "show every table with its numbers of columns, partitions and rows",
    "describe": "show a table's location, schema, partitioning and properties",
    "compact": "rewrite a table's small files into files near its target size",
    "expire-snapshots": "expire what is older than a table's maximum snapshot age",
}
TABLE_COMMANDS = ("describe", "compact", "expire-snapshots")

_LISTING_SCHEMA = """
    table_namespace string, table_name string, column_count int, partition_column string,
    partition_count bigint, row_count bigint, snapshot_count bigint"""


def run_command(
    warehouse: Warehouse,
    command: str,
    table_name: str | None = None,
    *,
    registry: Sequence[TableSpec] = TABLE_REGISTRY,
    clock: datetime | None = None,
) -> DataFrame:
    """Run one admin command and return its report."""
    if command in TABLE_COMMANDS and table_name is None:
        raise ValueError(f"{command} needs a table name")
    match command:
        case "create-tables":
            return create_tables(warehouse, registry)
        case "list":
            return list_tables(warehouse)
        case "describe":
            return describe_table(warehouse.table(table_name))
        case "compact":
            return compact_table(warehouse.table(table_name))
        case "expire-snapshots":
            return expire_table_snapshots(warehouse.table(table_name), clock)
    raise ValueError(
        f"unknown command {command!r}; expected one of {', '.join(COMMAND_HELP)}"
    )


def create_tables(
    warehouse: Warehouse, registry: Sequence[TableSpec] = TABLE_REGISTRY
) -> DataFrame:
    """Create each declared table if it does not exist, and return every declared table's location."""
    tables = [(spec.name, warehouse.create(spec).location) for spec in registry]
    return create_local_dataframe(
        warehouse.spark, tables, "table_ref string, table_location string"
    )


def list_tables(warehouse: Warehouse) -> DataFrame:
    """Return one row per table, with its column, partition, row and snapshot counts."""
    summaries = [
        _summarize_table(name, warehouse.table(name))
        for name in warehouse.table_names()
    ]
    return reduce(
        DataFrame.union,
        summaries,
        create_local_dataframe(warehouse.spark, [], _LISTING_SCHEMA),
    )


def describe_table(table: Table) -> DataFrame:
    """Return location, columns, partitioning, properties and snapshots as ``kind, item, detail``."""
    rows = [("location", table.name, table.location)]
    for name, data_type in table.read().dtypes:
        rows.append(
            (
                "partition" if name == table.partition_column else "column",
                name,
                data_type,
            )
        )
    rows += [("property", key, value) for key, value in table.properties().items()]
    if (snapshot_count := table.snapshot_count()) is not None:
        rows.append(("snapshots", table.name, str(snapshot_count)))
    return create_local_dataframe(
        table.spark, rows, "kind string, item string, detail string"
    )


def compact_table(table: Table) -> DataFrame:
    """Compact a table's small files and report the resulting file layout."""
    if isinstance(table, IcebergTable):
        return table.compact()
    compact(table)
    return get_partition_stats(table)


def expire_table_snapshots(table: Table, clock: datetime | None = None) -> DataFrame:
    """Expire snapshots or superseded files older than the table's maximum snapshot age.

    Iceberg tables expire their snapshots. Parquet tables have none, so the report lists the files
    that rewrites superseded before the cutoff (:func:`expire_files`).
    """
    max_age_ms = table.number_property(
        MAX_SNAPSHOT_AGE_PROPERTY, DEFAULT_MAX_SNAPSHOT_AGE_MS
    )
    cutoff = (clock or datetime.now(UTC)) - timedelta(milliseconds=max_age_ms)
    if isinstance(table, IcebergTable):
        return table.expire_snapshots(cutoff)
    return expire_files(table, cutoff)


def _summarize_table(name: str, table: Table) -> DataFrame:
    namespace, _, table_name = name.rpartition(".")
    df = table.read()
    partition_count = (
        count_distinct(table.partition_column) if table.partition_column else lit(0)
    )
    return df.agg(
        lit(namespace),
        lit(table_name),
        lit(len(df.columns)),
        lit(table.partition_column),
        partition_count,
        count("*"),
        lit(table.snapshot_count()),
    )
