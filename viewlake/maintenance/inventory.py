"""Warehouse-wide metadata reports on tables, their sizes and their file layout.

``tables`` has one row per table, ``snapshots`` one per table version, and ``files`` one per data
file of each snapshot. Files are pre-aggregated per snapshot before any join, so tables with very
many files do not cause join skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    format_string,
    get,
    greatest,
    lit,
    nullif,
    row_number,
    size,
    sort_array,
    transform,
    try_divide,
    when,
)

from viewlake.functions.numbers import ceil_div
from viewlake.storage.tables import (
    DEFAULT_TARGET_FILE_BYTES,
    TARGET_FILE_BYTES_PROPERTY,
)


def number_property(key: str) -> Column:
    """Parse a table property's first value as a bigint, or null unless it is 1 to 15 digits."""
    matches = F.filter("table_properties", lambda entry: entry["prop_key"] == key)
    value = get(matches, 0)["prop_value"]
    return when(value.rlike(r"\A[0-9]{1,15}\z"), value.try_cast("bigint"))


def get_current_snapshots(tables: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select each table's ``table_ref`` and current ``snapshot_id``, plus any extra columns."""
    return tables.select(
        "table_ref", col("current_snapshot_id").alias("snapshot_id"), *extra_cols
    )


def file_aggregates() -> list[Column]:
    """Return aggregate expressions for data file count, total rows and total bytes."""
    return [
        count("*").alias("data_files"),
        F.sum("record_count").alias("record_count"),
        F.sum("size_bytes").alias("size_bytes"),
    ]


def compute_table_sizes(
    tables: DataFrame, snapshots: DataFrame, files: DataFrame
) -> DataFrame:
    """Return each table's column and snapshot counts, last commit and current snapshot size."""
    column_count = size("schema_fields").alias("column_count")
    sizes = files.groupBy("snapshot_id").agg(*file_aggregates())
    return (
        get_current_snapshots(tables, col("table_namespace"), column_count)
        .join(_summarize_commits(snapshots), "table_ref", "left")
        .join(sizes, "snapshot_id", "left")
        .drop("snapshot_id")
        .fillna(0, ["snapshot_count", "data_files", "record_count", "size_bytes"])
    )


def describe_table_metadata(tables: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Format each table's location, schema, partitioning and properties; ``?`` marks a null."""

    def format_column(field: Column) -> Column:
        required = when(field["is_required"], "!").otherwise("")
        return _format_null_safe(
            "%s:%s%s", field["field_name"], field["field_type"], required
        )

    def format_partition(field: Column) -> Column:
        sources = F.filter(
            "schema_fields", lambda column: column["field_id"] == field["source_id"]
        )
        source = get(sources, 0)["field_name"]
        return _format_null_safe(
            "%s=%s(%s)", field["field_name"], field["transform_name"], source
        )

    def format_property(entry: Column) -> Column:
        return _format_null_safe("%s=%s", entry["prop_key"], entry["prop_value"])

    properties = sort_array(transform("table_properties", format_property))
    return tables.join(_summarize_commits(snapshots), "table_ref", "left").select(
        "table_ref",
        "table_location",
        concat_ws(",", transform("schema_fields", format_column)).alias("schema_text"),
        concat_ws(",", transform("partition_fields", format_partition)).alias(
            "partition_text"
        ),
        concat_ws(",", properties).alias("properties_text"),
        coalesce("snapshot_count", lit(0)).alias("snapshot_count"),
    )


def compute_partition_sizes(tables: DataFrame, files: DataFrame) -> DataFrame:
    """Compute files, rows, bytes and share of table size per partition of each current snapshot."""
    partitions = files.groupBy("snapshot_id", "partition_day").agg(
        *file_aggregates(),
        F.min("size_bytes").alias("smallest_file_bytes"),
        F.max("size_bytes").alias("largest_file_bytes"),
    )
    table_bytes = F.sum("size_bytes").over(Window.partitionBy("snapshot_id"))
    shares = partitions.withColumn("size_share", try_divide("size_bytes", table_bytes))
    return get_current_snapshots(tables).join(shares, "snapshot_id").drop("snapshot_id")


def find_compaction_candidates(tables: DataFrame, files: DataFrame) -> DataFrame:
    """Find partitions over their target file count, ranked within each table by files saved."""
    configured_bytes = nullif(number_property(TARGET_FILE_BYTES_PROPERTY), lit(0))
    target_bytes = coalesce(configured_bytes, lit(DEFAULT_TARGET_FILE_BYTES)).alias(
        "target_bytes"
    )
    planned_files = greatest(ceil_div(col("size_bytes"), col("target_bytes")), lit(1))
    rank_window = Window.partitionBy("table_ref").orderBy(
        desc("files_saved"), "partition_day"
    )
    return (
        files.groupBy("snapshot_id", "partition_day")
        .agg(*file_aggregates())
        .join(get_current_snapshots(tables, target_bytes), "snapshot_id")
        .select(
            "table_ref", "partition_day", "data_files", "size_bytes", "target_bytes"
        )
        .withColumn("planned_files", planned_files)
        .withColumn("files_saved", col("data_files") - col("planned_files"))
        .filter(col("files_saved") > 0)
        .withColumn("priority", row_number().over(rank_window))
    )


def _summarize_commits(snapshots: DataFrame) -> DataFrame:
    return snapshots.groupBy("table_ref").agg(
        count("*").alias("snapshot_count"),
        F.max("committed_at").alias("last_commit_at"),
    )


def _format_null_safe(pattern: str, *values: Column) -> Column:
    return format_string(pattern, *(coalesce(value, lit("?")) for value in values))
