"""Retention and expiry of Parquet table files that rewrites have superseded."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, timestamp_millis

from viewlake.functions.times import timestamp_literal
from viewlake.sources.literals import create_local_dataframe
from viewlake.storage.files import Folder, list_files
from viewlake.storage.parquet import ParquetTable
from viewlake.storage.scratch import stage_as_parquet


def find_superseded_files(table: ParquetTable) -> DataFrame:
    """Find stored data files the table no longer references, each with the time of the swap that
    superseded it. Files from an abandoned rewrite count as superseded by the next swap.
    """
    versions, spark = table.versions(), table.spark
    swaps = [swap for swap in versions.swaps() if swap.ended_at_ms is not None]
    active, superseded_at = versions.partitions_in(versions.original), {}
    for swap in swaps:
        incoming = versions.partitions_in(swap.version)
        superseded_at |= {
            active[name]: swap.ended_at_ms for name in incoming if name in active
        }
        active |= incoming
    for version in versions.unused():
        if later_swap_times := [
            swap.ended_at_ms for swap in swaps if swap.version.name > version.name
        ]:
            superseded_at |= dict.fromkeys(
                versions.partitions_in(version).values(), later_swap_times[0]
            )

    live_paths = {Folder(spark, path).full_path() for path in table.folders().values()}
    candidates = {Folder(spark, path): ts for path, ts in superseded_at.items()}
    superseded = {f.full_path(): ts for f, ts in candidates.items() if f.exists()}
    superseded = {path: ts for path, ts in superseded.items() if path not in live_paths}
    folder_timestamps = create_local_dataframe(
        spark, list(superseded.items()), "folder string, at bigint"
    )
    return (
        list_files(spark, superseded)
        .join(folder_timestamps, "folder")
        .withColumn("superseded_at", timestamp_millis("at"))
        .select("file_path", "folder", "partition", "size_bytes", "superseded_at")
    )


def expire_files(table: ParquetTable, cutoff: datetime) -> DataFrame:
    """Expire files superseded before ``cutoff`` and return them with a ``deleted`` flag.

    The library deletes only files the running application created, so only in a scratch warehouse.
    For a persistent warehouse, pass the result to the storage system's batch delete. Files are
    listed from storage on every call, so a rerun completes an interrupted deletion in either case.
    """
    expired = stage_as_parquet(
        find_superseded_files(table).filter(
            col("superseded_at") < timestamp_literal(cutoff)
        )
    )
    should_delete = Folder(table.spark, table.location).is_temporary()
    if should_delete:
        for (folder,) in expired.select("folder").distinct().collect():
            Folder(table.spark, folder).remove_data_files()
    return expired.drop("folder").withColumn("deleted", lit(should_delete))
