"""Parquet tables in the Spark catalog, updated without overwriting files.

Appends are plain inserts. All other writes put the new data for the affected partitions in a new
folder under ``_versions`` and then update the catalog with ``ALTER TABLE ... SET LOCATION``. Each
partition is therefore always complete, even if a job crashes, and in-flight readers can still
access their files. Read these tables through the catalog, not by path: their folders also contain
superseded files, which ``viewlake.maintenance.retention`` identifies.

Tables support one writer at a time; there is no locking. Only :meth:`ParquetTable.prepare_rewrite`
may run concurrently with that writer.

A partition's name is its value cast to a string. Values are dates or integers and never null.
An unpartitioned table has the single partition ``WHOLE_TABLE``.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    substring_index,
    timestamp_seconds,
    unix_seconds,
)

from viewlake.functions.quoting import quote_identifier, quote_literal
from viewlake.storage.files import Folder, list_files
from viewlake.storage.scratch import stage_as_parquet
from viewlake.storage.tables import Table, TableSpec, properties_clause
from viewlake.storage.versions import WHOLE_TABLE, TableVersions

_CONCURRENT_CATALOG_CALLS = 8


class ParquetTable(Table):
    """A zstd-compressed Parquet table with at most one partition column."""

    @staticmethod
    def create_statement(name: str, spec: TableSpec, location: str) -> str:
        partitioning = (
            f"PARTITIONED BY ({spec.partition_column})" if spec.partition_column else ""
        )
        return (
            f"CREATE TABLE IF NOT EXISTS {quote_identifier(name)} ({spec.columns}) "
            f"USING parquet OPTIONS (compression 'zstd') {partitioning} "
            f"LOCATION {quote_literal(location)} {properties_clause(spec.properties)}"
        )

    def snapshot_count(self) -> None:
        return None

    def partition_name(self) -> Column:
        """Return a column expression for each row's partition name."""
        if self.partition_column is None:
            return lit(WHOLE_TABLE)
        return col(self.partition_column).cast("string")

    def partition_values(self, names: Collection[str]) -> str:
        """Format the values of the named partitions as a parenthesised SQL list."""
        data_type = dict(self.spark.table(quote_identifier(self.name)).dtypes)[
            self.partition_column
        ]
        return f"({', '.join(f'CAST({quote_literal(name)} AS {data_type})' for name in names)})"

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition names in ``rows``."""
        return {
            name for (name,) in rows.select(self.partition_name()).distinct().collect()
        }

    def partitions(self) -> set[str]:
        """Return the names of the partitions registered in the catalog."""
        return set(self.folders())

    def folders(self) -> dict[str, str]:
        """Return all partition locations via the JVM catalog, as SQL returns only one at a time."""
        state = self.spark._jsparkSession.sessionState()
        table_id = state.sqlParser().parseTableIdentifier(
            quote_identifier(self.name.partition(".")[2])
        )
        if self.partition_column is None:
            entries = {WHOLE_TABLE: state.catalog().getTableMetadata(table_id)}
        else:
            scala_seq = state.catalog().listPartitions(
                table_id, self.spark._jvm.scala.Option.empty()
            )
            indexed_seq = scala_seq.toIndexedSeq()
            partitions = map(indexed_seq.apply, range(indexed_seq.size()))
            entries = {
                entry.spec().apply(self.partition_column): entry for entry in partitions
            }
        return {
            name: unquote(entry.location().toString())
            for name, entry in entries.items()
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table's current rows, pruning the scan to ``partitions`` if given."""
        df = self._current()
        if partitions is not None and not partitions:
            return df.filter(lit(False))
        if partitions is None or self.partition_column is None:
            return df
        column = quote_identifier(self.partition_column)
        return df.filter(f"{column} IN {self.partition_values(partitions)}")

    def data_files(self) -> DataFrame:
        """List the table's current data files, with the same schema as :func:`list_files`."""
        return self._files_in(self.folders())

    def versions(self) -> TableVersions:
        return TableVersions(self.spark, self.location, self.partition_column)

    def append(self, rows: DataFrame, sorted_by: Sequence[str] = ()) -> None:
        """Append rows as new files, optionally sorted within each file."""
        self.finish_swap()
        # A micro-batch runs in its own session, which may have cached a stale table location.
        rows.sparkSession.catalog.refreshTable(quote_identifier(self.name))
        output_df = self.arranged(rows)
        if sorted_by:
            output_df = output_df.sortWithinPartitions(
                *self._partition_columns(), *sorted_by
            )
        output_df.write.insertInto(quote_identifier(self.name))

    def replace(
        self, rows: DataFrame, partitions: Collection[str] | None = None
    ) -> None:
        """Replace the given partitions, or the whole table by default, with ``rows``."""
        self.finish_swap()
        version = self.versions().new()
        target_partitions = self.partitions() if partitions is None else partitions
        self._write_version(self.arranged(rows), version, target_partitions)
        self._publish(version)

    def prepare_rewrite(
        self, partitions: Collection[str], transform: Callable[[DataFrame], DataFrame]
    ) -> "Rewrite":
        """Stage ``transform(rows)`` as the partitions' next version, allowing concurrent appends.

        ``transform`` must process each row independently, and it determines the output file
        layout. Its input also includes ``_file_name`` and ``_row_index``. Changes are not visible
        until :meth:`commit_rewrite`.
        """
        folders = {
            name: path for name, path in self.folders().items() if name in partitions
        }
        source_files = stage_as_parquet(self._file_names(folders).drop("modified_at"))
        rewrite = Rewrite(folders, source_files, transform, self.versions().new())
        transformed_df = self._transformed(rewrite, self.read(folders), "left_semi")
        self._write_version(transformed_df, rewrite.version, folders)
        return rewrite

    def commit_rewrite(self, rewrite: "Rewrite") -> None:
        """Apply a rewrite to any files appended since it was prepared, then publish it.

        Only the table's writer may call this, and only between writes.
        """
        self.finish_swap()
        if not rewrite.folders.items() <= self.folders().items():
            raise StaleRewriteError(
                f"{self.name} has been rewritten since; prepare again"
            )
        current_files = self._file_names(rewrite.folders)
        new_files = current_files.join(
            rewrite.files, rewrite.files.columns, "left_anti"
        )
        min_mtime = F.min(unix_seconds("modified_at"))
        if mtimes := dict(new_files.groupBy("partition").agg(min_mtime).collect()):
            # New files are identified by name; the time filter only avoids scanning older files.
            cutoff = timestamp_seconds(lit(min(mtimes.values())))
            recent_df = self.read(mtimes).filter(
                col("_metadata.file_modification_time") >= cutoff
            )
            transformed_df = self._transformed(rewrite, recent_df, "left_anti")
            self._write_version(transformed_df, rewrite.version, ())
        self._publish(rewrite.version)

    def finish_swap(self) -> None:
        """Complete any version swap interrupted by a crash. Called at the start of every write."""
        for swap in self.versions().swaps():
            if swap.ended_at_ms is None:
                self._publish(swap.version)

    def point_at(self, folders: Mapping[str, str]) -> None:
        """Set the given partition locations in the catalog, adding any missing partitions."""
        if self.partition_column is None:
            self._alter(f"SET LOCATION {quote_literal(folders[WHOLE_TABLE])}")
            return

        def build_clause(name: str, keyword: str) -> str:
            spec = f"{quote_identifier(self.partition_column)} = {quote_literal(name)}"
            return f"PARTITION ({spec}) {keyword} {quote_literal(folders[name])}"

        existing = folders.keys() & self.partitions()
        if missing := folders.keys() - existing:
            self._alter(
                "ADD " + " ".join(build_clause(name, "LOCATION") for name in missing)
            )
        with ThreadPoolExecutor(_CONCURRENT_CATALOG_CALLS) as pool:
            list(
                pool.map(
                    self._alter,
                    (build_clause(name, "SET LOCATION") for name in existing),
                )
            )

    def arranged(self, rows: DataFrame) -> DataFrame:
        """Conform rows to the table schema and rebalance them, so that small partitions produce
        one file each and large ones are split across tasks."""
        return rows.to(self._current().schema).hint(
            "rebalance", *self._partition_columns()
        )

    def _partition_columns(self) -> list[str]:
        return [self.partition_column] if self.partition_column else []

    def _files_in(self, folders: Mapping[str, str]) -> DataFrame:
        location_exists = Folder(self.spark, self.location).exists()
        return list_files(self.spark, folders.values() if location_exists else ())

    def _file_names(self, folders: Mapping[str, str]) -> DataFrame:
        """List files as ``partition, _file_name, modified_at``. Each write uses new file names."""
        file_name = substring_index("file_path", "/", -1).alias("_file_name")
        return self._files_in(folders).select("partition", file_name, "modified_at")

    def _transformed(
        self, rewrite: "Rewrite", rows: DataFrame, join_type: str
    ) -> DataFrame:
        """Transform rows from the rewrite's files (``left_semi``) or all others (``left_anti``)."""
        metadata_cols = {
            "_partition": self.partition_name(),
            "_file_name": col("_metadata.file_name"),
            "_row_index": col("_metadata.row_index"),
        }
        join_keys = ["_partition", "_file_name"]
        rows = rows.withColumns(metadata_cols).join(
            rewrite.files.toDF(*join_keys), join_keys, join_type
        )
        return rewrite.transform(rows).drop(*metadata_cols)

    def _write_version(
        self, rows: DataFrame, version: Folder, partitions: Collection[str]
    ) -> None:
        """Write rows to a version, adding an empty file for any of ``partitions`` with no data."""
        writer = rows.write.mode("append").option("compression", "zstd")
        writer.partitionBy(*self._partition_columns()).parquet(version.path)
        for name in set(partitions) - self.versions().partitions_in(version).keys():
            empty_df = self.read(()).drop(self.partition_column)
            path = f"{version.path}/{self.partition_column}={name}"
            empty_df.write.parquet(path, compression="zstd")

    def _publish(self, version: Folder) -> None:
        """Update the catalog location of every partition in a fully written version."""
        versions = self.versions()
        versions.begin_swap(version)
        self.point_at(versions.partitions_in(version))
        versions.end_swap(version)


@dataclass(frozen=True)
class Rewrite:
    """A staged, uncommitted partition rewrite and the source files it replaces."""

    folders: Mapping[str, str]
    files: DataFrame
    transform: Callable[[DataFrame], DataFrame]
    version: Folder


class StaleRewriteError(RuntimeError):
    """Raised when a rewrite's source files were replaced before it was committed."""
