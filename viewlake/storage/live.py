"""Keyed merge-on-read tables that streams append to, so write cost depends only on batch size.

Each micro-batch appends one row per key, tagged with the batch name. Reads merge rows by key and
deduplicate batches that were replayed after a crash. Periodic compaction (``fold``) replaces the
appended rows with the merged result.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit, max_by

from viewlake.storage.parquet import ParquetTable
from viewlake.storage.tables import TableSpec
from viewlake.storage.warehouse import Warehouse

CombineFn = Callable[[DataFrame], DataFrame]
"""Reduces rows to one per key. Must be associative, since it is reapplied to partial results."""


@dataclass(frozen=True)
class LiveTableSpec:
    """The definition of a live table.

    If ``combine`` can move a row to another partition, compaction uses ``combine_in_partitions``
    so that each partition can be swapped independently. Set ``repeats_matter`` to False if
    duplicates do not affect ``combine``; reads then skip the shuffle that deduplicates replays.
    """

    name: str
    columns: str
    combine: CombineFn
    partition_column: str | None = None
    combine_in_partitions: CombineFn | None = None
    repeats_matter: bool = True

    @property
    def stored(self) -> TableSpec:
        columns = f"batch string, written_at timestamp, {self.columns}"
        return TableSpec(self.name, columns, self.partition_column)

    def create(self, warehouse: Warehouse) -> "LiveTable":
        """Create the table if it does not exist."""
        return LiveTable(self, warehouse.create(self.stored))


@dataclass(frozen=True)
class LiveTable:
    """A handle to a live table. Like any Parquet table, it supports only one writer at a time."""

    spec: LiveTableSpec
    stored: ParquetTable

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return one merged row per key."""
        return self.spec.combine(self._once_per_batch(self.stored.read(partitions)))

    def reset(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which must already be unique by key."""
        self.stored.replace(rows)

    def add(self, rows: DataFrame, batch_name: str) -> None:
        """Append a batch, reduced to one row per key. No existing files are read or replaced."""
        batch_metadata = {"batch": lit(batch_name), "written_at": current_timestamp()}
        self.stored.append(self.spec.combine(rows).withColumns(batch_metadata))

    def fold(self, drained: bool = False) -> None:
        """Compact partitions that have appended batches down to one row per key.

        The latest batch is left uncompacted because it may be replayed, unless ``drained``
        indicates that the stream has finished and committed its offsets.
        """
        self.stored.finish_swap()
        batch = col("batch")
        appended_df = self.stored.read().filter("batch IS NOT NULL")
        latest = (
            "" if drained else appended_df.agg(max_by(batch, "written_at")).first()[0]
        )
        if partitions := self.stored.partitions_of(
            appended_df.filter(batch != lit(latest))
        ):
            df = self.stored.read(partitions)
            combine = self.spec.combine_in_partitions or self.spec.combine
            merged_df = combine(
                self._once_per_batch(df.filter(~batch.eqNullSafe(latest)))
            )
            pending_df = df.filter(batch == latest)
            self.stored.replace(
                pending_df.unionByName(merged_df, allowMissingColumns=True), partitions
            )

    def _once_per_batch(self, stored_df: DataFrame) -> DataFrame:
        df = stored_df.drop("written_at")
        if self.spec.repeats_matter:
            df = df.filter("batch IS NULL").union(
                df.filter("batch IS NOT NULL").distinct()
            )
        return df.drop("batch")
