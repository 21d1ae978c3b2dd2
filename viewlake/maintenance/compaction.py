"""Compaction of a Parquet table's small files into files near the target size."""

import logging
import math
import time
from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod, xxhash64

from viewlake.functions.numbers import ceil_div, floor_div
from viewlake.functions.quoting import quote_identifier
from viewlake.storage.parquet import ParquetTable, Rewrite
from viewlake.storage.tables import (
    DEFAULT_TARGET_FILE_BYTES,
    TARGET_FILE_BYTES_PROPERTY,
)

logger = logging.getLogger(__name__)

# Partitions are rewritten in batches of about this many files, so a failure loses only one batch.
FILES_PER_WAVE = 50_000

# Keep adjacent rows of a file together in runs of this length so that they still compress well.
_RUN_ROWS = 16


def get_partition_stats(table: ParquetTable) -> DataFrame:
    """Return each partition's current file count and size in bytes, without opening any files."""
    files = table.data_files().groupBy("partition")
    return files.agg(
        count("*").alias("data_files"), F.sum("size_bytes").alias("size_bytes")
    )


def batch_partitions(partitions: DataFrame, files_per_wave: int) -> Iterator[list[Row]]:
    """Yield sorted ``partition, data_files`` rows in batches of about ``files_per_wave`` files."""
    batch, file_count = [], 0
    for partition in sorted(partitions.collect()):
        batch.append(partition)
        file_count += partition.data_files
        if file_count >= files_per_wave:
            yield batch
            batch, file_count = [], 0
    if batch:
        yield batch


def prepare_compaction(
    table: ParquetTable,
    target_bytes: int | None = None,
    files_per_wave: int = FILES_PER_WAVE,
) -> Iterator[Rewrite]:
    """Write compacted files for fragmented partitions, yielding an uncommitted rewrite per batch.

    A partition is fragmented if it exceeds its target file count: its size divided by the target
    file size, rounded up. ``target_bytes`` defaults to the table's configured target.
    """
    target_bytes = target_bytes or table.number_property(TARGET_FILE_BYTES_PROPERTY, 0)
    target_file_count = ceil_div(
        col("size_bytes"), target_bytes or DEFAULT_TARGET_FILE_BYTES
    )
    fragmented = (
        get_partition_stats(table)
        .select("partition", "data_files", target_file_count.alias("allowance"))
        .filter(col("data_files") > col("allowance"))
    )
    for batch in batch_partitions(fragmented, files_per_wave):
        yield _prepare_batch_rewrite(
            table, {row.partition: row.allowance for row in batch}
        )


def compact(
    table: ParquetTable,
    target_bytes: int | None = None,
    files_per_wave: int = FILES_PER_WAVE,
) -> None:
    """Compact the fragmented partitions and leave the others untouched.

    An interrupted compaction is safe to retry. The table must have no concurrent writers; to
    compact while a consumer is running, use :class:`BackgroundCompaction`.
    """
    table.finish_swap()
    for rewrite in prepare_compaction(table, target_bytes, files_per_wave):
        table.commit_rewrite(rewrite)


class BackgroundCompaction:
    """Compact a table while a consumer runs. A background thread rewrites files, and the consumer,
    as the table's only writer, commits them between its batches by calling :meth:`upkeep`.

    The first compaction starts immediately. If ``every`` is set, it repeats at that interval.
    """

    def __init__(self, table: ParquetTable, every: timedelta | None = None):
        self._table = table
        self._pause = math.inf if every is None else every.total_seconds()
        self._thread = ThreadPoolExecutor(1)
        table.finish_swap()
        self._begin()

    def upkeep(self) -> None:
        """Commit the prepared rewrite, if any, and start the next. Never waits for a rewrite."""
        if self._wave is None:
            if time.monotonic() >= self._begun_at + self._pause:
                self._begin()
        elif self._wave.done():
            future, self._wave = self._wave, None
            if error := future.exception():
                logger.error(
                    "compaction of %s failed", self._table.name, exc_info=error
                )
            elif rewrite := future.result():
                self._table.commit_rewrite(rewrite)
                self._prepare_next()

    def wait_until_prepared(self) -> bool:
        """Wait for the in-flight rewrite and return whether there is one to commit."""
        return self._wave is not None and self._wave.result() is not None

    def finish(self) -> None:
        """Commit all remaining rewrites. Call this after the consumer has stopped."""
        while self.wait_until_prepared():
            self.upkeep()

    def _begin(self) -> None:
        self._begun_at, self._waves = time.monotonic(), prepare_compaction(self._table)
        self._prepare_next()

    def _prepare_next(self) -> None:
        self._wave: Future | None = self._thread.submit(next, self._waves, None)


def _prepare_batch_rewrite(
    table: ParquetTable, target_file_counts: dict[str, int]
) -> Rewrite:
    """Assign each partition a range of output file IDs and hash-distribute its rows across them."""
    counts = list(target_file_counts.values())
    index = _partition_index(table, list(target_file_counts))
    file_count = _numbers(counts)[index]
    file_end = _numbers(accumulate(counts))[index]
    run_hash = xxhash64("_file_name", floor_div(col("_row_index"), _RUN_ROWS))
    file_id = (file_end - 1 - pmod(run_hash, file_count)).cast("int")
    # A partition that needs only one file may be tiny, so such files can share a task.
    full_files = sum(counts) - len(counts)
    num_tasks = min(
        sum(counts), full_files + table.spark.sparkContext.defaultParallelism
    )

    def repartition_by_file(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_file", file_id)
            .repartitionById(num_tasks, "_file")
            .drop("_file")
        )

    return table.prepare_rewrite(target_file_counts.keys(), repartition_by_file)


def _partition_index(table: ParquetTable, names: list[str]) -> Column:
    """Return the zero-based index of each row's partition in ``names``."""
    if table.partition_column is None:
        return lit(0)
    column = quote_identifier(table.partition_column)
    return expr(
        f"int(array_position(array{table.partition_values(names)}, {column})) - 1"
    )


def _numbers(values: Iterable[int]) -> Column:
    return expr(f"array({', '.join(map(str, values))})")
