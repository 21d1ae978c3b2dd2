"""Jobs that ingest the watch log into the history table."""

import math
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from viewlake.functions.events import EVENT_COLUMNS
from viewlake.functions.numbers import sum_or_zero
from viewlake.history.audit import (
    build_daily_report,
    compute_daily_totals,
    count_rows_per_day,
)
from viewlake.history.loading import backfill, redrive, with_event_day
from viewlake.messages.audit import split_at_commit
from viewlake.messages.checks import filter_rejected
from viewlake.messages.delivery import build_quarantine_report
from viewlake.messages.watch import ACCEPTED_VERSIONS, validate_watch_messages
from viewlake.plans.defaults import CLOCK, HISTORY_CONSUMER_GROUP
from viewlake.sources.datasets import Dataset
from viewlake.sources.logs import stream_archive, stream_backlog
from viewlake.storage.declarations import WATCH_HISTORY, WATCH_QUARANTINE
from viewlake.storage.parquet import ParquetTable
from viewlake.storage.scratch import checkpoint_dataframe
from viewlake.storage.warehouse import Warehouse
from viewlake.streaming.monitoring import BATCH_PROGRESS, summarize_progress
from viewlake.streaming.watch_ingest import (
    ingest_watch_events,
    ingest_deduplicated_watch_events,
)

MIN_BATCH_ROWS = 100


def watch_ingest_stream(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Stream the watch log into an empty history table and return the table."""
    warehouse, history, quarantine = _create_history_tables(spark)
    messages = Dataset(spark, data_dir).stream("watch_log")
    checkpoint = warehouse.checkpoint(HISTORY_CONSUMER_GROUP)
    ingest_watch_events(
        messages, history, quarantine, checkpoint, clock
    ).awaitTermination()
    return history.read()


def stream_deduplicated_ingest(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Stream deduplicated watch events into a history table and return the table."""
    warehouse, history, quarantine = _create_history_tables(spark)
    messages = Dataset(spark, data_dir).stream("watch_log")
    checkpoint = warehouse.checkpoint(HISTORY_CONSUMER_GROUP)
    ingest_deduplicated_watch_events(
        messages, history, quarantine, checkpoint, clock
    ).awaitTermination()
    return history.read().select(*EVENT_COLUMNS, "event_day")


def watch_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid watch messages and return each one's position, reject reason and size."""
    quarantine = Warehouse.scratch(spark).create(WATCH_QUARANTINE)
    quarantine.append(
        filter_rejected(
            validate_watch_messages(Dataset(spark, data_dir).read("watch_log"))
        )
    )
    return build_quarantine_report(quarantine.read())


def ingest_to_daily_report(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Backfill a new history table from the watch log and summarize it by day and event type."""
    _, history, quarantine = _create_history_tables(spark)
    backfill(Dataset(spark, data_dir).read("watch_log"), history, quarantine, clock)
    return build_daily_report(history.read())


def watch_history_append(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Append the watch log to the stored history in one batch and report row growth per day."""
    dataset = Dataset(spark, data_dir)
    _, history, quarantine = _create_history_tables(spark)
    history.append(with_event_day(dataset.read("watch_history")))
    counts_before = checkpoint_dataframe(
        count_rows_per_day(history.read(), "rows_before")
    )

    backfill(dataset.read("watch_log"), history, quarantine, clock)

    totals_after = compute_daily_totals(
        history.read(), F.max("ingested_at").alias("last_ingested_at")
    )
    rows_before = coalesce("rows_before", lit(0))
    return totals_after.join(counts_before, "event_day", "left").select(
        "event_day",
        rows_before.alias("rows_before"),
        (col("row_count") - rows_before).alias("rows_appended"),
        col("row_count").alias("rows_after"),
        "viewers",
        "bytes_read",
        "last_ingested_at",
    )


def watch_ingest_restart(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = CLOCK,
    downtime: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Simulate an ingestion restart and return the resulting history table.

    The first run reads up to the history consumer group's committed offsets. The second resumes
    from the checkpoint after the remaining messages arrive, and the third is a no-op.
    """
    dataset = Dataset(spark, data_dir)
    warehouse, history, quarantine = _create_history_tables(spark)
    input_dir = warehouse.folder("inbox")
    checkpoint = warehouse.checkpoint(HISTORY_CONSUMER_GROUP)

    def run_ingestion(run_time: datetime) -> None:
        messages = stream_archive(spark, input_dir)
        ingest_watch_events(
            messages, history, quarantine, checkpoint, run_time
        ).awaitTermination()

    commits = dataset.read("consumer_commits")
    consumed, pending = split_at_commit(
        dataset.read("watch_log"), commits, HISTORY_CONSUMER_GROUP
    )
    consumed.write.parquet(input_dir)
    run_ingestion(clock)
    pending.write.parquet(input_dir, mode="append")
    run_ingestion(clock + downtime)
    run_ingestion(clock + downtime)
    return history.read()


def bounded_micro_batches(
    spark: SparkSession,
    data_dir: str,
    max_rows: int | None = None,
    clock: datetime = CLOCK,
) -> DataFrame:
    """Ingest the watch log in batches of at most ``max_rows`` and report progress per partition.

    ``max_rows`` defaults to a quarter of the log's row count, with a minimum of 100.
    """
    log = Dataset(spark, data_dir).read("watch_log")
    if max_rows is None:
        max_rows = max(MIN_BATCH_ROWS, math.ceil(log.count() / 4))
    warehouse, history, quarantine = _create_history_tables(spark)
    progress = warehouse.create(BATCH_PROGRESS)
    messages = stream_backlog(log, warehouse.folder("segments"), max_rows)
    checkpoint = warehouse.checkpoint(HISTORY_CONSUMER_GROUP)
    query = ingest_watch_events(
        messages, history, quarantine, checkpoint, clock, progress=progress
    )
    query.awaitTermination()
    return summarize_progress(progress.read())


def watch_version_redrive(
    spark: SparkSession,
    data_dir: str,
    version: str = "1.1",
    new_key: str = "device",
    clock: datetime = CLOCK,
) -> DataFrame:
    """Load the watch log, then accept a new envelope version and redrive its quarantined messages.

    Returns row count, recovered rows and bytes read, grouped by day and the new payload key.
    """
    _, history, quarantine = _create_history_tables(spark)
    backfill(Dataset(spark, data_dir).read("watch_log"), history, quarantine, clock)
    recovered = redrive(
        quarantine, history, [*ACCEPTED_VERSIONS, version], [new_key], clock
    )

    group_keys = ["event_day", new_key]
    stored_rows = history.read().select(
        *group_keys, "bytes_read", lit(1).alias("row_count")
    )
    recovered_rows = recovered.select(*group_keys, lit(1).alias("recovered_rows"))
    sums = [
        sum_or_zero(name).alias(name)
        for name in ("row_count", "recovered_rows", "bytes_read")
    ]
    return (
        stored_rows.unionByName(recovered_rows, allowMissingColumns=True)
        .groupBy(group_keys)
        .agg(*sums)
    )


def _create_history_tables(
    spark: SparkSession,
) -> tuple[Warehouse, ParquetTable, ParquetTable]:
    warehouse = Warehouse.scratch(spark)
    return (
        warehouse,
        warehouse.create(WATCH_HISTORY),
        warehouse.create(WATCH_QUARANTINE),
    )
