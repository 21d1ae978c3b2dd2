"""Jobs that create, describe, compact, re-register and ingest into live tables."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    floor,
    lit,
    percentile_approx,
    unix_micros,
)

from viewlake.analytics.charts import compute_audience_by_video
from viewlake.functions.numbers import sum_or_zero
from viewlake.functions.quoting import quote_identifier
from viewlake.functions.times import DAY, day_start, seconds_between, utc_day
from viewlake.history.audit import compute_daily_totals, count_rows_per_day
from viewlake.history.loading import with_event_day
from viewlake.maintenance.admin import run_command
from viewlake.maintenance.compaction import BackgroundCompaction, get_partition_stats
from viewlake.maintenance.retention import find_superseded_files
from viewlake.plans.defaults import CLOCK, HISTORY_CONSUMER_GROUP
from viewlake.sources.datasets import Dataset
from viewlake.sources.literals import create_local_dataframe
from viewlake.sources.logs import stream_archive
from viewlake.storage.declarations import VIDEOS, WATCH_HISTORY, WATCH_QUARANTINE
from viewlake.storage.parquet import ParquetTable
from viewlake.storage.warehouse import Warehouse
from viewlake.streaming.deployment import Deployment
from viewlake.streaming.watch_ingest import ingest_watch_events
from viewlake.videos.state import get_current_documents, seed_state


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the history table, rerun creation, and return its metadata and row count."""
    warehouse = Warehouse.scratch(spark)
    run_command(warehouse, "create-tables", registry=[WATCH_HISTORY])
    history = warehouse.table(WATCH_HISTORY.name)
    history.append(with_event_day(Dataset(spark, data_dir).read("watch_history")))
    run_command(warehouse, "create-tables", registry=[WATCH_HISTORY])

    metadata_df = run_command(warehouse, "describe", WATCH_HISTORY.name)
    row_count_df = history.read().agg(
        lit("rows"), lit("watch_history"), count("*").cast("string")
    )
    return metadata_df.filter(col("kind") != "location").union(row_count_df)


def catalog_admin_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the history and video tables, compact and describe both, and list them."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    registry = [WATCH_HISTORY, VIDEOS]
    run_command(warehouse, "create-tables", registry=registry)
    warehouse.table(WATCH_HISTORY.name).append(
        with_event_day(data.read("watch_history"))
    )
    warehouse.table(VIDEOS.name).append(data.read("video_index"))
    for spec in registry:
        run_command(warehouse, "compact", spec.name)
        run_command(warehouse, "describe", spec.name)
    return run_command(warehouse, "list")


def compact_watch_history(
    spark: SparkSession, data_dir: str, appends: int = 4
) -> DataFrame:
    """Write the history in several appends, compact it, and count files before and after."""
    warehouse = Warehouse.scratch(spark)
    history = _write_history_in_appends(Dataset(spark, data_dir), warehouse, appends)
    files_before_df = _get_daily_file_counts(
        get_partition_stats(history), "files_before"
    )
    files_after_df = _get_daily_file_counts(
        run_command(warehouse, "compact", WATCH_HISTORY.name), "files_after"
    )
    return (
        compute_daily_totals(history.read())
        .join(files_before_df, "event_day")
        .join(files_after_df, "event_day")
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history table and return row, file and byte counts for each partition."""
    history = Warehouse.scratch(spark).create(WATCH_HISTORY)
    history.append(with_event_day(Dataset(spark, data_dir).read("watch_history")))
    row_counts_df = count_rows_per_day(history.read(), "row_count")
    return row_counts_df.join(
        _partition_to_event_day(get_partition_stats(history)), "event_day"
    )


def ingest_during_compaction(
    spark: SparkSession, data_dir: str, appends: int = 3, clock: datetime = CLOCK
) -> DataFrame:
    """Ingest the watch log during a compaction and return daily totals and file counts.

    The first half of the log arrives with worst-case timing: after compaction has selected and
    rewritten its files. The consumer commits the rewritten files, then appends the next batch to
    the compacted table, resuming from its checkpoint.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    history = _write_history_in_appends(data, warehouse, appends)
    quarantine = warehouse.create(WATCH_QUARANTINE)
    input_dir = warehouse.folder("inbox")
    checkpoint = warehouse.checkpoint(HISTORY_CONSUMER_GROUP)

    compaction = BackgroundCompaction(history)
    compaction.wait_until_prepared()
    watch_log_df = data.read("watch_log")
    arrival_micros = unix_micros("broker_ts")
    is_first_half = arrival_micros <= lit(
        watch_log_df.agg(percentile_approx(arrival_micros, 0.5)).first()[0]
    )
    for batch_filter, maintenance_hook in [
        (is_first_half, None),
        (~is_first_half, compaction.upkeep),
    ]:
        watch_log_df.filter(batch_filter).write.parquet(input_dir, mode="append")
        messages_df = stream_archive(spark, input_dir)
        query = ingest_watch_events(
            messages_df, history, quarantine, checkpoint, clock, upkeep=maintenance_hook
        )
        query.awaitTermination()
    compaction.finish()
    file_counts_df = _get_daily_file_counts(get_partition_stats(history), "data_files")
    return compute_daily_totals(history.read()).join(file_counts_df, "event_day")


def both_consumers_run(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Run both consumers concurrently, compact, and report each video's audience from the tables."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    deployment = Deployment(warehouse, warehouse.checkpoint("consumers"))
    history = deployment.history()
    videos = deployment.videos()
    history.append(with_event_day(data.read("watch_history")))
    seed_state(videos, data.read("video_index"))
    deployment.run(data.stream("watch_log"), data.stream("video_log"), clock)
    return compute_audience_by_video(history.read(), get_current_documents(videos))


def reopen_stored_tables(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Simulate catalog loss: load both tables, drop and re-register them, and resume writing."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    metrics = []
    deployment = Deployment(
        warehouse, warehouse.checkpoint("consumers"), videos_name=VIDEOS.name
    )

    def record_metrics(stage: str) -> None:
        for table_name, table_df, size_col in [
            ("watch_history", deployment.history().read(), "bytes_read"),
            ("videos", get_current_documents(deployment.videos()), "size_bytes"),
        ]:
            totals_df = table_df.agg(
                count("*"), count_distinct("video_id"), sum_or_zero(size_col)
            )
            metrics.append((table_name, stage, *totals_df.first()))

    history = _write_history_in_appends(data, warehouse, appends=3)
    videos = deployment.videos()
    run_command(warehouse, "compact", WATCH_HISTORY.name)
    seed_state(videos, data.read("video_index"))
    record_metrics("stored")

    # Both are external tables, so dropping them leaves their data files in place.
    for table in (history, videos.stored):
        spark.sql(f"DROP TABLE {quote_identifier(table.name)}")
    deployment.reopen()
    record_metrics("reopened")

    deployment.drain(data.stream("watch_log"), data.stream("video_log"), clock)
    record_metrics("updated")
    metrics_ddl = "row_count bigint, video_count bigint, total_bytes bigint"
    return create_local_dataframe(
        spark, metrics, f"table_name string, stage string, {metrics_ddl}"
    )


def reclaim_table_storage(
    spark: SparkSession, data_dir: str, days_later: tuple[int, ...] = (4, 6, 7)
) -> DataFrame:
    """Compact the history, expire snapshots on later days, and count deleted and retained files."""
    warehouse, metrics = Warehouse.scratch(spark), []
    history = _write_history_in_appends(Dataset(spark, data_dir), warehouse, appends=4)
    run_command(warehouse, "compact", WATCH_HISTORY.name)
    compacted_at = datetime.now(UTC)
    for days in days_later:
        clock = compacted_at + timedelta(days=days)
        expiration_df = run_command(
            warehouse, "expire-snapshots", WATCH_HISTORY.name, clock=clock
        )
        file_listings = (
            expiration_df.filter("deleted"),
            find_superseded_files(history),
            history.data_files(),
        )
        totals_df = history.read().agg(
            count("*"), count_distinct("user_id"), sum_or_zero("bytes_read")
        )
        metrics.append(
            (
                days,
                *(files_df.count() for files_df in file_listings),
                *totals_df.first(),
            )
        )
    schema = """days_later int, files_deleted bigint, files_kept bigint, live_files bigint,
        row_count bigint, viewers bigint, bytes_read bigint"""
    return create_local_dataframe(spark, metrics, schema)


def _write_history_in_appends(
    data: Dataset, warehouse: Warehouse, appends: int
) -> ParquetTable:
    """Write the full history table, simulating a consumer that writes ``appends`` times a day.

    The data is first staged in one partition per append, so each append avoids a full scan.
    """
    history = warehouse.create(WATCH_HISTORY)
    staging_dir = warehouse.folder("appends")
    seconds_since_midnight = seconds_between(
        day_start(utc_day("ingested_at")), "ingested_at"
    )
    batch_index_col = floor(seconds_since_midnight * appends / DAY.total_seconds())
    history_df = with_event_day(data.read("watch_history")).withColumn(
        "part", batch_index_col
    )
    history_df.write.partitionBy("part").parquet(staging_dir)
    staged_df = data.spark.read.schema(history_df.schema).parquet(staging_dir)
    for batch_index in range(appends):
        history.append(staged_df.filter(col("part") == batch_index))
    return history


def _partition_to_event_day(partitions: DataFrame) -> DataFrame:
    return partitions.withColumn("event_day", col("partition").cast("date")).drop(
        "partition"
    )


def _get_daily_file_counts(partitions: DataFrame, name: str) -> DataFrame:
    return _partition_to_event_day(partitions).select(
        "event_day", col("data_files").alias(name)
    )
