"""Jobs that read, audit, clean and summarise the stored history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from viewlake.functions.events import EVENT_COLUMNS
from viewlake.functions.numbers import sum_or_zero
from viewlake.history import audit, cleanup, rollup
from viewlake.history.loading import read_range, with_event_day
from viewlake.messages.video import parse_video_changes
from viewlake.messages.watch import parse_watch_events
from viewlake.plans.defaults import CLOCK
from viewlake.sources.datasets import Dataset
from viewlake.storage.declarations import WATCH_HISTORY
from viewlake.storage.parquet import ParquetTable
from viewlake.storage.scratch import checkpoint_dataframe
from viewlake.storage.warehouse import Warehouse
from viewlake.videos.state import get_deleted_video_ids

RANGE_START = datetime.fromisoformat("2023-12-24T19:30:00-05:00")
RANGE_END = datetime.fromisoformat("2023-12-27T06:00:00+02:00")


def history_range_read(
    spark: SparkSession,
    data_dir: str,
    start: datetime = RANGE_START,
    end: datetime = RANGE_END,
) -> DataFrame:
    """Write the history partitioned by day and read back a time range with partition pruning."""
    return read_range(_write_history_table(Dataset(spark, data_dir)), start, end)


def history_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated history and return each event with its occurrence count."""
    deduplicated = Warehouse.scratch(spark).create(cleanup.DEDUPLICATED_HISTORY)
    deduplicated.replace(
        cleanup.deduplicate(Dataset(spark, data_dir).read("watch_history"))
    )
    return deduplicated.read().select(
        *EVENT_COLUMNS, "ingested_at", "event_day", "copies"
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's late-arriving event count and how long its partition kept receiving data."""
    return audit.summarize_late_arrivals(Dataset(spark, data_dir).read("watch_history"))


def history_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data quality issues that ingestion does not reject, for each daily load."""
    data = Dataset(spark, data_dir)
    return audit.profile_data_quality(
        data.read("watch_history"), data.read("video_index")
    )


def deleted_video_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history, purge rows for deleted videos, and report daily counts before and after."""
    data = Dataset(spark, data_dir)
    history = _write_history_table(data)
    before = checkpoint_dataframe(
        audit.count_rows_per_day(history.read(), "rows_before")
    )
    removed = cleanup.purge_videos(
        history, get_deleted_video_ids(parse_video_changes(data.read("video_log")))
    )
    after = (
        history.read()
        .groupBy("event_day")
        .agg(
            count("*").alias("rows_after"),
            sum_or_zero("bytes_read").alias("bytes_after"),
        )
    )
    return (
        before.join(removed, "event_day", "left")
        .join(after, "event_day", "left")
        .fillna(0)
    )


def daily_rollup_merge(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Aggregate the history by day and video, merge in the watch log, and return the rollup."""
    data = Dataset(spark, data_dir)
    tables = rollup.Rollup.create(Warehouse.scratch(spark))
    tables.build(data.read("watch_history"))
    tables.merge(parse_watch_events(data.read("watch_log"), clock))
    return tables.summary.read().select(
        "event_day", "video_id", "events", "viewers", "bytes_read", "merge_action"
    )


def _write_history_table(data: Dataset) -> ParquetTable:
    history = Warehouse.scratch(data.spark).create(WATCH_HISTORY)
    history.append(with_event_day(data.read("watch_history")))
    return history
