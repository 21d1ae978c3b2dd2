"""Deduplicate events and purge deleted videos from the history table."""

import heapq
from itertools import chain, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, lit, struct, unix_micros

from viewlake.functions.events import EVENT_COLUMNS, event_day
from viewlake.functions.times import utc_hour
from viewlake.maintenance.compaction import (
    FILES_PER_WAVE,
    batch_partitions,
    get_partition_stats,
)
from viewlake.operators.skew import skew_join
from viewlake.sources.datasets import SCHEMAS
from viewlake.storage.parquet import ParquetTable
from viewlake.storage.scratch import checkpoint_dataframe, stage_as_parquet
from viewlake.storage.tables import TableSpec

_MAX_TIME_RANGES = 48

DEDUPLICATED_HISTORY = TableSpec(
    "analytics.watch_history_deduplicated",
    f"{SCHEMAS['watch_history']}, copies bigint, event_day date",
    partition_column="event_day",
)


def distinct_events(history: DataFrame) -> DataFrame:
    """Return distinct events, excluding the ingestion time."""
    return history.select(*EVENT_COLUMNS).distinct()


def deduplicate(history: DataFrame) -> DataFrame:
    """Return one row per event with its earliest ingestion time, event day and ``copies`` count."""
    return (
        history.groupBy(*EVENT_COLUMNS)
        .agg(F.min("ingested_at").alias("ingested_at"), count("*").alias("copies"))
        .select(*EVENT_COLUMNS, "ingested_at", event_day(), "copies")
    )


def append_new_events(history: ParquetTable, events: DataFrame) -> None:
    """Deduplicate events and append those not already in the table, sorted by event time.

    Duplicates share a timestamp, so the scan prunes partitions, files and pages outside the
    batch's time ranges. A semi join then keeps only the duplicates, so existing rows are not
    shuffled if the batch is small enough to broadcast.
    """
    new_events = deduplicate(events)
    existing_partitions = history.partitions()
    if existing_partitions and (
        partitions := existing_partitions & history.partitions_of(events)
    ):
        event_key = struct(*EVENT_COLUMNS).alias("event")
        existing = (
            history.read(partitions)
            .filter(_build_time_range_filter(events))
            .select(event_key)
        )
        duplicates = skew_join(
            existing, events.select(event_key).distinct(), "event", "left_semi"
        )
        new_events = new_events.select("*", event_key).join(
            duplicates.distinct(), "event", "left_anti"
        )
    history.append(new_events, sorted_by=["event_ts"])


def _build_time_range_filter(events: DataFrame) -> str:
    """Build a compact SQL predicate that covers all event timestamps and skips the largest gaps.

    Timestamps before 1970 always match, since legacy calendar rebasing can shift a pushed-down bound.
    """
    event_micros = greatest(unix_micros("event_ts"), lit(0))
    hourly_bounds = events.groupBy(utc_hour("event_ts")).agg(
        F.min(event_micros), F.max(event_micros)
    )
    ranges = sorted(hourly_bounds.toDF("hour", "first", "last").drop("hour").collect())
    gaps = [(prev.last, curr.first) for prev, curr in pairwise(ranges)]
    largest_gaps = sorted(
        heapq.nlargest(_MAX_TIME_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    boundaries = [ranges[0].first, *chain.from_iterable(largest_gaps), ranges[-1].last]
    return "event_ts < timestamp_micros(0)" + "".join(
        f" OR event_ts BETWEEN timestamp_micros({start}) AND timestamp_micros({end})"
        for start, end in zip(boundaries[::2], boundaries[1::2])
    )


def purge_videos(
    history: ParquetTable, videos: DataFrame, files_per_wave: int = FILES_PER_WAVE
) -> DataFrame:
    """Delete all rows for the given videos and return ``rows_removed`` per affected day.

    Only affected partitions are rewritten, in batches. Each is swapped in as a unit, so an
    interrupted purge loses no other data and a rerun processes only the remaining batches.
    """
    history.finish_swap()
    purge_ids = stage_as_parquet(videos.select("video_id").distinct())
    video_counts = history.read().groupBy("event_day", "video_id").count()
    removed_counts = checkpoint_dataframe(
        video_counts.join(purge_ids, "video_id", "left_semi")
        .groupBy("event_day")
        .agg(F.sum("count").alias("rows_removed"))
    )

    def drop_purged_videos(df: DataFrame) -> DataFrame:
        return history.arranged(skew_join(df, purge_ids, "video_id", "left_anti"))

    affected = removed_counts.select(history.partition_name().alias("partition"))
    for batch in batch_partitions(
        get_partition_stats(history).join(affected, "partition"), files_per_wave
    ):
        partitions = {row.partition for row in batch}
        history.commit_rewrite(history.prepare_rewrite(partitions, drop_purged_videos))
    return removed_counts
