"""Daily per-video summary, updated incrementally with new and late-arriving events.

Distinct viewer counts are not additive, so the summary is backed by a ledger of viewers per day and
video, which also stores the log position of each merged event. Events without a timestamp fall back
to processing time, so a third table records the day each message was first merged into.
"""

from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    when,
)

from viewlake.functions.events import event_day
from viewlake.functions.numbers import sum_or_zero
from viewlake.functions.times import utc_day
from viewlake.operators.ranking import max_per_key
from viewlake.operators.skew import skew_join
from viewlake.sources.logs import POSITION_COLUMNS
from viewlake.storage.live import LiveTableSpec, LiveTable
from viewlake.storage.parquet import ParquetTable
from viewlake.storage.scratch import stage_as_parquet
from viewlake.storage.tables import TableSpec
from viewlake.storage.warehouse import Warehouse

_GROUP_KEYS = ["event_day", "video_id"]

# Merges only add events, so the latest row for a key is the one with the highest event count.
DAILY_VIDEO_SUMMARY = LiveTableSpec(
    "analytics.daily_video_summary",
    """video_id string, events bigint, viewers bigint, bytes_read bigint, merge_action string,
    event_day date""",
    partial(max_per_key, keys=_GROUP_KEYS, column="events"),
    partition_column="event_day",
    repeats_matter=False,
)
DAILY_VIDEO_LEDGER = TableSpec(
    "analytics.daily_video_ledger",
    """video_id string, user_id string, events bigint, bytes_read bigint,
    log_partition bigint, log_offset bigint, event_day date""",
    partition_column="event_day",
)
MERGED_MESSAGES = TableSpec(
    "analytics.merged_messages",
    "log_partition bigint, log_offset bigint, merged_into date, log_day date",
    partition_column="log_day",
)


@dataclass(frozen=True)
class Rollup:
    """The daily video summary and its two backing tables."""

    summary: LiveTable
    ledger: ParquetTable
    merged: ParquetTable

    @classmethod
    def create(cls, warehouse: Warehouse) -> "Rollup":
        """Create the tables if they do not exist."""
        backing_tables = map(warehouse.create, [DAILY_VIDEO_LEDGER, MERGED_MESSAGES])
        return cls(DAILY_VIDEO_SUMMARY.create(warehouse), *backing_tables)

    def build(self, history: DataFrame) -> None:
        """Fully rebuild the summary and ledger from history rows."""
        entries = history.groupBy(event_day(), "video_id", "user_id").agg(
            count("*").alias("events"), F.sum("bytes_read").alias("bytes_read")
        )
        self.ledger.replace(entries)
        self.summary.reset(_summarise(self.ledger.read(), viewers=count("*")))

    def merge(self, events: DataFrame) -> None:
        """Upsert summary rows for watch events, which must include log position and arrival time.

        Writes are append-only and idempotent, regardless of processing time. Merging the same
        messages again also completes an interrupted merge.
        """
        entries = self._in_their_days(events)
        partitions = self.ledger.partitions_of(entries)
        new_entries = entries.join(
            self.ledger.read(partitions), POSITION_COLUMNS, "left_anti"
        )
        self.ledger.append(new_entries.withColumn("events", lit(1)))

        affected = skew_join(
            self.ledger.read(partitions),
            entries.select(_GROUP_KEYS).distinct(),
            _GROUP_KEYS,
        )
        aggregates = _summarise(affected, viewers=count_distinct("user_id"))
        changed = aggregates.join(
            self.summary.stored.read(partitions), [*_GROUP_KEYS, "events"], "left_anti"
        )
        self.summary.add(changed, uuid4().hex)

    def _in_their_days(self, events: DataFrame) -> DataFrame:
        """Set ``event_day`` to the day each event was first merged into, recording it for new events."""
        log_day = utc_day("broker_ts").alias("log_day")
        entries = stage_as_parquet(
            events.select(
                *_GROUP_KEYS, "user_id", "bytes_read", *POSITION_COLUMNS, log_day
            )
        )
        already_merged = self.merged.read(self.merged.partitions_of(entries)).drop(
            "log_day"
        )
        entries = stage_as_parquet(
            entries.join(already_merged, POSITION_COLUMNS, "left")
        )
        target_day = coalesce("merged_into", "event_day")
        self.merged.append(
            entries.filter("merged_into IS NULL").withColumn("merged_into", target_day)
        )
        return entries.withColumn("event_day", target_day)


def _summarise(entries: DataFrame, viewers: Column) -> DataFrame:
    """Aggregate entries by day and video. ``merge_action`` tracks changes since the last rebuild."""
    is_merged = col("log_offset").isNotNull()
    action = when(bool_and(is_merged), "inserted").when(bool_or(is_merged), "updated")
    return entries.groupBy(*_GROUP_KEYS).agg(
        F.sum("events").alias("events"),
        viewers.alias("viewers"),
        sum_or_zero("bytes_read").alias("bytes_read"),
        action.otherwise("unchanged").alias("merge_action"),
    )
