"""Sessionize watch events by inactivity gap, staying exact when late events extend or merge sessions."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import StreamingQuery

from viewlake.functions.numbers import sum_or_zero
from viewlake.functions.times import periods_since_epoch, shift_timestamp, utc_day
from viewlake.storage.live import LiveTableSpec, LiveTable
from viewlake.streaming.batches import make_compaction_hook, start_stream

SESSION_GAP = timedelta(minutes=30)


def _merge_partial_sessions(
    pieces: DataFrame, keys: Sequence[str] = ("user_id",)
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    latest_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = col("started_at") <= shift_timestamp(latest_end, SESSION_GAP)
    return (
        pieces.withColumn("opens", when(is_within_gap, 0).otherwise(1))
        .withColumn("session_no", F.sum("opens").over(window))
        .groupBy(*keys, "session_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("events").alias("events"),
            F.sum("bytes_read").alias("bytes_read"),
        )
        .withColumn("end_day", utc_day("ended_at"))
        .drop("session_no")
    )


VIEWING_SESSIONS = LiveTableSpec(
    "live.viewing_sessions",
    """user_id string, started_at timestamp, ended_at timestamp,
    events bigint, bytes_read bigint, end_day date""",
    _merge_partial_sessions,
    partition_column="end_day",
    combine_in_partitions=partial(_merge_partial_sessions, keys=("user_id", "end_day")),
)


def track_viewing_sessions(
    events: DataFrame,
    sessions: LiveTable,
    checkpoint: str,
    *,
    interval: str | None = None
) -> StreamingQuery:
    """Maintain each viewer's sessions. Inactivity longer than :data:`SESSION_GAP` starts a new one.

    Each batch appends partial sessions built from its own events. The table merges those that
    overlap or fall within the gap, so readers never see a superseded session.
    """

    def write_batch(batch: DataFrame, batch_name: str) -> None:
        sessions.add(_build_partial_sessions(batch), batch_name)

    projected = events.select("user_id", "event_ts", "bytes_read")
    return start_stream(
        projected, write_batch, checkpoint, interval, make_compaction_hook(sessions)
    )


def _build_partial_sessions(events: DataFrame) -> DataFrame:
    """Pre-aggregate each viewer's events into time buckets of length ``SESSION_GAP``. Events in a
    bucket always share a session, so even the most active viewer needs at most one row per bucket.
    """
    return events.groupBy(
        "user_id", periods_since_epoch("event_ts", SESSION_GAP).alias("period")
    ).agg(
        F.min("event_ts").alias("started_at"),
        F.max("event_ts").alias("ended_at"),
        count("*").alias("events"),
        sum_or_zero("bytes_read").alias("bytes_read"),
    )
