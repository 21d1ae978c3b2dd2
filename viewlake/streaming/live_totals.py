"""Running totals over streaming watch events that stay exact however late an event arrives.

A watermark would drop late events, and without one Spark's state store would retain every key forever.
State is therefore kept in the table: each batch appends partial aggregates (:mod:`viewlake.storage.live`).
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when, window
from pyspark.sql.streaming import StreamingQuery

from viewlake.functions.events import is_completion, is_start
from viewlake.functions.numbers import sum_or_zero
from viewlake.functions.times import utc_day
from viewlake.storage.live import LiveTableSpec, LiveTable
from viewlake.streaming.batches import make_compaction_hook, start_stream


def _sum_by_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        *(sum_or_zero(c).alias(c) for c in rows.columns if c not in keys)
    )


def _merge_profiles(partial_profiles: DataFrame) -> DataFrame:
    latest = F.max(struct("last_seen_at", "last_video_id"))
    return partial_profiles.groupBy("user_id").agg(
        F.sum("events").alias("events"),
        sum_or_zero("bytes_read").alias("bytes_read"),
        F.min("first_seen_at").alias("first_seen_at"),
        latest["last_seen_at"].alias("last_seen_at"),
        latest["last_video_id"].alias("last_video_id"),
    )


VIDEO_WINDOWS = LiveTableSpec(
    "live.video_windows",
    """window_start timestamp, window_end timestamp, video_id string,
    events bigint, starts bigint, bytes_read bigint, window_day date""",
    partial(
        _sum_by_keys, keys=["window_day", "window_start", "window_end", "video_id"]
    ),
    partition_column="window_day",
)
LENGTH_BAND_TOTALS = LiveTableSpec(
    "live.length_band_totals",
    """event_day date, length_band string,
    events bigint, starts bigint, completions bigint, bytes_read bigint""",
    partial(_sum_by_keys, keys=["event_day", "length_band"]),
)
VIEWER_PROFILES = LiveTableSpec(
    "live.viewer_profiles",
    """user_id string, events bigint, bytes_read bigint,
    first_seen_at timestamp, last_seen_at timestamp, last_video_id string""",
    _merge_profiles,
)

# Minimum video durations, in seconds, for the medium and long bands.
MEDIUM_FROM_SECONDS, LONG_FROM_SECONDS = 240, 1200


def track_video_windows(
    events: DataFrame,
    windows: LiveTable,
    checkpoint: str,
    *,
    interval: str | None = None,
    length: str = "1 hour",
    slide: str = "30 minutes",
) -> StreamingQuery:
    """Maintain each video's event, start and byte totals per sliding event-time window."""
    start = col("window.start")
    end = col("window.end")
    windowed_events = events.withColumn(
        "window", window("event_ts", length, slide)
    ).select(
        utc_day(start).alias("window_day"),
        start.alias("window_start"),
        end.alias("window_end"),
        "video_id",
        lit(1).alias("events"),
        is_start().cast("int").alias("starts"),
        "bytes_read",
    )
    return start_stream(
        windowed_events,
        windows.add,
        checkpoint,
        interval,
        make_compaction_hook(windows),
    )


def track_length_bands(
    events: DataFrame,
    videos: DataFrame,
    totals: LiveTable,
    checkpoint: str,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain daily event, start, completion and byte totals per video length band.

    Each batch is pre-aggregated before the lookup join, so a hot video contributes one row per day.
    """
    duration = col("duration_seconds")
    band = (
        when(duration >= LONG_FROM_SECONDS, "long")
        .when(duration >= MEDIUM_FROM_SECONDS, "medium")
        .when(duration > 0, "short")
        .otherwise("unknown")
    )
    band_lookup = videos.select("video_id", band.alias("length_band"))

    def write_batch(batch: DataFrame, batch_name: str) -> None:
        counts = batch.groupBy("event_day", "video_id").agg(
            count("*").alias("events"),
            count_if(is_start()).alias("starts"),
            count_if(is_completion()).alias("completions"),
            sum_or_zero("bytes_read").alias("bytes_read"),
        )
        enriched = counts.join(band_lookup, "video_id", "left").fillna(
            {"length_band": "unindexed"}
        )
        totals.add(enriched.drop("video_id"), batch_name)

    projected = events.select("event_day", "video_id", "event_type", "bytes_read")
    return start_stream(
        projected, write_batch, checkpoint, interval, make_compaction_hook(totals)
    )


def seed_viewer_profiles(profiles: LiveTable, history: DataFrame) -> None:
    """Initialize the profiles from stored history. Call before :func:`track_viewer_profiles` first runs."""
    profiles.reset(_merge_profiles(_to_partial_profiles(history)))


def track_viewer_profiles(
    events: DataFrame,
    profiles: LiveTable,
    checkpoint: str,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain one profile per viewer: event and byte totals, first and last seen times, latest video."""
    partial_profiles = _to_partial_profiles(events)
    return start_stream(
        partial_profiles,
        profiles.add,
        checkpoint,
        interval,
        make_compaction_hook(profiles),
    )


def _to_partial_profiles(events: DataFrame) -> DataFrame:
    return events.select(
        "user_id",
        lit(1).alias("events"),
        "bytes_read",
        col("event_ts").alias("first_seen_at"),
        col("event_ts").alias("last_seen_at"),
        col("video_id").alias("last_video_id"),
    )
