"""Audit reports for the history table: daily volume, late arrivals and data quality."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    when,
)

from viewlake.functions.events import (
    EVENT_COLUMNS,
    event_day,
    has_session,
    is_completion,
    is_start,
)
from viewlake.functions.numbers import sum_or_zero
from viewlake.functions.times import utc_day


def count_rows_per_day(history: DataFrame, count_col: str) -> DataFrame:
    """Count rows per ``event_day`` into a column named ``count_col``."""
    return history.groupBy("event_day").agg(count("*").alias(count_col))


def compute_daily_totals(history: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute row count, distinct viewers, bytes read and any ``extra_aggs`` per ``event_day``."""
    return history.groupBy("event_day").agg(
        count("*").alias("row_count"),
        count_distinct("user_id").alias("viewers"),
        sum_or_zero("bytes_read").alias("bytes_read"),
        *extra_aggs,
    )


def build_daily_report(history: DataFrame) -> DataFrame:
    """Aggregate events, viewers, videos and bytes read by ``event_day`` and event type."""
    return history.groupBy("event_day", "event_type").agg(
        count("*").alias("events"),
        count_distinct("user_id").alias("viewers"),
        count_distinct("video_id").alias("videos"),
        sum_or_zero("bytes_read").alias("bytes_read"),
    )


def summarize_late_arrivals(history: DataFrame) -> DataFrame:
    """Report late-arriving events, future-dated events and the last ingestion time per event day."""
    events = history.select(
        event_day(),
        utc_day("ingested_at").alias("ingest_day"),
        "event_ts",
        "ingested_at",
    )
    return events.groupBy("event_day").agg(
        count("*").alias("events"),
        count_if(col("ingest_day") > col("event_day")).alias("late_events"),
        count_if(col("event_ts") > col("ingested_at")).alias("future_events"),
        count_distinct("ingest_day").alias("ingest_days"),
        F.max(datediff("ingest_day", "event_day")).alias("max_days_late"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def profile_data_quality(history: DataFrame, videos: DataFrame) -> DataFrame:
    """Count rows per ingestion day for each data quality issue that validation does not reject."""
    issue_checks = {
        "other_types": ~is_start() & ~is_completion(),
        "no_session": ~has_session(),
        "padded_ids": _is_padded("video_id") | _is_padded("user_id"),
        "null_bytes": col("bytes_read").isNull(),
        "negative_bytes": col("bytes_read") < 0,
    }
    # Pre-aggregate to one row per day and video so that hot keys do not skew the join.
    video_counts = (
        history.groupBy(utc_day("ingested_at").alias("ingest_day"), *EVENT_COLUMNS)
        .agg(count("*").alias("copies"))
        .groupBy("ingest_day", "video_id")
        .agg(
            F.sum("copies").alias("row_count"),
            *(
                sum_or_zero(when(check, col("copies"))).alias(name)
                for name, check in issue_checks.items()
            ),
            F.sum(col("copies") - 1).alias("surplus_rows"),
        )
    )
    indexed_videos = videos.select("video_id", lit(True).alias("is_indexed"))
    return (
        video_counts.join(indexed_videos, "video_id", "left")
        .groupBy("ingest_day")
        .agg(
            *(F.sum(name).alias(name) for name in ["row_count", *issue_checks]),
            sum_or_zero(when(col("is_indexed").isNull(), col("row_count"))).alias(
                "unknown_videos"
            ),
            F.sum("surplus_rows").alias("surplus_rows"),
        )
    )


def _is_padded(column: str) -> Column:
    return col(column).startswith(" ") | col(column).endswith(" ")
