"""Video performance metrics: engagement, daily rankings, trending videos and idle videos."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    greatest,
    least,
    lit,
    try_divide,
    unix_date,
)

from viewlake.functions.events import event_day, is_completion, is_start
from viewlake.functions.numbers import sum_or_zero
from viewlake.functions.times import day_start, utc_day
from viewlake.history.cleanup import distinct_events
from viewlake.operators.ranking import top_per_key


def compute_engagement(history: DataFrame, videos: DataFrame) -> DataFrame:
    """Compute distinct viewers, completion rate and watch time for each watched video.

    Events are deduplicated first. An event's watch time is the video's duration multiplied by
    the fraction of its bytes that were read.
    """
    video_sizes = videos.filter(col("size_bytes") > 0).select("video_id", "size_bytes")
    clamped_bytes = least(greatest("bytes_read", lit(0)), "size_bytes")
    totals = (
        distinct_events(history)
        .join(video_sizes, "video_id", "left")
        .groupBy("video_id")
        .agg(
            count_distinct("user_id").alias("viewers"),
            count_if(is_start()).alias("starts"),
            count_if(is_completion()).alias("completions"),
            F.sum(clamped_bytes / col("size_bytes")).alias("times_watched"),
        )
    )
    return totals.join(videos, "video_id", "left").select(
        "video_id",
        "title",
        "viewers",
        "starts",
        "completions",
        try_divide("completions", "starts").alias("completion_rate"),
        (col("duration_seconds") * col("times_watched")).alias("watched_seconds"),
    )


def compute_audience_by_video(history: DataFrame, videos: DataFrame) -> DataFrame:
    """Aggregate events, viewers, bytes and last watch time for each indexed or watched video."""
    watch_stats = history.groupBy("video_id").agg(
        count("*").alias("events"),
        count_distinct("user_id").alias("viewers"),
        sum_or_zero("bytes_read").alias("bytes_read"),
        F.max("event_ts").alias("last_watched_at"),
    )
    indexed = videos.select(
        "video_id", lit(True).alias("is_indexed"), "title", "upload_status"
    )
    defaults = {"is_indexed": False, "events": 0, "viewers": 0, "bytes_read": 0}
    return indexed.join(watch_stats, "video_id", "full").fillna(defaults)


def rank_daily_top_videos(
    history: DataFrame, videos: DataFrame, top_n: int = 10
) -> DataFrame:
    """Rank each day's top videos by distinct viewers, with their share of that day's viewers."""
    order = [desc("viewers"), "video_id"]
    ranked = top_per_key(
        _count_daily_viewers(history), ["event_day"], order, top_n, "chart_rank"
    )
    daily_totals = history.groupBy(event_day()).agg(
        count_distinct("user_id").alias("audience")
    )
    share = (col("viewers") / col("audience")).alias("audience_share")
    return (
        ranked.join(daily_totals, "event_day")
        .join(videos, "video_id", "left")
        .select("event_day", "chart_rank", "video_id", "title", "viewers", share)
    )


def find_trending_videos(
    history: DataFrame, top_n: int = 10, prior_days: int = 7
) -> DataFrame:
    """Return each day's top videos by viewer lift over their own trailing average.

    Each prior day gets one extra viewer (add-one smoothing), so a video's first viewer does not
    produce infinite lift.
    """
    window = Window.partitionBy("video_id").orderBy(unix_date("event_day"))
    prior_sum = coalesce(
        F.sum("viewers").over(window.rangeBetween(-prior_days, -1)), lit(0)
    )
    lift = prior_days * col("viewers") / (col("prior_viewer_days") + prior_days)
    trending = (
        _count_daily_viewers(history)
        .withColumn("prior_viewer_days", prior_sum)
        .withColumn("lift", lift)
        .filter(col("lift") > 1)
    )
    order = [desc("lift"), desc("viewers"), "video_id"]
    return top_per_key(trending, ["event_day"], order, top_n, "trend_rank").select(
        "event_day", "trend_rank", "video_id", "viewers", "prior_viewer_days", "lift"
    )


def find_idle_videos(
    history: DataFrame, videos: DataFrame, report_date: date, max_idle_days: int = 30
) -> DataFrame:
    """Return indexed videos never watched, or idle over ``max_idle_days``, at the report date."""
    watch_stats = (
        history.filter(col("event_ts") < day_start(lit(report_date)))
        .groupBy("video_id")
        .agg(
            F.max("event_ts").alias("last_watched_at"),
            datediff(lit(report_date), utc_day(F.max("event_ts"))).alias("idle_days"),
            count_distinct("user_id").alias("past_viewers"),
        )
    )
    return (
        videos.select("video_id", "upload_status", "size_bytes")
        .join(watch_stats, "video_id", "left")
        .filter(col("idle_days").isNull() | (col("idle_days") > max_idle_days))
        .fillna({"past_viewers": 0})
    )


def _count_daily_viewers(history: DataFrame) -> DataFrame:
    viewers = count_distinct("user_id").alias("viewers")
    return history.groupBy(event_day(), "video_id").agg(viewers)
