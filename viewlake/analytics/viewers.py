"""Viewer analytics: recent history, unfinished videos, active viewers and cohort retention."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    desc,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)

from viewlake.functions.events import event_day, is_completion, is_start
from viewlake.functions.numbers import sum_or_zero
from viewlake.functions.times import utc_day, week_start
from viewlake.operators.ranking import top_per_key
from viewlake.operators.skew import skew_join

_USER_VIDEO_KEYS = ["user_id", "video_id"]


def get_recent_history(
    history: DataFrame, videos: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return each viewer's most recently watched videos among those still indexed."""
    watch_stats = history.groupBy(*_USER_VIDEO_KEYS).agg(
        F.max("event_ts").alias("last_watched_at"),
        count_distinct(utc_day("event_ts")).alias("days_watched"),
        bool_or(is_completion()).alias("ever_completed"),
    )
    indexed = watch_stats.join(videos, "video_id", "left_semi")
    order = [desc("last_watched_at"), "video_id"]
    recent = top_per_key(indexed, ["user_id"], order, top_n, "recency_rank")
    return recent.join(videos.select("video_id", "title"), "video_id").select(
        "user_id",
        "recency_rank",
        "video_id",
        "title",
        "last_watched_at",
        "days_watched",
        "ever_completed",
    )


def find_unfinished_videos(history: DataFrame, videos: DataFrame) -> DataFrame:
    """Find the playable videos that each viewer has started and not completed since."""
    last_completions = (
        history.filter(is_completion())
        .groupBy(*_USER_VIDEO_KEYS)
        .agg(F.max("event_ts").alias("completed_at"))
    )
    starts = history.filter(is_start()).select(*_USER_VIDEO_KEYS, "event_ts")
    has_completion = col("completed_at").isNotNull()
    unfinished = (
        skew_join(starts, last_completions, _USER_VIDEO_KEYS, "left")
        .filter(~has_completion | (col("event_ts") > col("completed_at")))
        .groupBy(*_USER_VIDEO_KEYS)
        .agg(
            count_distinct("event_ts").alias("open_starts"),
            F.max("event_ts").alias("last_started_at"),
            bool_or(has_completion).alias("finished_before"),
        )
    )
    playable = videos.filter(col("upload_status") == "completed")
    return unfinished.join(playable, "video_id").select(
        *_USER_VIDEO_KEYS, "title", "open_starts", "last_started_at", "finished_before"
    )


def count_rolling_active_viewers(
    history: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count exact distinct viewers per rolling window, plus new viewers, for each active day.

    A viewer is attributed only to their most recent active day, so each window counts them once.
    Only a histogram of the gaps between active days is exploded, not the per-viewer rows.
    """
    user_window = Window.partitionBy("user_id").orderBy("event_day")
    gap_days = datediff(lead("event_day").over(user_window), "event_day")
    gap_histogram = (
        history.select("user_id", event_day())
        .distinct()
        .select(
            "event_day",
            least(gap_days, lit(max(window_days))).alias("gap"),
            lag("event_day").over(user_window).isNull().alias("is_first"),
        )
        .groupBy("event_day", "gap", "is_first")
        .count()
    )
    age, viewers = col("age"), col("count")
    return (
        gap_histogram.withColumn("age", explode(sequence(lit(0), col("gap") - 1)))
        .groupBy(date_add("event_day", age).alias("event_day"))
        .agg(
            *(
                sum_or_zero(when(age < n, viewers)).alias(f"active_{n}d")
                for n in window_days
            ),
            sum_or_zero(when((age == 0) & col("is_first"), viewers)).alias(
                "new_viewers"
            ),
            bool_or(age == 0).alias("is_active_day"),
        )
        .filter("is_active_day")
        .drop("is_active_day")
    )


def compute_weekly_retention(history: DataFrame) -> DataFrame:
    """Compute active viewers and retention rate by week for each weekly cohort."""
    cohort_week = F.min("week").over(Window.partitionBy("user_id"))
    week_no = (datediff("week", "cohort_week") / 7).cast("int").alias("week_no")
    # The whole cohort is active in its first week, so the maximum weekly count is the cohort size.
    cohort_size = F.max("active_viewers").over(Window.partitionBy("cohort_week"))
    return (
        history.select("user_id", week_start(utc_day("event_ts")).alias("week"))
        .distinct()
        .withColumn("cohort_week", cohort_week)
        .groupBy("cohort_week", week_no)
        .agg(count("*").alias("active_viewers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_viewers") / col("cohort_size"))
    )
