"""Predict at playback start whether the viewer will complete the video."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    log,
    when,
)

from viewlake.functions.events import is_completion, is_start, session_or_blank
from viewlake.functions.times import timestamp_literal
from viewlake.learning.classifier import train_and_score
from viewlake.operators.skew import skew_join
from viewlake.storage.scratch import checkpoint_dataframe

FEATURE_COLUMNS = ["viewer_habit", "video_habit", "log_duration", "has_duration"]

# Pseudo-counts, in playbacks, that smooth each completion rate toward the global rate.
_VIEWER_PRIOR, _VIDEO_PRIOR = 5, 20


def predict_completions(
    history: DataFrame, videos: DataFrame, cutoff: datetime, model_dir: str
) -> DataFrame:
    """Return the completion label and probability for each playback started at or after ``cutoff``.

    Features are the video duration and the viewer and video completion rates, using only events
    before the cutoff. The model and its metrics are saved in ``model_dir``.
    """
    before_cutoff = col("event_ts") < timestamp_literal(cutoff)
    playbacks = checkpoint_dataframe(
        history.groupBy("user_id", session_or_blank(), "video_id")
        .agg(
            F.min(when(is_start(), col("event_ts"))).alias("started_at"),
            bool_or(is_completion()).alias("completed"),
            bool_or(is_completion() & before_cutoff).alias("completed_in_time"),
        )
        .filter(col("started_at").isNotNull())
    )
    is_train = col("started_at") < timestamp_literal(cutoff)
    label = when(is_train, col("completed_in_time")).otherwise(col("completed"))
    labeled = playbacks.withColumn("completed", label)
    features = checkpoint_dataframe(_with_features(labeled, videos, is_train))
    predictions = train_and_score(
        features.filter(is_train),
        features.filter(~is_train),
        FEATURE_COLUMNS,
        "completed",
        model_dir,
    )
    return predictions.select(
        "user_id", "session_id", "video_id", "started_at", "completed", "probability"
    )


def _with_features(
    playbacks: DataFrame, videos: DataFrame, is_train: Column
) -> DataFrame:
    train_df = playbacks.filter(is_train)
    num_completions, num_starts = train_df.agg(
        count_if("completed"), count("*")
    ).first()
    global_rate = (num_completions + 1) / (num_starts + 2)

    def add_target_encoding(
        df: DataFrame, key: str, output_col: str, prior_weight: int
    ) -> DataFrame:
        """Add the smoothed, leave-one-out log odds of completion per ``key`` in the training data."""
        label_counts = train_df.groupBy(key).agg(
            count_if("completed").alias("finished"),
            count_if(~col("completed")).alias("abandoned"),
        )

        def leave_one_out(count_col: str, matches_label: Column) -> Column:
            return coalesce(count_col, lit(0)) - (is_train & matches_label).cast("int")

        finished = (
            leave_one_out("finished", col("completed")) + prior_weight * global_rate
        )
        abandoned = leave_one_out("abandoned", ~col("completed")) + prior_weight * (
            1 - global_rate
        )
        joined = skew_join(df, label_counts, key, "left")
        return joined.withColumn(output_col, log(finished / abandoned)).drop(
            "finished", "abandoned"
        )

    df = add_target_encoding(playbacks, "user_id", "viewer_habit", _VIEWER_PRIOR)
    df = add_target_encoding(df, "video_id", "video_habit", _VIDEO_PRIOR)
    durations = videos.filter(col("duration_seconds") > 0).select(
        "video_id",
        log("duration_seconds").alias("log_duration"),
        lit(1).alias("has_duration"),
    )
    return skew_join(df, durations, "video_id", "left").fillna(
        0, ["log_duration", "has_duration"]
    )
