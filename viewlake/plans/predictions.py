"""Jobs that train models on the stored watch history.

Each job saves its model and evaluation metrics to ``folder``, which must be a new directory. The
default is a scratch directory that exists for the lifetime of the application.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from viewlake.learning.churn import predict_churn
from viewlake.learning.completion import predict_completions
from viewlake.learning.embeddings import embed_videos
from viewlake.learning.forecast import forecast_traffic
from viewlake.learning.recommendations import recommend_videos
from viewlake.learning.segments import segment_viewers
from viewlake.plans.defaults import HISTORY_END, TRAINING_END
from viewlake.sources.datasets import Dataset
from viewlake.storage.scratch import create_scratch_folder

# The latest cutoff that leaves enough history to compute churn labels.
CHURN_CUTOFF = HISTORY_END - timedelta(days=14)


def video_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TRAINING_END,
    folder: str | None = None,
) -> DataFrame:
    """Recommend ten unseen videos to each viewer."""
    return recommend_videos(
        _history(spark, data_dir), cutoff, folder or create_scratch_folder(spark)
    )


def completion_prediction(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TRAINING_END,
    folder: str | None = None,
) -> DataFrame:
    """Predict whether each playback at or after the cutoff will be completed."""
    history = _history(spark, data_dir)
    videos = Dataset(spark, data_dir).read("video_index")
    return predict_completions(
        history, videos, cutoff, folder or create_scratch_folder(spark)
    )


def viewer_churn_prediction(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CHURN_CUTOFF,
    folder: str | None = None,
) -> DataFrame:
    """Predict which viewers active in the two weeks before the cutoff churn in the next two."""
    return predict_churn(
        _history(spark, data_dir), cutoff, folder or create_scratch_folder(spark)
    )


def viewer_segments(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Cluster viewers into six segments by behaviour."""
    return segment_viewers(
        _history(spark, data_dir), folder or create_scratch_folder(spark)
    )


def traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    start: datetime = TRAINING_END,
    folder: str | None = None,
) -> DataFrame:
    """Forecast a week of hourly watch events for consumer and storage capacity planning."""
    return forecast_traffic(
        _history(spark, data_dir), start, folder or create_scratch_folder(spark)
    )


def video_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train video embeddings on session watch sequences for related-video retrieval."""
    return embed_videos(_history(spark, data_dir))


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read("watch_history")
