"""Cluster viewers into behavioural segments with k-means."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    count_if,
    lit,
    log,
    stddev_pop,
    struct,
)

from viewlake.functions.events import is_completion
from viewlake.functions.times import utc_day
from viewlake.learning.quality import save_metrics
from viewlake.storage.scratch import checkpoint_dataframe

# k-means can converge to a poor local optimum, so retry with a new seed above this threshold.
_ACCEPTABLE_UNEXPLAINED_VARIANCE = 0.2
_MAX_KMEANS_RUNS = 4


def segment_viewers(
    history: DataFrame, output_dir: str, num_segments: int = 6
) -> DataFrame:
    """Return each viewer's activity metrics and assigned ``segment``.

    Segment sizes and unscaled centroids are written to ``segments`` under ``output_dir``.
    """
    viewers = checkpoint_dataframe(
        history.groupBy("user_id").agg(
            F.count("*").alias("events"),
            count_distinct(utc_day("event_ts")).alias("active_days"),
            count_distinct("video_id").alias("videos"),
            (count_if(is_completion()) / F.count("*")).alias("completion_share"),
        )
    )
    if viewers.isEmpty():
        return viewers.withColumn("segment", lit(0))

    features = {
        f"log_{name}": log(name) for name in ("events", "active_days", "videos")
    }
    features["completion_share"] = col("completion_share")
    scaled_df, total_ss = _standardize_features(viewers, list(features.values()))
    model = _fit_best_kmeans(
        scaled_df, num_segments, _ACCEPTABLE_UNEXPLAINED_VARIANCE * total_ss
    )
    assignments = model.transform(scaled_df).select(*viewers.columns, "segment")

    centroid_cols = [avg(feature).alias(name) for name, feature in features.items()]
    summary = assignments.groupBy("segment").agg(
        F.count("*").alias("viewers"), *centroid_cols
    )
    summary.write.parquet(f"{output_dir}/segments")
    unexplained_share = model.summary.trainingCost / total_ss if total_ss else 0.0
    save_metrics(
        history.sparkSession, output_dir, {"unexplained_share": unexplained_share}
    )
    return assignments


def _standardize_features(
    viewers: DataFrame, feature_cols: list[Column]
) -> tuple[DataFrame, int]:
    """Return the viewers with z-scored ``features``, and the features' total sum of squares."""
    stat_cols = [struct(avg(feature), stddev_pop(feature)) for feature in feature_cols]
    count, *stats = viewers.agg(F.count("*"), *stat_cols).first()
    scaled_cols = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(feature_cols, stats, strict=True)
        if stddev > 1e-12
    ]
    features = array_to_vector(array(*scaled_cols or [lit(0.0)]))
    return viewers.withColumn("features", features), count * len(scaled_cols)


def _fit_best_kmeans(
    df: DataFrame, num_segments: int, acceptable_cost: float
) -> KMeansModel:
    models = []
    for seed in range(_MAX_KMEANS_RUNS):
        models.append(
            KMeans(k=num_segments, seed=seed, tol=0.01, predictionCol="segment").fit(df)
        )
        if models[-1].summary.trainingCost <= acceptable_cost:
            break
    return min(models, key=lambda model: model.summary.trainingCost)
