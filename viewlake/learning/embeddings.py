"""Video embeddings learned from the order of videos within sessions."""

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    greatest,
    lit,
    sqrt,
    transform,
    zip_with,
)

from viewlake.analytics.sessions import count_adjacent_videos
from viewlake.operators.ordered import number_by_count
from viewlake.operators.skew import skew_join
from viewlake.session import task_count
from viewlake.storage.scratch import checkpoint_dataframe


def embed_videos(
    history: DataFrame, dimensions: int = 32, iterations: int = 6, seed: int = 0
) -> DataFrame:
    """Return ``video_id, transitions, embedding`` for every video in the history.

    Embeddings are L2-normalized, and their dot product is high for videos that are played
    consecutively or share neighbours. ``transitions`` is the number of observations behind an
    embedding; it is 0 for a video that was never started directly before or after another.

    The co-occurrence matrix of adjacent videos is factorized with implicit-feedback ALS, which keeps
    the vectors distributed; Word2Vec would replicate all of them on every node.
    """
    adjacent_pairs = checkpoint_dataframe(count_adjacent_videos(history))
    zero_counts = history.select("video_id", lit(0).alias("transitions"))
    by_video = (
        adjacent_pairs.select("video_id", "transitions")
        .union(zero_counts)
        .groupBy("video_id")
    )
    totals = checkpoint_dataframe(
        by_video.agg(F.sum("transitions").alias("transitions"))
    )
    num_entries = adjacent_pairs.count() + totals.count()
    if num_entries == 0:
        return totals.withColumn("embedding", array().cast("array<float>"))

    videos = checkpoint_dataframe(
        number_by_count(totals, "video_id", "transitions", "id")
    )
    als = ALS(rank=dimensions, regParam=0.05, implicitPrefs=True, alpha=40.0, seed=seed)
    als.setMaxIter(iterations).setNumBlocks(
        task_count(history.sparkSession, num_entries)
    )
    model = als.fit(_association_matrix(adjacent_pairs, videos))

    # Sum each video's row and column factors to capture both adjacency and shared neighbours.
    factors = model.userFactors.toDF("id", "as_row").join(model.itemFactors, "id")
    summed = factors.select(
        "id", zip_with("as_row", "features", lambda a, b: a + b).alias("sum")
    )
    norm = sqrt(aggregate("sum", lit(0.0), lambda acc, x: acc + x * x))
    normalized = transform("sum", lambda x: (x / col("length")).cast("float"))
    return videos.join(
        summed.withColumn("length", greatest(norm, lit(1e-30))), "id"
    ).select("video_id", "transitions", normalized.alias("embedding"))


def _association_matrix(adjacent_pairs: DataFrame, videos: DataFrame) -> DataFrame:
    """Normalize transition counts by both videos' totals to reduce popularity bias."""
    ids = videos.select("video_id", "id", "transitions")
    with_row_ids = skew_join(
        adjacent_pairs, ids.toDF("video_id", "user", "row_total"), "video_id"
    )
    entries = skew_join(
        with_row_ids,
        ids.toDF("other_video_id", "item", "column_total"),
        "other_video_id",
    )
    weight = col("transitions") / sqrt("row_total") / sqrt("column_total")
    diagonal = videos.select("id", "id", lit(1.0))
    return entries.select("user", "item", weight.alias("rating")).union(diagonal)
