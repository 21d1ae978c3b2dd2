"""Video relationships derived from co-viewing, audience overlap and session transitions."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    when,
)

from viewlake.analytics.sessions import SESSION_KEYS, compute_transition_probabilities
from viewlake.functions.events import has_session
from viewlake.functions.numbers import ceil_div
from viewlake.operators.graph import connected_components, pagerank
from viewlake.operators.overlap import OverlapSearch
from viewlake.operators.partners import find_top_partners, find_connecting_edges
from viewlake.operators.skew import skew_join


def find_co_watched_videos(
    history: DataFrame, top_n: int = 10, min_shared: int = 2
) -> DataFrame:
    """Return each video's top co-watched videos by shared sessions, with cosine similarity."""
    return find_top_partners(
        _video_session_pairs(history), top_n, min_shared
    ).selectExpr(
        "item AS video_id",
        "rank AS related_rank",
        "partner AS other_video_id",
        "shared AS shared_sessions",
        "shared / sqrt(double(size) * partner_size) AS similarity",
    )


def cluster_videos(
    history: DataFrame, min_shared: int = 2, min_share: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Assign each watched video to a connected component of the co-viewing graph.

    Two videos have an edge if they share at least ``min_shared`` sessions and those make up at
    least ``min_share`` of each video's sessions.
    """
    edges = find_connecting_edges(
        _video_session_pairs(history),
        lambda sessions: _min_count_for_share(sessions, min_share),
        min_shared,
    )
    components = connected_components(edges).toDF("video_id", "cluster_id")
    cluster_sizes = components.groupBy("cluster_id").agg(
        count("*").alias("cluster_size")
    )
    return (
        history.select("video_id")
        .distinct()
        .join(skew_join(components, cluster_sizes, "cluster_id"), "video_id", "left")
        .withColumn("cluster_id", coalesce("cluster_id", "video_id"))
        .fillna({"cluster_size": 1})
    )


def find_similar_audiences(
    history: DataFrame, min_jaccard: Fraction = Fraction(3, 10), min_viewers: int = 5
) -> DataFrame:
    """Find all video pairs whose audiences have at least the given Jaccard similarity."""

    def required_overlap(viewers_a: Column, viewers_b: Column) -> Column:
        return _min_count_for_share(
            viewers_a + viewers_b, min_jaccard / (1 + min_jaccard)
        )

    def overlap_lower_bound(viewers: Column) -> Column:
        min_partner_size = greatest(
            lit(min_viewers), _min_count_for_share(viewers, min_jaccard)
        )
        impossible_overlap = viewers + 1
        return when(viewers < min_viewers, impossible_overlap).otherwise(
            required_overlap(viewers, min_partner_size)
        )

    video_viewers = (
        history.select("video_id", "user_id").distinct().toDF("item", "group")
    )
    pairs = OverlapSearch(video_viewers, overlap_lower_bound).pairs(required_overlap)
    return pairs.select(
        least("a", "b").alias("video_a"),
        greatest("a", "b").alias("video_b"),
        col("shared").alias("shared_viewers"),
        (col("shared") / (col("size_a") + col("size_b") - col("shared"))).alias(
            "jaccard"
        ),
    )


def compute_video_pagerank(history: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute weighted PageRank over the video transition graph."""
    edges = (
        compute_transition_probabilities(history)
        .drop("transitions")
        .toDF("source", "target", "weight")
    )
    return pagerank(edges, iterations).toDF("video_id", "score")


def _video_session_pairs(history: DataFrame) -> DataFrame:
    pairs = (
        history.filter(has_session())
        .select("video_id", struct(*SESSION_KEYS))
        .distinct()
    )
    return pairs.toDF("item", "group")


def _min_count_for_share(total: Column, share: Fraction) -> Column:
    """Return ``ceil(total * share)`` using exact integer arithmetic."""
    return ceil_div(total * share.numerator, share.denominator)
