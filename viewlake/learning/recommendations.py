"""Recommend unseen videos using collaborative filtering over all views.

Implicit-feedback ALS factorizes the user-video matrix into non-negative latent factors. Videos are
ranked per factor and by overall popularity; the ``chart`` column identifies the ranking. A viewer's
candidates are the top videos for their strongest factors, so the cost scales with the size of the
history rather than with viewers times videos.

There are several times more candidates than views, so they are ranked in arrays within each
viewer's row, using the broadcast top N of each ranking. Only viewers who have seen too many videos
for the top N have their candidates exploded into rows and distributed across tasks. Both paths
produce the same recommendations.
"""

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_position,
    arrays_zip,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    element_at,
    explode,
    least,
    lit,
    log2,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    zip_with,
)

from viewlake.functions.times import timestamp_literal
from viewlake.learning.quality import save_metrics
from viewlake.operators.ordered import number_by_count, running_sum, scan_in_order
from viewlake.operators.ranking import top_per_key
from viewlake.operators.skew import skew_join, prevent_broadcast
from viewlake.session import task_count
from viewlake.storage.scratch import stage_as_parquet

NUM_FACTORS = 24
TOP_FACTORS_PER_VIEWER = 2
POPULARITY_WEIGHT = 20.0
# Number of top videos to broadcast per ranking. Does not affect the results.
HEAD_RANKS = 1000

_USER_VIDEO_KEYS = ["user_id", "video_id"]
_RANKING_ORDER = ["descending", "video_id"]
_POPULARITY_RANKING_ID = -1
_RANKS_PER_BLOCK = 10_000


@dataclass(frozen=True)
class Recommender:
    """ALS model with per-viewer and per-video latent factors.

    ``viewers`` holds the user ID, number of videos seen and user factors (``tastes``).
    ``videos`` holds the video ID, share of views and item factors (``appeal``).
    """

    viewers: DataFrame
    videos: DataFrame

    @classmethod
    def train(cls, interactions: DataFrame, model_dir: str) -> "Recommender":
        """Train on user-video pairs, which must already be deduplicated, and save the model."""
        viewers = _assign_integer_ids(interactions, "user_id")
        videos = _assign_integer_ids(interactions, "video_id")
        if num_views := interactions.count():
            indexed = interactions.join(
                viewers.selectExpr("user_id", "id AS user"), "user_id"
            )
            indexed = indexed.join(
                videos.selectExpr("video_id", "id AS item"), "video_id"
            )
            als = ALS(rank=NUM_FACTORS, maxIter=8, regParam=0.1, alpha=5.0, seed=0)
            als.setImplicitPrefs(True).setNonnegative(True)
            als.setNumBlocks(task_count(interactions.sparkSession, num_views))
            model = als.fit(
                indexed.selectExpr("user", "item", "1 AS rating").sort(1, 2)
            )
            user_factors = model.userFactors
            item_factors = model.itemFactors
        else:
            user_factors = item_factors = viewers.selectExpr(
                "id", "array(0F) AS features"
            )

        factors = viewers.join(user_factors, "id").toDF(
            "id", "user_id", "seen_videos", "tastes"
        )
        factors.drop("id").write.parquet(f"{model_dir}/viewers")
        view_share = (col("views") / num_views).alias("share")
        factors = videos.join(item_factors.toDF("id", "appeal"), "id")
        factors.select("video_id", view_share, "appeal").write.parquet(
            f"{model_dir}/videos"
        )
        return cls.load(interactions.sparkSession, model_dir)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Recommender":
        return cls(
            spark.read.parquet(f"{model_dir}/viewers"),
            spark.read.parquet(f"{model_dir}/videos"),
        )

    def best(
        self, interactions: DataFrame, k: int, head_ranks: int = HEAD_RANKS
    ) -> DataFrame:
        """Return each viewer's top ``k`` unseen videos.

        The columns are ``user_id, rec_rank, video_id, score, popular_id``, where ``popular_id`` is
        the unseen video that the popularity baseline would recommend at that rank.
        """
        fits_in_head = col("seen_videos") + k <= head_ranks
        light_viewer_model = replace(self, viewers=self.viewers.filter(fits_in_head))
        heavy_viewer_model = replace(
            self, viewers=stage_as_parquet(self.viewers.filter(~fits_in_head))
        )
        light_viewer_recs = light_viewer_model._best_in_heads(
            interactions, k, head_ranks
        )
        return light_viewer_recs.unionByName(
            heavy_viewer_model._best_in_whole_charts(interactions, k)
        )

    def candidates(self, interactions: DataFrame, k: int) -> DataFrame:
        """Generate scored unseen videos for each viewer, at least ``k`` from each of their rankings."""
        viewer_rankings = self.viewers.withColumn(
            "chart", explode(_viewer_ranking_ids())
        )
        ranking_ids = broadcast(viewer_rankings.select("chart").distinct())
        scans = {"place": running_sum(lit(1))}
        entries = self._entries().join(ranking_ids, "chart", "left_semi")
        rankings = scan_in_order(entries, ["chart"], _RANKING_ORDER, scans)
        retrieved = skew_join(
            prevent_broadcast(_candidate_rank_blocks(viewer_rankings, k)),
            rankings,
            ["chart", "place"],
        )
        unseen = retrieved.select(_USER_VIDEO_KEYS).subtract(interactions)

        score = _score(col("appeal"), col("share")).alias("score")
        with_factors = unseen.join(self.viewers, "user_id").join(
            self.videos, "video_id"
        )
        return with_factors.select(*_USER_VIDEO_KEYS, "share", score)

    def _best_in_whole_charts(self, interactions: DataFrame, k: int) -> DataFrame:
        candidates = stage_as_parquet(
            self.candidates(interactions.join(self.viewers, "user_id", "left_semi"), k)
        )

        def select_top_k(score_col: str) -> DataFrame:
            order = [desc(score_col), "video_id"]
            return top_per_key(candidates, ["user_id"], order, k, "rec_rank")

        baseline = select_top_k("share").selectExpr(
            "user_id", "rec_rank", "video_id AS popular_id"
        )
        return (
            select_top_k("score").drop("share").join(baseline, ["user_id", "rec_rank"])
        )

    def _best_in_heads(
        self, interactions: DataFrame, k: int, head_ranks: int
    ) -> DataFrame:
        top_videos = stage_as_parquet(self._heads(head_ranks))
        top_video_ids = top_videos.select(
            explode("head.video_id").alias("video_id")
        ).distinct()
        seen_by_viewer = (
            interactions.join(broadcast(top_video_ids), "video_id", "left_semi")
            .groupBy("user_id")
            .agg(collect_list("video_id").alias("known"))
        )
        max_rank = (col("seen_videos") + k).cast("int")
        viewers = self.viewers.join(seen_by_viewer, "user_id", "left").withColumns(
            {"charts": _viewer_ranking_ids(), "depth": _rank_depth(max_rank)}
        )
        candidate_cols = [f"top_{i}" for i in range(TOP_FACTORS_PER_VIEWER + 1)]
        for i, candidate_col in enumerate(candidate_cols):
            viewers = (
                viewers.withColumn("chart", col("charts")[i])
                .join(broadcast(top_videos), ["chart", "depth"], "left")
                .withColumn(candidate_col, F.slice("head", 1, max_rank))
                .drop("head")
            )

        def build_sort_key(video: Column) -> Column:
            negated_score = -_score(video["appeal"], video["share"])
            return struct(
                negated_score.alias("descending"), video["video_id"].alias("video_id")
            )

        def take_unseen(video_ids_col: str) -> Column:
            return F.slice(
                array_except(video_ids_col, coalesce("known", array())), 1, k
            )

        def attach_score(video_id: Column) -> Column:
            position = array_position("ranked_ids", video_id).cast("int")
            score = -element_at("ranked", position)["descending"]
            return struct(video_id.alias("video_id"), score.alias("score"))

        recommendations = transform(take_unseen("ranked_ids"), attach_score).alias(
            "pick"
        )
        baseline = take_unseen(f"{candidate_cols[-1]}.video_id").alias("popular_id")
        return (
            viewers.withColumn(
                "ranked", sort_array(transform(concat(*candidate_cols), build_sort_key))
            )
            .withColumn("ranked_ids", col("ranked.video_id"))
            .select("user_id", arrays_zip(recommendations, baseline).alias("lists"))
            .select("user_id", posexplode(F.slice("lists", 1, k)))
            .selectExpr(
                "user_id", "pos + 1 AS rec_rank", "col.pick.*", "col.popular_id"
            )
        )

    def _heads(self, head_ranks: int) -> DataFrame:
        """Return ``chart, depth, head``: each ranking's top ``2 ** depth`` videos, up to ``head_ranks``.

        Precomputing every depth limits each viewer's row to at most twice the videos it needs.
        """
        top_entries = top_per_key(
            self._entries(), ["chart"], _RANKING_ORDER, head_ranks, "place"
        )
        depths = sequence(_rank_depth(col("place")), _rank_depth(lit(head_ranks)))
        video = struct("place", "video_id", "share", "appeal")
        return (
            self.videos.join(broadcast(stage_as_parquet(top_entries)), "video_id")
            .withColumn("depth", explode(depths))
            .groupBy("chart", "depth")
            .agg(sort_array(collect_list(video)).alias("head"))
        )

    def _entries(self) -> DataFrame:
        """Return ``chart, descending, video_id``: each video's sort key per factor and for popularity."""
        scores = posexplode(concat(array("share"), "appeal")).alias("chart", "standing")
        return self.videos.select("video_id", scores).select(
            (col("chart") + _POPULARITY_RANKING_ID).alias("chart"),
            (-col("standing")).alias("descending"),
            "video_id",
        )


def recommend_videos(
    history: DataFrame, cutoff: datetime, model_dir: str, k: int = 10
) -> DataFrame:
    """Train on events before ``cutoff`` and return the top ``k`` unseen videos for every viewer.

    The model is saved in ``model_dir``, along with its hit rate on the later events and that of a
    popularity baseline.
    """
    is_train = col("event_ts") < timestamp_literal(cutoff)
    interactions = stage_as_parquet(
        history.filter(is_train).select(_USER_VIDEO_KEYS).distinct()
    )
    model = Recommender.train(interactions, model_dir)
    top_k = stage_as_parquet(model.best(interactions, k))
    recommendations = top_k.select("user_id", "rec_rank", "video_id", "score")
    baseline = top_k.selectExpr("user_id", "popular_id AS video_id")
    holdout = (
        history.filter(~is_train)
        .select(_USER_VIDEO_KEYS)
        .subtract(interactions)
        .join(model.videos, "video_id", "left_semi")
        .transform(
            skew_join, interactions.select("user_id").distinct(), "user_id", "left_semi"
        )
    )
    hit_rates = _compute_hit_rates(
        holdout, hit_rate=recommendations, baseline_hit_rate=baseline
    )
    save_metrics(history.sparkSession, model_dir, hit_rates)
    return recommendations


def _assign_integer_ids(interactions: DataFrame, key: str) -> DataFrame:
    """Assign the integer IDs that ALS requires, returning ``key, views, id``."""
    counts = stage_as_parquet(interactions.groupBy(key).agg(count("*").alias("views")))
    return stage_as_parquet(number_by_count(counts, key, "views", "id"))


def _viewer_ranking_ids() -> Column:
    """Return the ranking IDs of a viewer's strongest factors, followed by the popularity ranking ID."""
    indexed_factors = transform(
        "tastes", lambda weight, i: struct(-weight, i.alias("chart"))
    )
    sorted_ids = sort_array(indexed_factors)["chart"]
    return array_append(
        F.slice(sorted_ids, 1, TOP_FACTORS_PER_VIEWER), _POPULARITY_RANKING_ID
    )


def _score(item_factors: Column, view_share: Column) -> Column:
    """Score a video as the dot product of user and item factors plus a popularity boost."""
    products = zip_with(
        "tastes",
        item_factors,
        lambda user_factor, item_factor: user_factor * item_factor,
    )
    dot_product = aggregate(products, lit(0.0), lambda acc, x: acc + x)
    return dot_product + POPULARITY_WEIGHT * view_share


def _rank_depth(rank: Column) -> Column:
    return ceil(log2(rank))


def _candidate_rank_blocks(viewer_rankings: DataFrame, k: int) -> DataFrame:
    """Generate enough top ranks per viewer to cover ``k`` unseen videos, repartitioned in blocks."""
    max_rank = col("seen_videos") + k
    block_start = col("first_place")
    ranks = sequence(block_start, least(block_start + _RANKS_PER_BLOCK - 1, max_rank))
    block_starts = sequence(lit(1), max_rank, lit(_RANKS_PER_BLOCK))
    return (
        viewer_rankings.withColumn("first_place", explode(block_starts))
        .repartition("user_id", "chart", "first_place")
        .select("user_id", "chart", explode(ranks).alias("place"))
    )


def _compute_hit_rates(
    holdout: DataFrame, **recs_by_metric: DataFrame
) -> dict[str, float | None]:
    """For each recommendation set, compute the fraction of holdout viewers with at least one hit."""
    for name, recommendations in recs_by_metric.items():
        hits = recommendations.select(*_USER_VIDEO_KEYS, lit(1).alias(name))
        holdout = holdout.join(hits, _USER_VIDEO_KEYS, "left").fillna({name: 0})
    per_viewer = holdout.groupBy("user_id").agg(
        *(F.max(name).alias(name) for name in recs_by_metric)
    )
    return (
        per_viewer.agg(*(avg(name).alias(name) for name in recs_by_metric))
        .first()
        .asDict()
    )
