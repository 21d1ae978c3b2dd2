"""Approximate metrics from mergeable sketches, whose size is bounded regardless of data volume."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    count,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    row_number,
    sequence,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from viewlake.functions.events import event_day
from viewlake.functions.times import seconds_between, utc_day, week_start
from viewlake.storage.tables import TableSpec

VIEWER_SKETCHES = TableSpec(
    "analytics.viewer_sketches",
    "video_id string, viewers binary, event_day date",
    partition_column="event_day",
)

# 2^13 entries per sketch give a standard error of about 1.1%.
_LOG2_SKETCH_ENTRIES = 13
# Number of tasks that pre-aggregate frequent-items sketches before the final merge.
_MERGE_TASKS = 256


def build_daily_viewer_sketches(history: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of viewers for each video and day."""
    sketch = hll_sketch_agg(_viewer_hash(), _LOG2_SKETCH_ENTRIES)
    return history.groupBy("video_id", event_day()).agg(sketch.alias("viewers"))


def estimate_unique_viewers(sketches: DataFrame) -> DataFrame:
    """Estimate weekly and all-time unique viewers per video from daily sketches.

    All-time rows have a null ``week_start``.
    """
    periods = array(week_start("event_day"), lit(None))
    return (
        sketches.withColumn("week_start", explode(periods))
        .groupBy("video_id", "week_start")
        .agg(hll_sketch_estimate(hll_union_agg("viewers")).alias("viewers_estimate"))
    )


def estimate_ingest_lag(history: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate p50, p95 and p99 ingestion lag in seconds for each ingestion day."""
    quantiles = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
    lag = seconds_between("event_ts", "ingested_at")
    estimates = percentile_approx(
        lag, list(quantiles.values()), math.ceil(1 / rank_error)
    )
    return history.groupBy(utc_day("ingested_at").alias("ingest_day")).agg(
        count("*").alias("events"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
    )


def find_heavy_hitters(history: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find video, user and session ids that account for at least ``min_share`` of all rows.

    A frequent-items sketch of ``m`` entries overcounts by at most ``3.5 / m`` of the rows and never
    undercounts. The sketch is sized to keep this error under half of ``min_share``, so no heavy
    hitter is missed and no id with less than half of that share is reported.
    """
    key_columns = ["video_id", "user_id", "session_id"]
    sketch_size = lit(math.ceil(7 / min_share))

    def call_top_k(operation: str, value: Column) -> Column:
        return call_function(f"approx_top_k_{operation}", value, sketch_size)

    partial_sketches = (
        history.withColumn("merge_task", spark_partition_id() % _MERGE_TASKS)
        .groupBy("merge_task")
        .agg(
            count("*").alias("rows"),
            *(call_top_k("accumulate", col(name)).alias(name) for name in key_columns),
        )
    )
    return (
        partial_sketches.unpivot("rows", key_columns, "key_column", "sketch")
        .groupBy("key_column")
        .agg(
            F.sum("rows").alias("rows"),
            call_top_k("combine", col("sketch")).alias("sketch"),
        )
        .select("key_column", "rows", inline(call_top_k("estimate", col("sketch"))))
        .filter(col("item").isNotNull() & (col("count") / col("rows") >= min_share))
        .select("key_column", "item", "count")
        .toDF("key_column", "key_value", "events_estimate")
    )


def estimate_audience_overlap(history: DataFrame, top_n: int = 50) -> DataFrame:
    """Estimate combined and shared viewers for pairs of videos using theta sketches.

    Covers every pair among the ``top_n`` videos with the most events.
    """
    busiest = (
        history.groupBy("video_id")
        .count()
        .orderBy(desc("count"), "video_id")
        .limit(top_n)
    )
    position = row_number().over(Window.orderBy("video_id")).alias("place")
    sketches = (
        history.join(broadcast(busiest.select("video_id", position)), "video_id")
        .groupBy("place", "video_id")
        .agg(theta_sketch_agg(_viewer_hash(), _LOG2_SKETCH_ENTRIES))
    )
    prior_positions = explode(sequence(lit(0), col("place") - 1))
    left = sketches.toDF("place", "video_a", "audience_a")
    right = sketches.toDF("place", "video_b", "audience_b").withColumn(
        "place", prior_positions
    )
    reach = theta_sketch_estimate(
        theta_union("audience_a", "audience_b", _LOG2_SKETCH_ENTRIES)
    )
    shared = theta_sketch_estimate(theta_intersection("audience_a", "audience_b"))
    return left.join(right, "place").select(
        "video_a",
        "video_b",
        reach.alias("reach_estimate"),
        least(shared, reach).alias("shared_estimate"),
    )


def _viewer_hash() -> Column:
    """Hash ``user_id`` for use in sketches, which would otherwise skip empty strings."""
    return xxhash64("user_id")
