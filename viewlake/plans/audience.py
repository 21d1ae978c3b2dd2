"""Exact and approximate reports on sessions, videos, viewers and traffic from the stored history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from viewlake.analytics import charts, estimates, related, sessions, traffic, viewers
from viewlake.plans.defaults import HISTORY_END
from viewlake.sources.datasets import Dataset
from viewlake.storage.warehouse import Warehouse


def playback_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair starts and completions into one row per playback, with its outcome and elapsed time."""
    return sessions.build_playbacks(_history(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each viewing session: span, videos, completions, bytes, first and last video."""
    return sessions.summarize_sessions(_history(spark, data_dir))


def next_video_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count video-to-video transitions within sessions, as the basis for autoplay."""
    return sessions.compute_transition_probabilities(_history(spark, data_dir))


def video_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report audience, completion rate and estimated watch time for every watched video."""
    return charts.compute_engagement(
        _history(spark, data_dir), _read_video_index(spark, data_dir)
    )


def daily_top_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten videos by viewer count for each day."""
    return charts.rank_daily_top_videos(
        _history(spark, data_dir), _read_video_index(spark, data_dir)
    )


def trending_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's top ten videos by audience growth relative to their own previous week."""
    return charts.find_trending_videos(_history(spark, data_dir))


def cold_videos(
    spark: SparkSession, data_dir: str, report_date: date = HISTORY_END.date()
) -> DataFrame:
    """Find indexed videos with no views for thirty days, and report their storage usage."""
    return charts.find_idle_videos(
        _history(spark, data_dir), _read_video_index(spark, data_dir), report_date
    )


def user_recent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each viewer's history page: the twenty latest videos that are still indexed."""
    return viewers.get_recent_history(
        _history(spark, data_dir), _read_video_index(spark, data_dir)
    )


def continue_watching(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the playable videos that each viewer has started and not finished since."""
    return viewers.find_unfinished_videos(
        _history(spark, data_dir), _read_video_index(spark, data_dir)
    )


def rolling_active_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact rolling 1-, 7- and 28-day active viewer counts for each day."""
    return viewers.count_rolling_active_viewers(_history(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-by-week viewer retention for each weekly cohort."""
    return viewers.compute_weekly_retention(_history(spark, data_dir))


def bandwidth_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the bytes served by hour, day, month and overall, after deduplicating events."""
    return traffic.compute_bandwidth(_history(spark, data_dir))


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent sessions per day, for capacity planning."""
    return traffic.compute_peak_concurrency(_history(spark, data_dir))


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hourly ingestion spikes and drops relative to the same hour in the previous week."""
    return traffic.detect_ingestion_anomalies(_history(spark, data_dir))


def co_watched_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each video, list the ten videos most often watched in the same session."""
    return related.find_co_watched_videos(_history(spark, data_dir))


def co_watch_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster videos linked by shared sessions into collections, such as series."""
    return related.cluster_videos(_history(spark, data_dir))


def video_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank videos by PageRank over the graph of video-to-video transitions."""
    return related.compute_video_pagerank(_history(spark, data_dir))


def approx_similar_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of videos with similar audiences, with no false negatives."""
    return related.find_similar_audiences(_history(spark, data_dir))


def approx_unique_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily viewer sketches per video and estimate weekly and all-time viewers from them."""
    sketches = Warehouse.scratch(spark).create(estimates.VIEWER_SKETCHES)
    sketches.append(estimates.build_daily_viewer_sketches(_history(spark, data_dir)))
    return estimates.estimate_unique_viewers(sketches.read())


def approx_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail latency between an event and its ingestion for each day."""
    return estimates.estimate_ingest_lag(_history(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the videos, users and session ids that account for at least 0.1% of all rows."""
    return estimates.find_heavy_hitters(_history(spark, data_dir))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audience union and intersection for every pair of the fifty busiest videos."""
    return estimates.estimate_audience_overlap(_history(spark, data_dir))


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read("watch_history")


def _read_video_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read("video_index")
