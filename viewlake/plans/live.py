"""Jobs that stream the watch log into continuously updated tables and return those tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from viewlake.messages.watch import parse_watch_events
from viewlake.plans.defaults import CLOCK
from viewlake.sources.datasets import Dataset
from viewlake.storage.warehouse import Warehouse
from viewlake.streaming import live_playbacks, live_sessions, live_totals


def stream_video_windows(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Aggregate events, starts and bytes per video in one-hour windows sliding every 30 minutes."""
    events, warehouse, checkpoint = _create_event_stream(spark, data_dir, clock)
    windows = live_totals.VIDEO_WINDOWS.create(warehouse)
    live_totals.track_video_windows(events, windows, checkpoint).awaitTermination()
    return windows.read().drop("window_day")


def stream_enriched_watches(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Join events to the video index and maintain daily totals by video length."""
    events, warehouse, checkpoint = _create_event_stream(spark, data_dir, clock)
    totals = live_totals.LENGTH_BAND_TOTALS.create(warehouse)
    videos = Dataset(spark, data_dir).read("video_index")
    live_totals.track_length_bands(
        events, videos, totals, checkpoint
    ).awaitTermination()
    return totals.read()


def stream_viewer_state(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Maintain one profile per viewer, seeded from the stored history."""
    events, warehouse, checkpoint = _create_event_stream(spark, data_dir, clock)
    profiles = live_totals.VIEWER_PROFILES.create(warehouse)
    live_totals.seed_viewer_profiles(
        profiles, Dataset(spark, data_dir).read("watch_history")
    )
    live_totals.track_viewer_profiles(events, profiles, checkpoint).awaitTermination()
    return profiles.read()


def stream_viewing_sessions(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Sessionize each viewer's events, splitting on inactivity gaps longer than 30 minutes."""
    events, warehouse, checkpoint = _create_event_stream(spark, data_dir, clock)
    sessions = live_sessions.VIEWING_SESSIONS.create(warehouse)
    live_sessions.track_viewing_sessions(
        events, sessions, checkpoint
    ).awaitTermination()
    sessions.fold(drained=True)
    return sessions.read().drop("end_day")


def stream_playback_join(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Join starts to completions within four hours, treating unmatched starts as abandoned."""
    events, warehouse, checkpoint = _create_event_stream(spark, data_dir, clock)
    playbacks = live_playbacks.PLAYBACKS.create(warehouse)
    live_playbacks.track_playbacks(events, playbacks, checkpoint).awaitTermination()
    return live_playbacks.get_current_playbacks(playbacks)


def _create_event_stream(
    spark: SparkSession, data_dir: str, clock: datetime
) -> tuple[DataFrame, Warehouse, str]:
    events = parse_watch_events(Dataset(spark, data_dir).stream("watch_log"), clock)
    warehouse = Warehouse.scratch(spark)
    return events, warehouse, warehouse.checkpoint("live")
