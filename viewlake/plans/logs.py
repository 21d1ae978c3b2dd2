"""Jobs that audit and monitor the watch and video logs."""

from pyspark.sql import DataFrame, SparkSession

from viewlake.messages import audit, envelopes
from viewlake.messages.checks import build_validation_funnel
from viewlake.messages.video import VIDEO_REASONS, validate_video_messages
from viewlake.messages.watch import WATCH_REASONS, validate_watch_messages
from viewlake.sources.datasets import Dataset
from viewlake.sources.logs import union_logs
from viewlake.storage.warehouse import Warehouse
from viewlake.streaming import monitoring


def event_log_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available messages from both logs and return totals per partition."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    totals = monitoring.LOG_TOTALS.create(warehouse)
    logs = union_logs(
        watch_log=dataset.stream("watch_log"), video_log=dataset.stream("video_log")
    )
    monitoring.track_log_totals(
        logs, totals, warehouse.checkpoint("log-totals")
    ).awaitTermination()
    return totals.read()


def ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both logs and count appended, indexed, deleted and rejected messages per day."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    outcomes = warehouse.create(monitoring.BATCH_OUTCOMES)
    logs = map(dataset.stream, ["watch_log", "video_log"])
    checkpoint = warehouse.checkpoint("metrics")
    monitoring.track_outcomes(*logs, outcomes, checkpoint).awaitTermination()
    return monitoring.summarize_outcomes(outcomes.read())


def stream_reject_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the watch log and flag hours with too many rejected messages."""
    messages = Dataset(spark, data_dir).stream("watch_log")
    warehouse = Warehouse.scratch(spark)
    alerts = monitoring.REJECT_ALERTS.create(warehouse)
    checkpoint = warehouse.checkpoint("alerts")
    monitoring.track_reject_alerts(messages, alerts, checkpoint).awaitTermination()
    return alerts.read()


def validation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that reach, fail and pass each validation check, per log."""
    dataset = Dataset(spark, data_dir)
    watch_funnel = build_validation_funnel(
        validate_watch_messages(dataset.read("watch_log")), WATCH_REASONS
    )
    video_funnel = build_validation_funnel(
        validate_video_messages(dataset.read("video_log")), VIDEO_REASONS
    )
    return union_logs(watch_log=watch_funnel, video_log=video_funnel).select(
        "log_name", *watch_funnel.columns
    )


def envelope_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the type, version and payload structure of every message in both logs."""
    return envelopes.describe_envelopes(_read_combined_logs(spark, data_dir))


def envelope_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys and value types that producers send, and when each was first seen."""
    return envelopes.profile_json_keys(_read_combined_logs(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag per topic partition."""
    commits = Dataset(spark, data_dir).read("consumer_commits")
    return audit.compute_lag_by_partition(_read_combined_logs(spark, data_dir), commits)


def consumer_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consumer group offset rewinds and count the replayed messages."""
    commits = Dataset(spark, data_dir).read("consumer_commits")
    return audit.find_offset_rewinds(_read_combined_logs(spark, data_dir), commits)


def log_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges missing from the archived logs, to check completeness before a replay."""
    return audit.find_offset_gaps(_read_combined_logs(spark, data_dir))


def resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate messages from producers and report the gap between sends."""
    return audit.find_duplicate_messages(_read_combined_logs(spark, data_dir))


def _read_combined_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return union_logs(
        watch_log=dataset.read("watch_log"), video_log=dataset.read("video_log")
    )
