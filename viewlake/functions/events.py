"""Predicates and derived columns for watch events."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

from viewlake.functions.times import utc_day

# The event_type values that players send when a playback starts or completes.
START_TYPES = ["watch.started", "WATCH_STARTED"]
COMPLETION_TYPES = ["watch.completed", "WATCH_COMPLETED"]

# Deduplication key: rows that match on these columns are duplicates, regardless of ingestion time.
EVENT_COLUMNS = [
    "event_type",
    "video_id",
    "user_id",
    "session_id",
    "bytes_read",
    "event_ts",
]


def is_start() -> Column:
    """Return whether the event starts a playback; never null."""
    return coalesce(col("event_type").isin(START_TYPES), lit(False))


def is_completion() -> Column:
    """Return whether the event completes a playback; never null."""
    return coalesce(col("event_type").isin(COMPLETION_TYPES), lit(False))


def has_session() -> Column:
    """Return whether the client sent a non-empty session id; never null."""
    return col("session_id").isNotNull() & (col("session_id") != "")


def session_or_blank() -> Column:
    """Coalesce ``session_id`` to ``""`` so null and empty ids belong to the same session."""
    return coalesce("session_id", lit("")).alias("session_id")


def event_day() -> Column:
    """Return the UTC date of ``event_ts`` as ``event_day``, the history partition column."""
    return utc_day("event_ts").alias("event_day")
