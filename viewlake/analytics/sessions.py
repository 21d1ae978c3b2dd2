"""Session analytics: playbacks, session summaries and video-to-video transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_if,
    create_map,
    explode,
    isnull,
    struct,
    when,
)

from viewlake.functions.events import (
    has_session,
    is_completion,
    is_start,
    session_or_blank,
)
from viewlake.functions.numbers import sum_or_zero
from viewlake.functions.times import seconds_between
from viewlake.history.cleanup import distinct_events
from viewlake.operators.ordered import following, scan_in_order
from viewlake.operators.skew import skew_join

# Session ids are client-generated and can collide across users, so the key includes user_id.
SESSION_KEYS = ["user_id", "session_id"]


def build_playbacks(history: DataFrame) -> DataFrame:
    """Return one row per start event, with the completion that directly follows it, if any.

    Events with the same type and timestamp are deduplicated, keeping the largest ``bytes_read``.
    Sorting makes duplicates adjacent, so no separate aggregation is needed.
    """
    keys = [*SESSION_KEYS, "video_id"]
    playback_events = history.filter(is_start() | is_completion()).select(
        "user_id",
        session_or_blank(),
        "video_id",
        "event_ts",
        is_completion().alias("completes"),
        isnull("bytes_read").alias("lacks_bytes"),
        # Bitwise NOT reverses the sort order; negation would overflow on the minimum integer.
        bitwise_not("bytes_read").alias("inverted_bytes"),
    )
    with_next = scan_in_order(
        playback_events,
        keys,
        order=["event_ts", "completes", "lacks_bytes", "inverted_bytes"],
        scans={"next": following(struct("completes", "event_ts", "inverted_bytes"))},
        repeats_matter=False,
    )
    is_duplicate = ~col("next.completes") & col("next.event_ts").eqNullSafe(
        col("event_ts")
    )
    completion = when(col("next.completes"), col("next"))
    return with_next.filter(~col("completes") & ~is_duplicate).select(
        *keys,
        col("event_ts").alias("started_at"),
        completion["event_ts"].alias("completed_at"),
        bitwise_not(completion["inverted_bytes"]).alias("bytes_read"),
        seconds_between("event_ts", completion["event_ts"]).alias("elapsed_seconds"),
    )


def summarize_sessions(history: DataFrame) -> DataFrame:
    """Summarize each session's time range, events, videos, completions and bytes read.

    Each row also includes the session's first and last video.
    """
    per_video = (
        distinct_events(history.filter(has_session()))
        .groupBy(*SESSION_KEYS, "video_id")
        .agg(
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            count("*").alias("events"),
            count_if(is_completion()).alias("completions"),
            sum_or_zero("bytes_read").alias("bytes_read"),
        )
    )
    first = F.min(struct("first_ts", "video_id"))
    last = F.max(struct("last_ts", "video_id"))
    return per_video.groupBy(*SESSION_KEYS).agg(
        first["first_ts"].alias("started_at"),
        last["last_ts"].alias("ended_at"),
        F.sum("events").alias("events"),
        count("*").alias("videos"),
        F.sum("completions").alias("completions"),
        F.sum("bytes_read").alias("bytes_read"),
        first["video_id"].alias("first_video_id"),
        last["video_id"].alias("last_video_id"),
    )


def count_transitions(history: DataFrame) -> DataFrame:
    """Count transitions between consecutively started videos within a session.

    Duplicate start events are adjacent and have the same video, so they add no transitions.
    """
    starts = history.filter(is_start() & has_session()).select(
        *SESSION_KEYS, "event_ts", "video_id"
    )
    with_next = scan_in_order(
        starts,
        SESSION_KEYS,
        order=["event_ts", "video_id"],
        scans={"to_video_id": following(col("video_id"))},
        repeats_matter=False,
    )
    return (
        with_next.filter(col("video_id") != col("to_video_id"))
        .groupBy(col("video_id").alias("from_video_id"), "to_video_id")
        .agg(count("*").alias("transitions"))
    )


def compute_transition_probabilities(history: DataFrame) -> DataFrame:
    """Compute each transition's share of all outgoing transitions from its source video."""
    counts = count_transitions(history)
    outgoing_totals = counts.groupBy("from_video_id").agg(
        F.sum("transitions").alias("leaving")
    )
    probability = (col("transitions") / col("leaving")).alias("probability")
    return skew_join(counts, outgoing_totals, "from_video_id").select(
        *counts.columns, probability
    )


def count_adjacent_videos(history: DataFrame) -> DataFrame:
    """Count undirected transitions between videos, returning each pair in both orders."""
    pair_cols = ["from_video_id", "to_video_id"]
    symmetric_pairs = explode(create_map(*pair_cols, *reversed(pair_cols))).alias(
        "video_id", "other_video_id"
    )
    return (
        count_transitions(history)
        .select(symmetric_pairs, "transitions")
        .groupBy("video_id", "other_video_id")
        .agg(F.sum("transitions").alias("transitions"))
    )
