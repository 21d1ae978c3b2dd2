"""Match streaming playback starts to their completions, regardless of arrival order.

A stream-stream outer join would require a watermark and therefore drop late events. Instead, each
micro-batch stores its starts, matched where possible, and its completions, which are matched to
starts from other batches when the table is read or compacted.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, least, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from viewlake.functions.events import is_completion, is_start, session_or_blank
from viewlake.functions.times import shift_timestamp
from viewlake.operators.ordered import running_min, scan_in_order
from viewlake.sources.logs import POSITION_COLUMNS
from viewlake.storage.live import LiveTableSpec, LiveTable
from viewlake.storage.scratch import cached
from viewlake.streaming.batches import make_compaction_hook, start_stream

MAX_WAIT = timedelta(hours=4)

_KEYS = ["user_id", "video_id", "session_id"]


def _match_completions(rows: DataFrame) -> DataFrame:
    """Match each start to its first completion within ``MAX_WAIT``, keeping any earlier match.

    Scanning each playback's events in reverse order avoids joining every start to every completion.
    """
    scanned = scan_in_order(
        rows.withColumn("backwards", -unix_micros(coalesce("started_at", "ended_at"))),
        keys=_KEYS,
        # Completions have a null log position, so they sort before starts with the same timestamp.
        order=["backwards", *POSITION_COLUMNS],
        scans={"next_end": running_min(col("ended_at"))},
        repeats_matter=False,
    )
    matched_end = when(
        col("next_end") <= shift_timestamp("started_at", MAX_WAIT), col("next_end")
    )
    return scanned.withColumn(
        "completed_at", least("completed_at", matched_end)
    ).select(rows.columns)


# Each row is either a start (log position is set) or a completion (``ended_at`` is set).
PLAYBACKS = LiveTableSpec(
    "live.playbacks",
    """log_partition bigint, log_offset bigint, user_id string, video_id string, session_id string,
    started_at timestamp, completed_at timestamp, ended_at timestamp, event_day date""",
    _match_completions,
    partition_column="event_day",
)


def track_playbacks(
    events: DataFrame,
    playbacks: LiveTable,
    checkpoint: str,
    *,
    interval: str | None = None
) -> StreamingQuery:
    """Maintain one row per start, with the first completion that follows within :data:`MAX_WAIT`."""

    def write_batch(batch: DataFrame, batch_name: str) -> None:
        with cached(batch):
            playbacks.add(batch, batch_name)

    playback_events = events.filter(is_start() | is_completion()).select(
        *(when(is_start(), col(name)).alias(name) for name in POSITION_COLUMNS),
        "user_id",
        "video_id",
        session_or_blank(),
        when(is_start(), col("event_ts")).alias("started_at"),
        lit(None).cast("timestamp").alias("completed_at"),
        when(is_completion(), col("event_ts")).alias("ended_at"),
        "event_day",
    )
    return start_stream(
        playback_events,
        write_batch,
        checkpoint,
        interval,
        make_compaction_hook(playbacks),
    )


def get_current_playbacks(playbacks: LiveTable) -> DataFrame:
    """Return every start with its completion time, or null if no completion has matched yet."""
    starts = playbacks.read().filter("started_at IS NOT NULL")
    return starts.select(
        *POSITION_COLUMNS, "user_id", "video_id", "started_at", "completed_at"
    )
