"""Streaming queries that monitor ingestion: read progress, message outcomes and reject-rate alerts."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    nullif,
    octet_length,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from viewlake.functions.numbers import sum_or_zero
from viewlake.functions.times import utc_day, utc_hour
from viewlake.messages.video import validate_video_messages, is_upsert
from viewlake.messages.watch import WATCH_REASONS, validate_watch_messages
from viewlake.operators.ranking import max_per_key
from viewlake.session import temporary_settings
from viewlake.sources.logs import union_logs
from viewlake.storage.live import LiveTableSpec, LiveTable
from viewlake.storage.tables import Table, TableSpec
from viewlake.streaming.batches import make_compaction_hook, start_stream

# Running totals increase monotonically, so a key's latest row has the highest message count.
_LOG_PARTITION_KEYS = ["log_name", "topic", "log_partition"]
LOG_TOTALS = LiveTableSpec(
    "ingest.log_totals",
    """log_name string, topic string, log_partition bigint, messages bigint,
    first_offset bigint, last_offset bigint, first_broker_ts timestamp, last_broker_ts timestamp,
    null_values bigint, value_bytes bigint""",
    partial(max_per_key, keys=_LOG_PARTITION_KEYS, column="messages"),
    repeats_matter=False,
)
BATCH_PROGRESS = TableSpec(
    "ingest.batch_progress",
    "batch string, log_partition bigint, messages bigint, rows_written bigint, next_offset bigint",
)
BATCH_OUTCOMES = TableSpec(
    "ingest.batch_outcomes",
    """batch string, log_name string, log_day date, outcome string,
    messages bigint, value_bytes bigint""",
)
REJECT_ALERTS = LiveTableSpec(
    "ingest.reject_alerts",
    """hour_start timestamp, messages bigint, rejected bigint, reject_rate double,
    top_reason string, alert boolean""",
    partial(max_per_key, keys=["hour_start"], column="messages"),
    repeats_matter=False,
)

_STATE_STORE_PARTITIONS = 2


def track_log_totals(
    logs: DataFrame, totals: LiveTable, checkpoint: str, *, interval: str | None = None
) -> StreamingQuery:
    """Maintain the cumulative message count, offset range, time range and size per log partition."""
    running_totals = logs.groupBy(*_LOG_PARTITION_KEYS).agg(
        count("*").alias("messages"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
        F.min("broker_ts").alias("first_broker_ts"),
        F.max("broker_ts").alias("last_broker_ts"),
        count_if(col("msg_value").isNull()).alias("null_values"),
        sum_or_zero(octet_length("msg_value")).alias("value_bytes"),
    )
    return _start_upserting(running_totals, totals, checkpoint, interval)


def track_reject_alerts(
    messages: DataFrame,
    alerts: LiveTable,
    checkpoint: str,
    *,
    interval: str | None = None,
    min_rejected: int = 3,
    max_reject_rate: float = 0.2,
) -> StreamingQuery:
    """Maintain the hourly reject rate of watch messages and flag hours that breach the thresholds.

    The state is only one row per hour, so no watermark is needed and no late message is dropped.
    """
    hourly_counts = (
        validate_watch_messages(messages)
        .groupBy(utc_hour("broker_ts").alias("hour_start"))
        .agg(
            count("*").alias("messages"),
            count("reason").alias("rejected"),
            *(
                count_if(col("reason") == reason).alias(reason)
                for reason in WATCH_REASONS
            ),
        )
    )
    max_count = nullif(greatest(*WATCH_REASONS), lit(0))
    top_reason = coalesce(
        *(when(col(name) == max_count, name) for name in sorted(WATCH_REASONS))
    )
    reject_rate = col("rejected") / col("messages")
    metrics = hourly_counts.select(
        "hour_start",
        "messages",
        "rejected",
        reject_rate.alias("reject_rate"),
        top_reason.alias("top_reason"),
        ((col("rejected") >= min_rejected) & (reject_rate > max_reject_rate)).alias(
            "alert"
        ),
    )
    return _start_upserting(metrics, alerts, checkpoint, interval)


def track_outcomes(
    watch_messages: DataFrame,
    video_messages: DataFrame,
    outcomes: Table,
    checkpoint: str,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Record per-batch message counts by outcome: appended, indexed, deleted or the reject reason."""
    video_outcome = when(is_upsert(), "indexed").otherwise("deleted")
    common_columns = [utc_day("broker_ts").alias("log_day"), "value_bytes"]
    messages = union_logs(
        watch_log=validate_watch_messages(watch_messages).select(
            *common_columns, coalesce("reason", lit("appended")).alias("outcome")
        ),
        video_log=validate_video_messages(video_messages).select(
            *common_columns, coalesce("reason", video_outcome).alias("outcome")
        ),
    )

    def write_batch(batch: DataFrame, batch_name: str) -> None:
        counts = batch.groupBy("log_name", "log_day", "outcome").agg(
            count("*").alias("messages"),
            sum_or_zero("value_bytes").alias("value_bytes"),
        )
        outcomes.append(counts.withColumn("batch", lit(batch_name)))

    return start_stream(messages, write_batch, checkpoint, interval)


def summarize_outcomes(outcomes: DataFrame) -> DataFrame:
    """Sum messages and bytes per log, day and outcome, deduplicating replayed batches."""
    return (
        outcomes.distinct()
        .groupBy("log_name", "log_day", "outcome")
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("value_bytes").alias("value_bytes"),
        )
    )


def record_progress(checked: DataFrame, batch_name: str, progress: Table) -> None:
    """Record a validated batch's messages read, rows written and next offset per log partition."""
    counts = checked.groupBy("log_partition").agg(
        count("*").alias("messages"),
        count_if(col("reason").isNull()).alias("rows_written"),
        (F.max("log_offset") + 1).alias("next_offset"),
    )
    progress.append(counts.withColumn("batch", lit(batch_name)))


def summarize_progress(progress: DataFrame) -> DataFrame:
    """Return progress per log partition, with the non-empty batch count and largest batch size."""
    deduplicated = progress.distinct()
    batch_sizes = deduplicated.groupBy("batch").agg(F.sum("rows_written").alias("rows"))
    batch_count = batch_sizes.agg(count_if(col("rows") > 0))
    max_batch_size = batch_sizes.agg(F.max("rows"))
    return (
        deduplicated.groupBy("log_partition")
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("rows_written").alias("rows_written"),
            F.max("next_offset").alias("next_offset"),
        )
        .withColumns(
            {"batches": batch_count.scalar(), "largest_batch": max_batch_size.scalar()}
        )
    )


def _start_upserting(
    totals: DataFrame, table: LiveTable, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start a query that upserts a low-cardinality streaming aggregate into ``table``."""
    # A query keeps one state store per shuffle partition, and that count is fixed on its first run.
    with temporary_settings(
        totals.sparkSession, {"spark.sql.shuffle.partitions": _STATE_STORE_PARTITIONS}
    ):
        return start_stream(
            totals,
            table.add,
            checkpoint,
            interval,
            make_compaction_hook(table),
            "update",
        )
