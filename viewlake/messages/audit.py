"""Message log audits: consumer lag, offset rewinds, offset gaps and duplicate messages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
)

from viewlake.functions.numbers import floor_div
from viewlake.operators.ordered import previous, running_sum, scan_in_order
from viewlake.operators.ranking import first_per_key
from viewlake.sources.logs import POSITION_COLUMNS
from viewlake.storage.scratch import stage_as_parquet

_TOPIC_PARTITION_COLUMNS = ["topic", "log_partition"]
_OFFSETS_PER_BLOCK = 1 << 16


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return each group's latest committed ``next_offset`` per partition, even if it's a rewind."""
    newest_first = [desc("committed_at"), desc("next_offset")]
    return first_per_key(
        commits, ["consumer_group", *_TOPIC_PARTITION_COLUMNS], newest_first
    ).drop("committed_at")


def split_at_commit(
    messages: DataFrame, commits: DataFrame, consumer_group: str
) -> tuple[DataFrame, DataFrame]:
    """Split messages into (consumed, pending) at the group's committed offset, or 0 if none."""
    committed_offsets = get_committed_offsets(
        commits.filter(col("consumer_group") == consumer_group)
    )
    joined = messages.join(
        stage_as_parquet(committed_offsets), _TOPIC_PARTITION_COLUMNS, "left"
    )
    is_consumed = col("log_offset") < coalesce("next_offset", lit(0))
    return (
        joined.filter(is_consumed).select(messages.columns),
        joined.filter(~is_consumed).select(messages.columns),
    )


def compute_lag_by_partition(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute each consumer group's lag for every partition of its topics.

    Offsets have gaps, so lag is a message count rather than an offset difference. Committed offsets
    are staged so the planner knows their size and avoids shuffling the log when they are small.
    """
    committed_offsets = stage_as_parquet(get_committed_offsets(commits))
    end_offsets = messages.groupBy(*_TOPIC_PARTITION_COLUMNS).agg(
        (F.max("log_offset") + 1).alias("end_offset"),
        _backlog_aggregate().alias("whole_partition"),
    )
    backlog_after_commit = (
        messages.join(committed_offsets, _TOPIC_PARTITION_COLUMNS)
        .filter(col("log_offset") >= col("next_offset"))
        .groupBy("consumer_group", *_TOPIC_PARTITION_COLUMNS)
        .agg(_backlog_aggregate().alias("after_commit"))
    )
    backlog = when(col("next_offset").isNull(), col("whole_partition")).otherwise(
        col("after_commit")
    )
    return (
        committed_offsets.select("consumer_group", "topic")
        .distinct()
        .join(end_offsets, "topic")
        .join(committed_offsets, ["consumer_group", *_TOPIC_PARTITION_COLUMNS], "left")
        .join(
            backlog_after_commit, ["consumer_group", *_TOPIC_PARTITION_COLUMNS], "left"
        )
        .select(
            "consumer_group",
            *_TOPIC_PARTITION_COLUMNS,
            "next_offset",
            "end_offset",
            coalesce(backlog["messages"], lit(0)).alias("pending_messages"),
            backlog["oldest"].alias("oldest_pending_at"),
        )
    )


def find_offset_rewinds(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Find commits that moved a group's offset backwards, and count the replayed messages.

    Both endpoints of each rewind are unioned with the partition's messages, and a running count
    gives the number of messages before each. This avoids a many-to-many join on the partition.
    """
    consumer_keys = ["consumer_group", *_TOPIC_PARTITION_COLUMNS]
    offset_changes = scan_in_order(
        commits.distinct().withColumnRenamed("next_offset", "to_offset"),
        keys=consumer_keys,
        order=["committed_at", "to_offset"],
        scans={"from_offset": previous(col("to_offset"))},
    )
    endpoints = stage_as_parquet(
        offset_changes.filter("to_offset < from_offset")
    ).selectExpr(
        "*",
        "stack(2, from_offset, 1, to_offset, -1) AS (log_offset, sign)",
        "0 AS is_message",
    )
    offsets = messages.selectExpr(
        *_TOPIC_PARTITION_COLUMNS, "log_offset", "1 AS is_message"
    )
    running_counts = scan_in_order(
        offsets.unionByName(endpoints, allowMissingColumns=True),
        keys=_TOPIC_PARTITION_COLUMNS,
        order=["log_offset", "is_message", "committed_at"],
        scans={"below": running_sum(col("is_message"))},
    )
    return (
        running_counts.filter("is_message = 0")
        .groupBy(*consumer_keys, "committed_at", "from_offset", "to_offset")
        .agg(F.sum(col("sign") * col("below")).alias("replayed_messages"))
    )


def find_offset_gaps(logs: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive messages in the combined logs.

    Messages are compared within offset blocks and then across block boundaries, so a skewed log
    partition is spread over multiple tasks.
    """
    keys = ["log_name", "log_partition"]
    message = struct("log_offset", "broker_ts")
    block = floor_div(col("log_offset"), _OFFSETS_PER_BLOCK).alias("block")
    messages = logs.select(*keys, block, message.alias("message"))
    block_window = Window.partitionBy(*keys, "block").orderBy("message.log_offset")
    in_block_pairs = messages.select(
        *keys, "message.*", lag("message").over(block_window).alias("before")
    )
    block_bounds = messages.groupBy(*keys, "block").agg(
        F.min("message").alias("first"), F.max("message").alias("last")
    )
    partition_window = Window.partitionBy(*keys).orderBy("block")
    pairs = in_block_pairs.union(
        block_bounds.select(*keys, "first.*", lag("last").over(partition_window))
    )
    gap_start = col("before.log_offset") + 1
    gap_end = col("log_offset") - 1
    return pairs.filter(gap_start < col("log_offset")).select(
        "log_name",
        "log_partition",
        gap_start.alias("gap_start"),
        gap_end.alias("gap_end"),
        (gap_end - gap_start + 1).alias("missing_offsets"),
        col("before.broker_ts").alias("before_ts"),
        col("broker_ts").alias("after_ts"),
    )


def find_duplicate_messages(logs: DataFrame) -> DataFrame:
    """Find groups of byte-identical messages in each log, identified by their first occurrence.

    Values are compared by SHA-256 to shuffle a 32-byte digest instead of the full message.
    """
    partition_stats = (
        logs.filter(octet_length("msg_value") > 0)
        .groupBy(
            "log_name", unhex(sha2("msg_value", 256)).alias("digest"), "log_partition"
        )
        .agg(
            count("*").alias("copies"),
            F.min(struct("broker_ts", *POSITION_COLUMNS)).alias("first"),
            F.max("broker_ts").alias("last_broker_ts"),
        )
    )
    return (
        partition_stats.groupBy("log_name", "digest")
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("partition_count"),
            F.min("first").alias("first"),
            F.max("last_broker_ts").alias("last_broker_ts"),
        )
        .filter(col("copies") > 1)
        .select(
            "log_name",
            "first.log_partition",
            "first.log_offset",
            "copies",
            "partition_count",
            col("first.broker_ts").alias("first_broker_ts"),
            "last_broker_ts",
        )
    )


def _backlog_aggregate() -> Column:
    return struct(count("*").alias("messages"), F.min("broker_ts").alias("oldest"))
