"""Batch and streaming readers that load message logs from Kafka or archives into one schema."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from viewlake.storage.files import Folder

MESSAGE_SCHEMA = (
    "log_offset bigint, log_partition bigint, topic string, "
    "msg_key binary, msg_value binary, broker_ts timestamp"
)
POSITION_COLUMNS = ["log_partition", "log_offset"]

_MAX_SEGMENT_MESSAGES = 1_000_000
_MIN_SEGMENTS_PER_BATCH = 8
_COMPLETE_MARKER = "_COMPLETE"
# By default, a micro-batch reads about one task's worth of data per core.
_BATCH_BYTES_PER_CORE = 32 * 1024 * 1024


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read an archived log from a Parquet file or directory as a batch DataFrame."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def stream_archive(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream an archived log, starting from the oldest file and picking up new ones.

    A missing or corrupt file fails the query, because skipping it would silently lose messages.
    """
    parent, name = posixpath.split(path)
    if Folder(spark, parent or ".").holds_file(name or "."):
        # The file source requires a directory or a glob, so pass a single file as a glob.
        path = posixpath.join(parent, f"{{{name}}}")
    options = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}
    if max_files is not None:
        options["maxFilesPerTrigger"] = str(max_files)
    else:
        cores = spark.sparkContext.defaultParallelism
        options["maxBytesPerTrigger"] = str(cores * _BATCH_BYTES_PER_CORE)
    return spark.readStream.schema(MESSAGE_SCHEMA).options(**options).parquet(path)


def stream_backlog(messages: DataFrame, folder: str, max_messages: int) -> DataFrame:
    """Stream a backlog in micro-batches of at most ``max_messages``.

    The file source never splits a file across batches, so the backlog is first staged as small
    segment files in ``folder``. A restart reuses those segments if the write completed.
    """
    if max_messages < 1:
        raise ValueError("max_messages must be positive")
    segment_size = min(
        _MAX_SEGMENT_MESSAGES, max(1, max_messages // _MIN_SEGMENTS_PER_BATCH)
    )
    staging_dir = Folder(messages.sparkSession, folder)
    if (segments_dir := staging_dir.subfolder_with(_COMPLETE_MARKER)) is None:
        segments_dir = staging_dir.new_subfolder()
        messages.write.option("maxRecordsPerFile", segment_size).parquet(
            segments_dir.path
        )
        segments_dir.touch(_COMPLETE_MARKER)
    return stream_archive(
        messages.sparkSession, segments_dir.path, max_files=max_messages // segment_size
    )


def kafka_options(
    brokers: str, topic: str, max_messages: int | None = None
) -> dict[str, str]:
    """Build Kafka reader options that start at the earliest offset and fail on data loss."""
    options = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
    }
    if max_messages is not None:
        options["maxOffsetsPerTrigger"] = str(max_messages)
    # Split large topic partitions across multiple tasks.
    return options | {"maxRecordsPerPartition": str(_MAX_SEGMENT_MESSAGES)}


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map records from Spark's Kafka source to the message schema."""
    return records.select(
        col("offset").alias("log_offset"),
        col("partition").cast("bigint").alias("log_partition"),
        "topic",
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        col("timestamp").alias("broker_ts"),
    )


def stream_kafka(
    spark: SparkSession, brokers: str, topic: str, max_messages: int | None = None
) -> DataFrame:
    """Stream a Kafka topic. Requires the ``spark-sql-kafka`` package."""
    cores = spark.sparkContext.defaultParallelism
    options = kafka_options(
        brokers, topic, max_messages or cores * _MAX_SEGMENT_MESSAGES
    )
    return from_kafka_records(
        spark.readStream.format("kafka").options(**options).load()
    )


def union_logs(**logs: DataFrame) -> DataFrame:
    """Union the given logs, adding a ``log_name`` column that identifies each row's source."""
    combined, *other_logs = (
        log.withColumn("log_name", lit(name)) for name, log in logs.items()
    )
    for other_log in other_logs:
        combined = combined.unionByName(other_log)
    return combined
