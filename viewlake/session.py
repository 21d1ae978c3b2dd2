"""Spark session configuration and parallelism helpers."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Always applied, because correct results and balanced partitions depend on them.
REQUIRED_SETTINGS = {
    # Keep the last value of a duplicate JSON key; by default the whole message fails to parse.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Unlike the default INT96, this type has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Adaptive query execution (AQE) sizes output files and splits skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# These only affect performance, so user-provided values take precedence.
TUNING_DEFAULTS = {
    # A cached batch is read only two or three times; compressing it costs more than validating it.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # The JVM and Python hold several off-heap copies of each Arrow batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}

_MIN_TASK_ROWS, _MAX_TASK_ROWS = 25_000, 5_000_000


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def configure(spark: SparkSession) -> SparkSession:
    """Apply required and tuning settings. The time zone is unchanged: no result depends on it."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    # By default, partition discovery starts one task per partition; one per core is enough.
    cores = str(spark.sparkContext.defaultParallelism)
    discovery_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores
    }
    for key, value in (TUNING_DEFAULTS | discovery_settings).items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Start a configured session. Master, catalogs and resources come from ``spark-submit``."""
    defaults = {
        "spark.app.name": "viewlake",
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Recording the Python call site of every column expression slows plan building severalfold.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return configure(
        SparkSession.builder.config(map=defaults | (settings or {})).getOrCreate()
    )


def task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks to use when AQE cannot size the partitions.

    Uses one task per core, adjusted to avoid very small or very large partitions.
    """
    min_tasks = row_count // _MAX_TASK_ROWS + 1
    max_tasks = row_count // _MIN_TASK_ROWS + 1
    return max(min_tasks, min(max_tasks, spark.sparkContext.defaultParallelism))


def task_count_by_size(spark: SparkSession, row_count: int, bytes_per_row: int) -> int:
    """Like :func:`task_count`, but cap each task at the advisory partition size. Use this for
    tasks that hold their rows in memory."""
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    task_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        advisory_size
    )
    return max(
        task_count(spark, row_count), row_count * bytes_per_row // task_bytes + 1
    )


@contextmanager
def temporary_settings(
    spark: SparkSession, values: Mapping[str, object]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent actions concurrently so that straggler tasks do not leave cores idle.

    Waits for all actions to finish, then raises the first failure, if any.
    """
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        for future in [pool.submit(inherit_job_group(action)) for action in actions]:
            future.result()
