"""Start and stop streaming queries that write micro-batches to tables.

Spark commits a batch to the checkpoint only after it has been written. A batch that fails or is
interrupted by a crash is replayed with the same messages on restart.
"""

import logging
import signal
import threading
import time
from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from viewlake.storage.live import LiveTable

logger = logging.getLogger(__name__)

# Session config key for the number of micro-batches between live table compactions.
COMPACTION_BATCHES_SETTING = "spark.viewlake.foldBatches"
DEFAULT_COMPACTION_BATCHES = 1000

BatchWriter = Callable[[DataFrame, str], None]
"""Writes a micro-batch. The second argument is the batch name, which is stable across replays."""


def start_stream(
    stream_df: DataFrame,
    write_batch: BatchWriter,
    checkpoint: str,
    interval: str | None = None,
    pre_batch_hook: Callable[[], None] | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query from its checkpoint, or from the beginning if there is none.

    With a trigger ``interval``, such as ``"1 second"``, the query runs until it is stopped. Without
    one, it processes all available data and terminates. ``pre_batch_hook`` is called before each
    batch, while nothing else is writing to the stream's tables.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if pre_batch_hook is not None:
            pre_batch_hook()
        write_batch(batch_df, f"{query_id}-{batch_id:010}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def stop_after_batch(query: StreamingQuery, poll_seconds: float = 0.1) -> None:
    """Stop a query gracefully once the current batch has been written and committed."""
    progress = query.lastProgress
    while query.status["isTriggerActive"] and query.lastProgress == progress:
        if query.awaitTermination(poll_seconds):
            return
    query.stop()


def run_until_signalled(query: StreamingQuery) -> None:
    """Wait for a query to terminate. On SIGTERM or SIGINT, stop it after the current batch."""
    stop_requested = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_requested.set())
        for signum in (signal.SIGTERM, signal.SIGINT)
    }
    try:
        while not query.awaitTermination(1):
            if stop_requested.is_set():
                stop_after_batch(query)
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def make_compaction_hook(table: LiveTable) -> Callable[[], None]:
    """Return a pre-batch hook that compacts ``table`` at the configured batch interval."""
    interval = int(
        table.stored.spark.conf.get(
            COMPACTION_BATCHES_SETTING, str(DEFAULT_COMPACTION_BATCHES)
        )
    )
    batch_counter = count(1)

    def compact_if_due() -> None:
        if next(batch_counter) % interval == 0:
            table.fold()

    return compact_if_due


def with_retries(
    write: Callable[[DataFrame], None], attempts: int = 3, pause: float = 1.0
) -> Callable[[DataFrame], None]:
    """Wrap an idempotent write with retries and linear backoff. The final failure is raised."""

    def write_with_retries(df: DataFrame) -> None:
        for attempt in range(1, attempts):
            try:
                return write(df)
            except Exception:
                logger.exception("attempt %d at a write failed", attempt)
                time.sleep(pause * attempt)
        return write(df)

    return write_with_retries
