"""Ingest raw watch messages into the day-partitioned history table.

No watermark is used. Every event is written to its event-day partition, however late it arrives.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from viewlake.history.cleanup import append_new_events
from viewlake.messages.delivery import BatchDelivery
from viewlake.messages.watch import ACCEPTED_VERSIONS, validate_watch_messages
from viewlake.storage.parquet import ParquetTable
from viewlake.storage.scratch import cached
from viewlake.storage.tables import Table
from viewlake.streaming.batches import start_stream
from viewlake.streaming.monitoring import record_progress


def ingest_watch_events(
    messages: DataFrame,
    history: Table,
    quarantine: Table,
    checkpoint: str,
    clock: datetime | None = None,
    *,
    interval: str | None = None,
    versions: Sequence[str] = ACCEPTED_VERSIONS,
    optional_keys: Sequence[str] = (),
    counts: Table | None = None,
    progress: Table | None = None,
    upkeep: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Append valid messages to ``history`` and invalid messages to ``quarantine``.

    Delivery is at-least-once: a clean stop and restart creates no duplicates, but a crash between a
    write and its checkpoint duplicates that batch's rows. A missing table fails before anything is
    read. Any ``optional_keys`` missing from the history schema are added as columns first.

    Each batch records its outcomes in ``counts`` and its read and write counts per log partition in
    ``progress``. The ``upkeep`` maintenance hook runs between batches, when history has no other writer.
    """
    history.require()
    delivery = BatchDelivery(quarantine, counts)
    for key in optional_keys:
        history.add_column(key, "string")

    def write_batch(batch: DataFrame, batch_name: str) -> None:
        extra_writes = (
            [partial(record_progress, batch, batch_name, progress)] if progress else []
        )
        with cached(batch):
            delivery.deliver(
                batch, batch_name, history.append, lit("appended"), extra_writes
            )

    validated = validate_watch_messages(messages, clock, versions, optional_keys)
    return start_stream(validated, write_batch, checkpoint, interval, upkeep)


def ingest_deduplicated_watch_events(
    messages: DataFrame,
    history: ParquetTable,
    quarantine: Table,
    checkpoint: str,
    clock: datetime | None = None,
    *,
    interval: str | None = None,
    upkeep: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Like :func:`ingest_watch_events`, but resent events and replayed batches add no history rows.

    Events are deduplicated against the table itself, so duplicates are detected however far apart
    they arrive, and across restarts, without unbounded streaming state.
    """
    history.require()
    delivery = BatchDelivery(quarantine)
    write_events = partial(append_new_events, history)

    def write_batch(batch: DataFrame, batch_name: str) -> None:
        with cached(batch):
            delivery.deliver(batch, batch_name, write_events, lit("accepted"))

    validated = validate_watch_messages(messages, clock)
    return start_stream(validated, write_batch, checkpoint, interval, upkeep)
