"""Batch loads and time-range reads for the history table."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_micros, unix_micros

from viewlake.functions.events import event_day
from viewlake.functions.times import MICROSECOND, within
from viewlake.messages.checks import filter_accepted, filter_rejected
from viewlake.messages.delivery import BatchDelivery
from viewlake.messages.watch import validate_watch_messages
from viewlake.operators.skew import skew_join
from viewlake.sources.logs import POSITION_COLUMNS
from viewlake.storage.files import Folder
from viewlake.storage.parquet import ParquetTable
from viewlake.storage.scratch import stage_as_parquet
from viewlake.storage.tables import Table
from viewlake.storage.versions import WHOLE_TABLE

_MESSAGE_KEYS = ["topic", *POSITION_COLUMNS]
_PLANNED_MARKER = "_PLANNED"


def with_event_day(df: DataFrame) -> DataFrame:
    """Add the ``event_day`` partition column to history rows."""
    return df.withColumn("event_day", event_day())


def backfill(
    messages: DataFrame,
    history: Table,
    quarantine: Table,
    clock: datetime | None = None,
) -> None:
    """Append an archived watch log in one batch, without deduplicating or overwriting rows.

    The archive is parsed once and staged in shared storage, so executors do not have to cache it.
    """
    validated = stage_as_parquet(validate_watch_messages(messages, clock))
    BatchDelivery(quarantine).deliver(
        validated, "backfill", history.append, lit("appended")
    )


def redrive(
    quarantine: ParquetTable,
    history: Table,
    versions: Sequence[str],
    optional_keys: Sequence[str] = (),
    clock: datetime | None = None,
) -> DataFrame:
    """Revalidate quarantined messages with more accepted ``versions`` and return recovered rows.

    Each new key in ``optional_keys`` is added as a history column, then the recovered rows are
    appended. Only then are they removed from the quarantine. A write-ahead plan is saved in the
    quarantine's current directory, so a rerun after a crash appends only the missing rows.
    """
    for key in optional_keys:
        history.add_column(key, "string")
    quarantine.finish_swap()
    redrive_dir = Folder(quarantine.spark, quarantine.folders()[WHOLE_TABLE]).subfolder(
        "_redrive"
    )
    if pending_plan_dir := redrive_dir.subfolder_with(_PLANNED_MARKER):
        recovered = _apply_redrive_plan(pending_plan_dir, quarantine, history)
        newly_recovered = redrive(quarantine, history, versions, optional_keys, clock)
        return recovered.unionByName(newly_recovered, allowMissingColumns=True)

    plan_dir = redrive_dir.new_subfolder()
    messages = quarantine.read().dropDuplicates(_MESSAGE_KEYS)
    validated = validate_watch_messages(
        messages.drop("reason"), clock, versions, optional_keys
    )
    validated.write.parquet(f"{plan_dir.path}/checked")
    recovered = filter_accepted(
        quarantine.spark.read.parquet(f"{plan_dir.path}/checked")
    )
    _find_matching_stored_rows(history, recovered).write.parquet(
        f"{plan_dir.path}/twins"
    )
    plan_dir.touch(_PLANNED_MARKER)
    return _apply_redrive_plan(plan_dir, quarantine, history)


def _apply_redrive_plan(
    plan_dir: Folder, quarantine: ParquetTable, history: Table
) -> DataFrame:
    """Apply a saved plan, finding missing rows by multiset difference as history rows have no key."""
    validated, existing = (
        history.spark.read.parquet(f"{plan_dir.path}/{name}")
        for name in ("checked", "twins")
    )
    recovered = filter_accepted(validated)
    expected = existing.union(recovered.select(existing.columns))
    history.append(expected.exceptAll(_find_matching_stored_rows(history, recovered)))
    newly_quarantined = quarantine.read().join(validated, _MESSAGE_KEYS, "left_anti")
    quarantine.replace(filter_rejected(validated).unionByName(newly_quarantined))
    return recovered


def _find_matching_stored_rows(history: Table, df: DataFrame) -> DataFrame:
    """Return stored rows equal to a row in ``df``, whose rows must all share one ``ingested_at``."""
    ingested_micros = lit(df.agg(F.max(unix_micros("ingested_at"))).first()[0]).cast(
        "bigint"
    )
    existing = history.read().filter(
        col("ingested_at") == timestamp_micros(ingested_micros)
    )
    row_key = struct(*(name for name in existing.columns if name in df.columns)).alias(
        "row"
    )
    matches = skew_join(
        existing.select(row_key), df.select(row_key).distinct(), "row", "left_semi"
    )
    return matches.select("row.*")


def read_range(history: Table, start: datetime, end: datetime) -> DataFrame:
    """Read rows with ``start <= event_ts < end``, scanning only the overlapping partitions."""
    first_day = start.astimezone(UTC).date()
    last_day = (end.astimezone(UTC) - MICROSECOND).date()
    partition_filter = col("event_day").between(first_day, last_day)
    return history.read().filter(partition_filter & within("event_ts", start, end))
