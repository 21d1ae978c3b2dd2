"""Route validated messages to a target table or to quarantine."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from viewlake.messages.checks import VALUE_BYTES_EXPR, filter_accepted, filter_rejected
from viewlake.session import run_concurrently
from viewlake.sources.literals import create_local_dataframe
from viewlake.sources.logs import POSITION_COLUMNS
from viewlake.storage.tables import Table

logger = logging.getLogger(__name__)

COUNTS_SCHEMA = "batch string, outcome string, messages bigint"
REJECTED = "rejected"


class BatchDelivery:
    """Writes the batches of a single consumer run.

    If ``counts`` is given, each batch records its message count per outcome there. Quarantine and
    count writes are idempotent. Only a run's first batch can be a replay from an earlier run, so
    only that batch is deduplicated against existing rows.
    """

    def __init__(self, quarantine: Table, counts: Table | None = None):
        quarantine.require()
        self._quarantine = quarantine
        self._counts = counts
        self._may_repeat = True

    def deliver(
        self,
        validated: DataFrame,
        batch_name: str,
        write_accepted: Callable[[DataFrame], None],
        outcome: Column,
        extra_writes: Sequence[Callable[[], None]] = (),
    ) -> None:
        """Write accepted messages, counting them by ``outcome``, and quarantine rejected ones.

        ``validated`` is read several times, so it should be cached or staged. Empty outputs are
        skipped. ``extra_writes`` run concurrently with these writes.
        """
        message_outcome = when(col("reason").isNull(), outcome).otherwise(REJECTED)
        outcome_counts = dict(validated.groupBy(message_outcome).count().collect())
        writes = list(extra_writes)
        if outcome_counts.keys() - {REJECTED}:
            writes.append(lambda: write_accepted(filter_accepted(validated)))
        if REJECTED in outcome_counts:
            keys = ["topic", *POSITION_COLUMNS]
            writes.append(
                lambda: self._append_once(
                    self._quarantine, filter_rejected(validated), keys
                )
            )
        if outcome_counts and self._counts:
            count_rows = [(batch_name, *item) for item in outcome_counts.items()]
            counts_df = create_local_dataframe(
                validated.sparkSession, count_rows, COUNTS_SCHEMA
            )
            writes.append(
                lambda: self._append_once(self._counts, counts_df, ["batch", "outcome"])
            )
        run_concurrently(validated.sparkSession, *writes)
        self._may_repeat = False
        logger.info("batch %s: %s", batch_name, outcome_counts)

    def _append_once(self, table: Table, df: DataFrame, keys: list[str]) -> None:
        table.append(
            df.join(table.read(), keys, "left_anti") if self._may_repeat else df
        )


def build_quarantine_report(quarantined: DataFrame) -> DataFrame:
    """Return the position, rejection reason and size of each quarantined message."""
    return quarantined.selectExpr(
        "topic", *POSITION_COLUMNS, "reason", VALUE_BYTES_EXPR
    )
