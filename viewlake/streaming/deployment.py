"""Run the whole platform in one application: both consumers concurrently, then compaction."""

import logging
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from viewlake.maintenance.compaction import compact
from viewlake.session import run_concurrently
from viewlake.storage import declarations
from viewlake.storage.live import LiveTableSpec, LiveTable
from viewlake.storage.parquet import ParquetTable
from viewlake.storage.tables import TableSpec
from viewlake.storage.warehouse import Warehouse
from viewlake.streaming.video_sync import sync_videos
from viewlake.streaming.watch_ingest import ingest_watch_events

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Deployment:
    """The consumers' target tables and checkpoint root. Tables are created on first access."""

    warehouse: Warehouse
    checkpoints: str
    history_name: str = declarations.WATCH_HISTORY.name
    videos_name: str = declarations.VIDEO_STATE.name

    def history(self) -> ParquetTable:
        return self.warehouse.create(self._history_spec())

    def videos(self) -> LiveTable:
        return self._videos_spec().create(self.warehouse)

    def reopen(self) -> None:
        """Register stored tables that are missing from the catalog. Required in a new process."""
        for spec in (
            self._history_spec(),
            self._videos_spec().stored,
            *declarations.TABLE_REGISTRY,
        ):
            if self.warehouse.is_stored(spec):
                self.warehouse.reopen(spec)

    def run(
        self,
        watch_messages: DataFrame,
        video_messages: DataFrame,
        clock: datetime | None = None,
    ) -> None:
        """Consume all available messages from both logs, then compact the history table."""
        self.drain(watch_messages, video_messages, clock)
        compact(self.history())

    def drain(
        self,
        watch_messages: DataFrame,
        video_messages: DataFrame,
        clock: datetime | None = None,
    ) -> None:
        """Run both consumers concurrently, each from its own checkpoint to the end of its log.

        If a consumer fails, the error is logged immediately and raised once the other finishes.
        """
        create_table = self.warehouse.create
        consumers = {
            "history-writer": partial(
                ingest_watch_events,
                watch_messages,
                self.history(),
                create_table(declarations.WATCH_QUARANTINE),
                counts=create_table(declarations.WATCH_COUNTS),
            ),
            "index-writer": partial(
                sync_videos,
                video_messages,
                self.videos(),
                create_table(declarations.VIDEO_QUARANTINE),
                counts=create_table(declarations.VIDEO_COUNTS),
            ),
        }

        def consume(group: str) -> None:
            try:
                consumers[group](
                    f"{self.checkpoints}/{group}", clock
                ).awaitTermination()
            except Exception:
                logger.exception("consumer %s failed", group)
                raise

        run_concurrently(
            self.warehouse.spark, *(partial(consume, group) for group in consumers)
        )

    def _history_spec(self) -> TableSpec:
        return replace(declarations.WATCH_HISTORY, name=self.history_name)

    def _videos_spec(self) -> LiveTableSpec:
        return replace(declarations.VIDEO_STATE, name=self.videos_name)
