"""Specs for the tables written by consumers. Derived tables are declared alongside their jobs."""

from viewlake.messages.delivery import COUNTS_SCHEMA
from viewlake.sources.datasets import SCHEMAS
from viewlake.sources.logs import MESSAGE_SCHEMA
from viewlake.storage.live import LiveTableSpec
from viewlake.storage.tables import (
    DEFAULT_MAX_SNAPSHOT_AGE_MS,
    DEFAULT_TARGET_FILE_BYTES,
    MAX_SNAPSHOT_AGE_PROPERTY,
    TARGET_FILE_BYTES_PROPERTY,
    TableSpec,
)
from viewlake.videos.state import get_latest_changes, deduplicate_latest_changes

WATCH_HISTORY = TableSpec(
    "analytics.watch_history",
    f"{SCHEMAS['watch_history']}, event_day date",
    partition_column="event_day",
    # File format, compression, target file size and snapshot retention for the history table.
    properties={
        "write.format.default": "parquet",
        "write.parquet.compression-codec": "zstd",
        TARGET_FILE_BYTES_PROPERTY: str(DEFAULT_TARGET_FILE_BYTES),
        MAX_SNAPSHOT_AGE_PROPERTY: str(DEFAULT_MAX_SNAPSHOT_AGE_MS),
    },
)

VIDEOS = TableSpec("search.videos", SCHEMAS["video_index"])

# The latest change per video, with its log partition and offset. Deletes are kept as tombstones
# so that an older, late-arriving upsert cannot restore a deleted video.
VIDEO_STATE = LiveTableSpec(
    "search.video_state",
    f"{SCHEMAS['video_index']}, op string, log_partition bigint, log_offset bigint",
    deduplicate_latest_changes,
    repeats_matter=False,
)
# The log partition and offset of the last exported action per video.
EXPORTED_POSITIONS = LiveTableSpec(
    "search.exported_positions",
    "video_id string, log_partition bigint, log_offset bigint",
    get_latest_changes,
    repeats_matter=False,
)

# Tables are single-writer, so each consumer has its own quarantine and counts tables.
_QUARANTINE_SCHEMA = f"{MESSAGE_SCHEMA}, reason string"
WATCH_QUARANTINE = TableSpec("ingest.watch_quarantine", _QUARANTINE_SCHEMA)
VIDEO_QUARANTINE = TableSpec("ingest.video_quarantine", _QUARANTINE_SCHEMA)
EXPORT_QUARANTINE = TableSpec("ingest.export_quarantine", _QUARANTINE_SCHEMA)
WATCH_COUNTS = TableSpec("ingest.watch_counts", COUNTS_SCHEMA)
VIDEO_COUNTS = TableSpec("ingest.video_counts", COUNTS_SCHEMA)
EXPORT_COUNTS = TableSpec("ingest.export_counts", COUNTS_SCHEMA)

LIVE_TABLES = {spec.name: spec for spec in (VIDEO_STATE, EXPORTED_POSITIONS)}
TABLE_REGISTRY = (
    WATCH_HISTORY,
    VIDEOS,
    *(spec.stored for spec in LIVE_TABLES.values()),
    WATCH_QUARANTINE,
    VIDEO_QUARANTINE,
    EXPORT_QUARANTINE,
    WATCH_COUNTS,
    VIDEO_COUNTS,
    EXPORT_COUNTS,
)
