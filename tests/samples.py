"""Builders for small test inputs. All IDs and contents are synthetic."""

import json
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import utc
from viewlake.history.loading import with_event_day
from viewlake.sources.datasets import SCHEMAS
from viewlake.sources.literals import to_arrow_table, create_local_dataframe
from viewlake.sources.logs import MESSAGE_SCHEMA, stream_archive

ABSENT = object()
NOW = utc("2024-02-01")
SENT_AT = utc("2024-01-15T10:30")

_ENVELOPE_KEYS = ("version", "type", "timestamp", "payload")


def watch_message(**overrides: object) -> bytes:
    """Build a watch message from valid defaults, overriding the given envelope or payload fields."""
    defaults = {
        "version": "1.0",
        "type": "watch.started",
        "timestamp": SENT_AT.isoformat(),
    }
    defaults |= {"video_id": "v1", "user_id": "u1", "session_id": "s1", "bytes_read": 0}
    return _encode_message(defaults | overrides)


def video_message(**overrides: object) -> bytes:
    """Build a video message from valid defaults, overriding the given envelope or payload fields."""
    defaults = {
        "version": "1.0",
        "type": "video.updated",
        "timestamp": SENT_AT.isoformat(),
        "id": "v1",
    }
    defaults |= {
        "title": "T",
        "description": "D",
        "duration_seconds": 60,
        "size_bytes": 1000,
    }
    defaults |= {
        "upload_status": "completed",
        "created_at": "then",
        "updated_at": "later",
    }
    return _encode_message(defaults | overrides)


def make_log_rows(values: Iterable[bytes | None], first_offset: int = 0) -> list[tuple]:
    return [
        (offset, 0, "topic", None, value, SENT_AT)
        for offset, value in enumerate(values, first_offset)
    ]


def make_log_df(spark: SparkSession, values: Iterable[bytes | None]) -> DataFrame:
    """Build a DataFrame of messages in a single log partition, with offsets starting at 0."""
    return create_local_dataframe(spark, make_log_rows(values), MESSAGE_SCHEMA)


def make_event_row(event_time: str, user_id: str = "u1", video_id: str = "v1") -> tuple:
    """Build a watch history row."""
    return "watch.started", video_id, user_id, "s1", 1, utc(event_time), NOW


def make_events_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return with_event_day(create_local_dataframe(spark, rows, SCHEMAS["watch_history"]))


class MessageArchive:
    """An archive directory that stores each batch of messages as a new Parquet file."""

    def __init__(self, spark: SparkSession, folder: Path):
        self._spark = spark
        self.folder = folder
        self._messages = 0
        folder.mkdir(exist_ok=True)

    def send(self, *values: bytes | None) -> None:
        self.send_rows(make_log_rows(values, self._messages))

    def send_rows(self, rows: list[tuple]) -> None:
        path = self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(to_arrow_table(rows, MESSAGE_SCHEMA), path)
        self._messages += len(rows)

    def stream(self, max_files: int | None = None) -> DataFrame:
        return stream_archive(self._spark, str(self.folder), max_files)


def _encode_message(fields: dict[str, object]) -> bytes:
    present_fields = {
        key: value for key, value in fields.items() if value is not ABSENT
    }
    envelope = {
        key: present_fields.pop(key) for key in _ENVELOPE_KEYS if key in present_fields
    }
    if "payload" not in fields:
        envelope["payload"] = present_fields
    return json.dumps(envelope, ensure_ascii=False).encode()
