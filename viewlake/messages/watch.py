"""Parse raw watch messages into typed rows for the history table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from viewlake.functions.events import event_day
from viewlake.functions.json_values import JsonField
from viewlake.functions.quoting import quote_in_list
from viewlake.functions.times import now, parse_timestamp_sql
from viewlake.messages.checks import filter_accepted, apply_checks
from viewlake.messages.decoding import with_json_fields

# Envelope versions accepted by default.
ACCEPTED_VERSIONS = ("1.0",)

PAYLOAD_KEYS = ("video_id", "user_id", "session_id", "bytes_read")

# Rejection reasons for watch messages, in evaluation order.
WATCH_REASONS = (
    "malformed",
    "bad_version",
    "bad_payload",
    "missing_key",
    "bad_timestamp",
    "bad_type",
)


def validate_watch_messages(
    messages: DataFrame,
    clock: datetime | None = None,
    versions: Sequence[str] = ACCEPTED_VERSIONS,
    optional_keys: Sequence[str] = (),
) -> DataFrame:
    """Return every message with its history columns and rejection ``reason``, if any.

    ``clock`` sets ``ingested_at`` and is the fallback for a missing timestamp; it defaults to the
    current time. Each payload key in ``optional_keys`` adds a column, which is null unless the
    field is a string. Event types are stored as sent, without checking them against an allowlist.
    """
    version = JsonField("version")
    event_type = JsonField("type")
    timestamp = JsonField("timestamp")
    video_id, user_id, session_id, bytes_read = map(JsonField, PAYLOAD_KEYS)
    parsed = with_json_fields(messages, [*PAYLOAD_KEYS, *optional_keys]).selectExpr(
        "*",
        f"{parse_timestamp_sql(timestamp.text)} AS sent_ts",
        f"if({bytes_read.is_absent()}, 0, {bytes_read.integer()}) AS byte_count",
    )
    string_fields = (event_type, video_id, user_id, session_id)
    type_mismatches = [
        f"{field.has_value()} AND NOT {field.is_string()}" for field in string_fields
    ]
    type_mismatches.append(f"{bytes_read.has_value()} AND byte_count IS NULL")

    validated = apply_checks(
        parsed,
        failures={
            "malformed": "is_malformed",
            "bad_version": f"({version.string()} IN {quote_in_list(versions)}) IS NOT TRUE",
            "bad_payload": "has_bad_payload",
            "missing_key": f"{video_id.is_empty()} OR {user_id.is_empty()}",
            "bad_timestamp": f"NOT {timestamp.is_absent()} AND sent_ts IS NULL",
            "bad_type": " OR ".join(type_mismatches),
        },
        fields={
            "event_type": event_type.text_or(""),
            "video_id": video_id.text,
            "user_id": user_id.text,
            "session_id": session_id.text_or(""),
            "bytes_read": "byte_count",
            "event_ts": "sent_ts",
            **{key: JsonField(key).string() for key in optional_keys},
        },
    )
    ingested_at = now(clock)
    timestamped = validated.withColumns(
        {"event_ts": coalesce("event_ts", ingested_at), "ingested_at": ingested_at}
    )
    return timestamped.withColumn("event_day", event_day())


def parse_watch_events(messages: DataFrame, clock: datetime | None = None) -> DataFrame:
    """Return one history row per accepted message, including its log position."""
    return filter_accepted(validate_watch_messages(messages, clock))
