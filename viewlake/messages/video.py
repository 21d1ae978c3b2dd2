"""Parse raw video messages into a typed change feed of upserts and deletes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from viewlake.functions.json_values import JsonField
from viewlake.functions.quoting import quote_in_list
from viewlake.messages.checks import filter_accepted, apply_checks
from viewlake.messages.decoding import with_json_fields
from viewlake.sources.logs import POSITION_COLUMNS

UPSERT, DELETE = "upsert", "delete"

# Message types that create or fully replace a document, and those that delete it.
UPSERT_TYPES = ["video.created", "VIDEO_CREATED", "video.updated", "VIDEO_UPDATED"]
DELETE_TYPES = ["video.deleted", "VIDEO_DELETED"]

# Rejection reasons for video messages, in evaluation order.
VIDEO_REASONS = ("malformed", "bad_payload", "missing_key", "unknown_type", "bad_type")

# Video document fields and their SQL types.
DOCUMENT_FIELD_TYPES = {
    "title": "STRING",
    "description": "STRING",
    "duration_seconds": "BIGINT",
    "size_bytes": "BIGINT",
    "upload_status": "STRING",
    "created_at": "STRING",
    "updated_at": "STRING",
}
DOCUMENT_FIELDS = list(DOCUMENT_FIELD_TYPES)
# Fields that default to "" instead of null when missing from a message.
DEFAULT_EMPTY_FIELDS = {"title", "description", "upload_status"}


def is_upsert() -> Column:
    return col("op") == UPSERT


def validate_video_messages(messages: DataFrame) -> DataFrame:
    """Return every message with its ``op``, id, document fields and rejection ``reason``, if any.

    The envelope version and timestamp are ignored, and a delete requires only an id.
    """
    event_type = JsonField("type")
    video_id = JsonField("id")
    op_expr = f"""CASE
        WHEN {event_type.text} IN {quote_in_list(UPSERT_TYPES)} THEN '{UPSERT}'
        WHEN {event_type.text} IN {quote_in_list(DELETE_TYPES)} THEN '{DELETE}'
    END AS op"""
    parsed = with_json_fields(messages, ["id", *DOCUMENT_FIELDS]).selectExpr(
        "*",
        op_expr,
        *(f"{_field_value_expr(name)} AS {name}" for name in DOCUMENT_FIELDS),
    )
    has_type_mismatch = " OR ".join(map(_type_mismatch_expr, DOCUMENT_FIELDS))
    return apply_checks(
        parsed,
        failures={
            "malformed": "is_malformed",
            "bad_payload": "has_bad_payload",
            "missing_key": video_id.is_empty(),
            "unknown_type": "op IS NULL",
            "bad_type": f"{video_id.is_nested()} OR op = '{UPSERT}' AND ({has_type_mismatch})",
        },
        fields={
            "op": "op",
            "video_id": video_id.text,
            **{name: f"if(op = '{UPSERT}', {name}, NULL)" for name in DOCUMENT_FIELDS},
        },
    )


def parse_video_changes(messages: DataFrame) -> DataFrame:
    """Return one upsert or delete per accepted message. Document fields are null for deletes."""
    changes = filter_accepted(validate_video_messages(messages))
    return changes.selectExpr(
        *POSITION_COLUMNS, "broker_ts", "op", "video_id", *DOCUMENT_FIELDS
    )


def _field_value_expr(name: str) -> str:
    field = JsonField(name)
    if DOCUMENT_FIELD_TYPES[name] == "BIGINT":
        return field.integer(digit_strings=True)
    return field.text_or("") if name in DEFAULT_EMPTY_FIELDS else field.text


def _type_mismatch_expr(name: str) -> str:
    """Build a SQL predicate for payload values that cannot be converted to the field's type."""
    field = JsonField(name)
    if DOCUMENT_FIELD_TYPES[name] == "BIGINT":
        return f"{field.has_value()} AND {name} IS NULL"
    return field.is_nested()
