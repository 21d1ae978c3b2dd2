"""Profile the envelopes that producers send, whether or not they pass validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from viewlake.functions.json_values import json_kind
from viewlake.messages.decoding import with_json
from viewlake.sources.logs import POSITION_COLUMNS

_JSON_OBJECT_TYPE = "map<string, variant>"


def describe_envelopes(logs: DataFrame) -> DataFrame:
    """Return each message's decode status, event type, version and payload shape.

    A missing type is treated as ``""`` and a missing payload as an empty object.
    """
    position_cols = ["log_name", *POSITION_COLUMNS]
    envelope_schema = "struct<type variant, version variant, payload variant>"
    return (
        with_json(logs)
        .selectExpr(*position_cols, f"try_cast(json AS {envelope_schema}) AS envelope")
        .selectExpr(*position_cols, "envelope IS NOT NULL AS decoded", "envelope.*")
        .selectExpr(
            "*",
            f"""if(decoded AND payload IS NULL, 0,
                array_size(map_keys(try_cast(payload AS {_JSON_OBJECT_TYPE})))) AS payload_keys""",
        )
        .selectExpr(
            *position_cols,
            "decoded",
            f"if(decoded AND type IS NULL, '', {_string_or_null_expr('type')}) AS event_type",
            f"{_string_or_null_expr('version')} AS envelope_version",
            f"if(payload_keys IS NULL, {json_kind('payload')}, 'object') AS payload_kind",
            "payload_keys",
        )
    )


def profile_json_keys(logs: DataFrame) -> DataFrame:
    """Count messages per envelope or payload key and JSON type, with first and last seen times."""
    is_payload_object = (
        "has_payload AND key_level = 'envelope' AND key_name = 'payload'"
    )
    return (
        with_json(logs)
        .selectExpr(
            "log_name",
            "broker_ts",
            f"try_cast(json AS {_JSON_OBJECT_TYPE}) AS envelope",
            f"try_variant_get(json, '$.payload', '{_JSON_OBJECT_TYPE}') AS payload",
        )
        .selectExpr("*", "payload IS NOT NULL AS has_payload")
        .selectExpr(
            "*",
            "stack(2, 'envelope', envelope, 'payload', payload) AS (key_level, body)",
        )
        .selectExpr("*", "explode(body) AS (key_name, member)")
        # Type inference is slow for objects, so skip it when the payload is known to be one.
        .selectExpr(
            "*",
            f"if({is_payload_object}, 'object', {json_kind('member')}) AS json_kind",
        )
        .groupBy("log_name", "key_level", "key_name", "json_kind")
        .agg(
            count("*").alias("messages"),
            F.min("broker_ts").alias("first_seen_at"),
            F.max("broker_ts").alias("last_seen_at"),
        )
    )


def _string_or_null_expr(variant: str) -> str:
    return (
        f"if(schema_of_variant({variant}) = 'STRING', CAST({variant} AS string), NULL)"
    )
