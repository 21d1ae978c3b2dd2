"""Decode the JSON envelope ``{version, type, timestamp, payload}`` from raw message bytes."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from viewlake.functions.json_values import JsonField
from viewlake.functions.quoting import quote_identifier
from viewlake.session import configure

# Top-level envelope fields, excluding the payload.
ENVELOPE_KEYS = ("version", "type", "timestamp")


def with_json(messages: DataFrame) -> DataFrame:
    """Parse the message value into a ``json`` variant column, null for invalid UTF-8 or JSON."""
    configure(messages.sparkSession)
    return messages.selectExpr(
        "*", "try_parse_json(try_validate_utf8(string(msg_value))) AS json"
    )


def with_json_fields(messages: DataFrame, payload_keys: Sequence[str]) -> DataFrame:
    """Add the :class:`JsonField` columns for each envelope and payload key.

    Also adds ``is_malformed`` (the value is not a JSON object) and ``has_bad_payload`` (the payload
    is present but not an object).
    """
    envelope_schema = _variant_struct_ddl(
        ENVELOPE_KEYS, f"payload {_variant_struct_ddl(payload_keys)}"
    )
    field_paths = {JsonField(key): f"envelope.{key}" for key in ENVELOPE_KEYS}
    field_paths |= {
        JsonField(key): f"envelope.payload.{quote_identifier(key)}"
        for key in payload_keys
    }
    return (
        with_json(messages)
        .selectExpr("*", f"try_cast(json AS {envelope_schema}) AS envelope")
        .selectExpr(
            "*",
            *(
                f"schema_of_variant({path}) AS {field.type}"
                for field, path in field_paths.items()
            ),
            *(
                f"CAST({path} AS string) AS {field.text}"
                for field, path in field_paths.items()
            ),
            "envelope IS NULL AS is_malformed",
            """envelope.payload IS NULL
                AND try_variant_get(json, '$.payload') IS NOT NULL AS has_bad_payload""",
        )
    )


def _variant_struct_ddl(keys: Iterable[str], *extra_fields: str) -> str:
    fields = [f"{quote_identifier(key)} variant" for key in keys]
    return f"struct<{', '.join([*fields, *extra_fields])}>"
