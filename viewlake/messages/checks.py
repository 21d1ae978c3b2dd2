"""Message validation helpers that add typed fields and a rejection reason, if any."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, stack

from viewlake.functions.quoting import quote_identifier, quote_literal
from viewlake.sources.logs import POSITION_COLUMNS

VALUE_BYTES_EXPR = "CAST(octet_length(msg_value) AS bigint) AS value_bytes"

_METADATA_COLUMNS = ["topic", *POSITION_COLUMNS, "broker_ts"]
_CONTENT_COLUMNS = ["msg_key", "msg_value"]


def apply_checks(
    parsed: DataFrame, failures: Mapping[str, str], fields: Mapping[str, str]
) -> DataFrame:
    """Validate messages and return the message columns, ``reason`` and the given fields.

    ``failures`` and ``fields`` map names to SQL expressions. ``reason`` is the name of the first
    matching failure, or null for an accepted message. To keep cached batches small, only rejected
    messages retain their key and value; ``value_bytes`` records the size of every value.
    """
    cases = " ".join(
        f"WHEN {condition} THEN {quote_literal(name)}"
        for name, condition in failures.items()
    )
    field_exprs = ", ".join(
        f"{expr} AS {quote_identifier(name)}" for name, expr in fields.items()
    )
    # This single-row generator blocks predicate pushdown. Without it, the optimizer would
    # duplicate the JSON parsing in every downstream predicate.
    result_expr = f"inline(array(struct(CASE {cases} END AS reason, {field_exprs})))"
    return parsed.selectExpr(
        *_METADATA_COLUMNS, *_CONTENT_COLUMNS, result_expr
    ).selectExpr(
        f"* EXCEPT ({', '.join(_CONTENT_COLUMNS)})",
        VALUE_BYTES_EXPR,
        *(f"if(reason IS NULL, NULL, {name}) AS {name}" for name in _CONTENT_COLUMNS),
    )


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return messages that passed validation, with their position, arrival time and fields."""
    return validated.filter("reason IS NULL").drop(
        "reason", "value_bytes", *_CONTENT_COLUMNS
    )


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the raw messages that failed validation, with their rejection reason."""
    return validated.filter("reason IS NOT NULL").selectExpr(
        *_METADATA_COLUMNS, *_CONTENT_COLUMNS, "reason"
    )


def build_validation_funnel(validated: DataFrame, reasons: Sequence[str]) -> DataFrame:
    """Count the messages that reach, fail and pass each check, named by its rejection reason."""
    counts = validated.selectExpr(
        "count(*) AS messages",
        *(
            f"count_if(reason = {quote_literal(name)}) AS {quote_identifier(name)}"
            for name in reasons
        ),
    )
    stack_args, remaining = [], col("messages")
    for check_no, name in enumerate(reasons, start=1):
        stack_args += [
            lit(check_no),
            lit(name),
            remaining,
            col(name),
            remaining - col(name),
        ]
        remaining = stack_args[-1]
    columns = ["check_no", "check_name", "checked", "rejected", "passed"]
    return counts.select(stack(lit(len(reasons)), *stack_args).alias(*columns))
