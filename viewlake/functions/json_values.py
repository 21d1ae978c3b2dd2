"""Expressions that distinguish missing, null and mistyped JSON values, unlike ``from_json``.

The expressions are SQL strings. Message validation uses hundreds of them, and building that many
Column objects from Python takes longer than running a small batch.
"""

from dataclasses import dataclass

from viewlake.functions.quoting import quote_identifier, quote_literal


def json_kind(variant: str) -> str:
    """Return SQL for a variant's JSON type, which is null if the value is missing.

    The type is ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``.
    """
    return f"""map(
        'STR', 'string', 'BIG', 'number', 'DEC', 'number', 'DOU', 'number',
        'OBJ', 'object', 'ARR', 'array', 'BOO', 'boolean', 'VOI', 'null'
    )[left(schema_of_variant({variant}), 3)]"""


@dataclass(frozen=True)
class JsonField:
    """SQL expressions for a JSON field stored in two columns: its variant type and its text."""

    key: str

    @property
    def type(self) -> str:
        """The type column, holding a value such as ``STRING``, or null if the field is missing."""
        return quote_identifier(f"{self.key}_type")

    @property
    def text(self) -> str:
        """The text column, which is null if the field is missing or JSON null."""
        return quote_identifier(f"{self.key}_text")

    def is_absent(self) -> str:
        return f"({self.type} IS NULL)"

    def has_value(self) -> str:
        """Check whether the field is present and not null."""
        return f"({self.text} IS NOT NULL)"

    def is_string(self) -> str:
        return f"({self.type} <=> 'STRING')"

    def is_nested(self) -> str:
        """Check whether the field is an array or an object; null if it is missing."""
        return f"endswith({self.type}, '>')"

    def is_empty(self) -> str:
        """Check whether the field is missing, null, ``""``, zero, false, ``[]`` or ``{}``."""
        return f"""CASE
            WHEN {self.is_string()} THEN {self.text} = ''
            ELSE {self.text} IS NULL OR {self.text} IN ('0', '0.0', '-0.0', 'false', '[]', '{{}}')
        END"""

    def string(self) -> str:
        """Extract the value of a string field; null for any other type."""
        return f"if({self.is_string()}, {self.text}, NULL)"

    def text_or(self, default: str) -> str:
        """Extract the text, or ``default`` if the field is missing. JSON null stays null."""
        return f"if({self.is_absent()}, {quote_literal(default)}, {self.text})"

    def integer(self, digit_strings: bool = False) -> str:
        """Cast a number to bigint, truncating toward zero; null for other types or on overflow."""
        is_digits = rf"{self.text} RLIKE r'\A[0-9]+\z'" if digit_strings else "false"
        return f"""CASE
            WHEN {self.type} = 'BIGINT' THEN try_cast({self.text} AS bigint)
            WHEN NOT {self.is_string()} OR {is_digits}
                THEN try_cast(try_cast({self.text} AS decimal(38, 18)) AS bigint)
        END"""
