"""Quoting and escaping for SQL identifiers and literals."""

from collections.abc import Iterable


def quote_identifier(name: str) -> str:
    """Quote each part of a dotted name as an SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def quote_literal(text: str) -> str:
    """Escape and quote text as an SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_in_list(values: Iterable[str]) -> str:
    """Format strings as a parenthesised SQL ``IN`` list. An empty input matches nothing."""
    return f"({', '.join(map(quote_literal, values)) or 'NULL'})"
