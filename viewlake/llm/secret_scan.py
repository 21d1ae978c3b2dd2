"""Detect credentials in text using known patterns and entropy.

Known patterns are regular expressions. Shannon entropy is computed over a sliding window on each
run of one character class; the counts are updated incrementally, so the cost is linear in the run
length. An allow-list suppresses harmless high-entropy text.

Both operators work row by row without a shuffle. Null text is treated as empty, duplicate rows
produce duplicate results, and an existing column with the output name is replaced.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from viewlake.llm.batches import map_texts

Span = tuple[str, int, int, int]
"""A finding as ``(kind, start, end, secret_start)``, where ``secret_start`` skips any key name."""


@dataclass(frozen=True)
class SecretPattern:
    """A regex for a known secret format. The secret is its last group, or else the whole match.

    Non-overlapping matches are found left to right; those whose secret is shorter than
    ``min_length`` are then dropped.
    """

    kind: str
    pattern: str
    min_length: int


@dataclass(frozen=True)
class CharacterClass:
    """An entropy rule that flags ``window`` consecutive characters from ``alphabet`` with at least
    ``min_bits`` of entropy per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


# Values assigned to credential-like keys, cloud access keys, and long hexadecimal tokens.
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        8,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]+", 16),
    SecretPattern("hex", r"[0-9a-f]{32,}", 32),
)

# Each threshold is about two standard deviations below the entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9A-Fa-f", 24, 3.1),
    CharacterClass("entropy_base32", "A-Z0-9", 20, 3.5),
    CharacterClass("entropy_base64", r"A-Za-z0-9+/_\-", 24, 4.0),
)

# Plain numbers, words, UUIDs, integrity checksums, sequential characters and placeholders.
ALLOW_LIST = (
    r"^[0-9]+$",
    r"^[A-Z]+$",
    r"^(?:[A-Z]?[a-z]{2,}+|[/_-])++$",
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^sha(1|256|384|512)-",
    r"(?i)abcdefghij|0123456789",
    r"(?i)example|placeholder|changeme",
)


class SecretScanner:
    """Scans text with pattern and entropy rules. Runs containing an ``allow_list`` match produce
    no entropy findings; matches of ``patterns`` are never suppressed."""

    def __init__(
        self,
        patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
        character_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
        allow_list: Sequence[str] = ALLOW_LIST,
    ):
        self._shapes = [(rule, re.compile(rule.pattern)) for rule in patterns]
        self._classes = [
            (c, re.compile(f"[{c.alphabet}]{{{c.window},}}")) for c in character_classes
        ]
        self._allowed = [re.compile(pattern) for pattern in allow_list]

    def spans(self, text: str) -> list[Span]:
        """Return all findings, sorted by start offset and then by rule order."""
        return sorted(
            [*self._shaped(text), *self._random(text)], key=lambda span: span[1]
        )

    def redacted(self, text: str, replacement: str) -> str:
        """Return the text with one ``replacement`` for each contiguous range of secrets."""
        segments, position = [], 0
        for start, end in sorted((start, end) for _, _, end, start in self.spans(text)):
            if start > position or not segments:
                segments.append(text[position:start])
            position = max(position, end)
        return replacement.join([*segments, text[position:]])

    def _shaped(self, text: str) -> Iterator[Span]:
        for rule, regex in self._shapes:
            for match in regex.finditer(text):
                if len(match[regex.groups]) >= rule.min_length:
                    yield rule.kind, *match.span(), match.start(regex.groups)

    def _random(self, text: str) -> Iterator[Span]:
        for rule, regex in self._classes:
            for run in regex.finditer(text):
                if not any(allow_regex.search(run[0]) for allow_regex in self._allowed):
                    for start, end in find_high_entropy_spans(
                        run[0], rule.window, rule.min_bits
                    ):
                        yield rule.kind, run.start() + start, run.start() + end, run.start() + start


def find_high_entropy_spans(
    text: str, window: int, min_bits: float
) -> list[tuple[int, int]]:
    """Return the merged spans of all windows with at least ``min_bits`` of entropy per character.

    The entropy is ``log2(window) - sum(c * log2(c)) / window`` over the character counts ``c``.
    The sum uses fixed-point arithmetic so that rounding errors do not accumulate on long inputs.
    """
    scale = 1 << 32
    terms = [int(scale * count * math.log2(count or 1)) for count in range(window + 1)]
    limit = scale * window * (math.log2(window) - min_bits)
    counts, total, spans = Counter(), 0, []
    for end, incoming in enumerate(text, 1):
        if end > window:
            outgoing = text[end - window - 1]
            counts[outgoing] -= 1
            total -= terms[counts[outgoing] + 1] - terms[counts[outgoing]]
        total += terms[counts[incoming] + 1] - terms[counts[incoming]]
        counts[incoming] += 1
        if end >= window and total <= limit:
            extends_previous = spans and spans[-1][1] >= end - window
            spans.append((spans.pop()[0] if extends_previous else end - window, end))
    return spans


def find_secrets(
    docs: DataFrame, scanner: SecretScanner | None = None, text_column: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column, an array of ``kind, start, end, secret_start`` structs.

    Offsets are in code points, zero-based and end-exclusive.
    """
    scan = (scanner or SecretScanner()).spans
    return_type = "array<struct<kind string, start int, end int, secret_start int>>"
    return docs.withColumn(
        "secrets", map_texts(text_column, lambda ts: map(scan, ts), return_type)
    )


def redact_secrets(
    docs: DataFrame,
    scanner: SecretScanner | None = None,
    text_column: str = "text",
    replacement: str = "[SECRET]",
) -> DataFrame:
    """Replace every secret in the text column with ``replacement``."""
    redact = (scanner or SecretScanner()).redacted
    redacted = map_texts(
        text_column, lambda ts: [redact(t, replacement) for t in ts], "string"
    )
    return docs.withColumn(text_column, redacted)
