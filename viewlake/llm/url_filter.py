"""URL allowlist and blocklist filtering, using a memory-mapped digest index to avoid a shuffle.

A rule has a host, a path and a verdict. It matches URLs on that host or any subdomain whose path
starts with the rule's path. The longest matching rule takes precedence, with ties broken by the
longer host. For each URL, a few candidate rule keys are looked up in order of precedence.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    least,
    left,
    lit,
    regexp_extract,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    xxhash64,
)

from viewlake.llm.digest_index import Digest, DigestIndex, build_index

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRules:
    """Indexed rules, with their maximum host label count and their distinct path lengths."""

    index: DigestIndex
    max_labels: int
    path_lengths: list[int]


def compile_rules(rules: DataFrame, digest: Digest = xxhash64) -> UrlRules:
    """Build a rule index from rows of ``host, path, verdict``.

    Rules with no host or with a verdict other than allow or block are ignored. A null path matches
    every path. If a rule is listed with both verdicts, block takes precedence.
    """
    path = coalesce("path", lit("")).alias("path")
    valid_rules = rules.select(
        _ascii_lower(col("host")).alias("host"), path, "verdict"
    ).filter(
        (col("host") != "")
        & col("verdict").isin(ALLOW, BLOCK)
        & col("path").rlike("^(/|$)")
    )
    max_labels, path_lengths = valid_rules.agg(
        F.max(size(_split_host_labels(col("host")))), collect_set(F.length("path"))
    ).first()
    rules_by_key = valid_rules.groupBy(concat("host", "path").alias("key"))
    index = build_index(rules_by_key.agg(F.max("verdict").alias("value")), digest)
    return UrlRules(index, max_labels or 1, sorted(path_lengths) or [0])


def classify_urls(
    df: DataFrame, rules: UrlRules, url_column: str = "url", unlisted: str = ALLOW
) -> DataFrame:
    """Add or replace ``host, path, rule, verdict`` on every row, preserving duplicates.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased; the path
    continues to ``?`` or ``#``. Both are empty for a null URL or one without ``://``. If no rule
    matches, ``rule`` is null and the verdict defaults to the ``unlisted`` argument.
    """
    url = coalesce(col(url_column), lit(""))
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    parsed = df.withColumns({"host": _ascii_lower(host), "path": path})
    candidates = parsed.withColumn(
        "rule", _candidate_rule_names(col("host"), col("path"), rules)
    )
    return rules.index.first_listed(candidates, "rule").withColumns(
        {"rule": col("rule.key"), "verdict": coalesce("rule.value", lit(unlisted))}
    )


def _candidate_rule_names(host: Column, path: Column, rules: UrlRules) -> Column:
    """Return all rule keys that could match the host and path, in order of precedence."""
    depths = sequence(
        lit(1), least(size(_split_host_labels(host)), lit(rules.max_labels))
    )
    lengths = F.filter(lit(rules.path_lengths), lambda length: length <= F.length(path))

    def build_candidate(depth: Column, length: Column) -> Column:
        domain = call_function("substring_index", host, lit("."), -depth)
        name = concat(domain, left(path, length))
        return struct(
            F.length(name).alias("length"), depth.alias("depth"), name.alias("name")
        )

    candidates = transform(
        depths, lambda depth: transform(lengths, lambda n: build_candidate(depth, n))
    )
    return sort_array(flatten(candidates), asc=False)["name"]


def _split_host_labels(host: Column) -> Column:
    return split(host, r"\.")


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
