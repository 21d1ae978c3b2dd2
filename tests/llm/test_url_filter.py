import random

import pytest
from pyspark.sql.functions import xxhash64

from tests.llm.corpus import get_executed_plan, expected_sql_result
from tests.support import assert_same_rows, data_dir, collect_tuples
from viewlake.llm import queries
from viewlake.llm.digest_index import build_index
from viewlake.llm.url_filter import compile_rules, classify_urls
from viewlake.session import temporary_settings
from viewlake.sources.literals import create_local_dataframe

RULES_SCHEMA = "host string, path string, verdict string"

# All URLs are synthetic test data.
CASES = [
    (
        "HTTP://WWW.Example.COM/en/a?x#y",
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://awww.example.com/en/",
        "awww.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com/en", "example.com", "/en", "com/", "allow"),
    ("http://example.com?/en/", "example.com", "", None, "allow"),
    ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
    ("x://É.net/fr/😀\n://b.com/", "É.net", "/fr/😀\n://b.com/", "net/fr/", "block"),
    ("://..net/es/", "..net", "/es/", "net/es/", "block"),
    ("file:///es/", "", "/es/", None, "allow"),
    (
        "http://" + "a." * 50_000 + "net/es/",
        "a." * 50_000 + "net",
        "/es/",
        "net/es/",
        "block",
    ),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_pages_df(spark, urls):
    return create_local_dataframe(
        spark, list(enumerate(urls)), "page_id long, url string"
    )


def test_handles_edge_case_urls_duplicate_rows_and_column_name_collisions(spark):
    rules = compile_rules(
        create_local_dataframe(spark, queries.URL_RULES, RULES_SCHEMA)
    )
    pages_df = make_pages_df(spark, [case[0] for case in CASES]).selectExpr(
        "*", "1 AS host", "2 AS path"
    )
    expected = [
        (page_id, *case) for page_id, case in enumerate(CASES) for _ in range(2)
    ]
    assert collect_tuples(classify_urls(pages_df.union(pages_df), rules)) == expected
    assert collect_tuples(classify_urls(pages_df.limit(0), rules)) == []


@pytest.mark.parametrize(
    "digest",
    [xxhash64, lambda key: xxhash64(key) % 7],
    ids=["full digests", "collisions"],
)
def test_sharded_rule_index_matches_brute_force(spark, digest):
    rng = random.Random(0)

    def random_host_and_path(max_labels: int, max_path_chars: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, max_labels))
        )
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(1, max_path_chars)))

    verdict_by_rule = {
        random_host_and_path(3, 3): rng.choice(["allow", "block"]) for _ in range(400)
    }
    url_parts = [random_host_and_path(4, 5) for _ in range(1000)]
    expected = []
    for host, path in url_parts:
        matches = [
            (h, p)
            for h, p in verdict_by_rule
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        best_match = max(
            matches, key=lambda rule: (len("".join(rule)), len(rule[0])), default=None
        )
        expected.append(
            (
                len(expected),
                best_match and "".join(best_match),
                verdict_by_rule.get(best_match, "block"),
            )
        )

    rules_df = create_local_dataframe(
        spark,
        [(*rule, verdict) for rule, verdict in verdict_by_rule.items()],
        RULES_SCHEMA,
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        rules = compile_rules(rules_df, digest)
    result_df = classify_urls(
        make_pages_df(spark, [f"http://{h}{p}" for h, p in url_parts]),
        rules,
        unlisted="block",
    )
    assert len(rules.index.shards) > 1
    assert collect_tuples(result_df, "page_id", "rule", "verdict") == expected


def test_handles_edge_case_rules_and_empty_rule_set(spark):
    rule_rows = [("A.org", None, "allow"), ("a.org", "", "block"), (None, "/", "block")]
    rules_df = create_local_dataframe(
        spark, [*rule_rows, ("b.org", "/", None), ("b.or", "g", "block")], RULES_SCHEMA
    )
    pages_df = make_pages_df(spark, ["http://a.org", "http://b.org/"])
    result_df = classify_urls(pages_df, compile_rules(rules_df))
    assert collect_tuples(result_df, "rule", "verdict") == [
        ("a.org", "block"),
        (None, "allow"),
    ]
    assert collect_tuples(
        classify_urls(pages_df, compile_rules(rules_df.limit(0))), "rule"
    ) == [(None,), (None,)]


def test_rejects_oversized_index(spark):
    with pytest.raises(ValueError, match="executors may hold"):
        build_index(
            spark.range(99).selectExpr("string(id) AS key", "'x' AS value"),
            max_bytes=100,
        )


def test_url_verdicts_matches_reference_sql_without_shuffle(spark):
    result_df = queries.url_verdicts(spark, data_dir("sf0.1"))
    assert "Exchange" not in get_executed_plan(
        result_df
    ) and "html" not in get_executed_plan(result_df)
    assert_same_rows(result_df, expected_sql_result("sf0.1", "url_verdicts"))
