import random
import statistics
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import cycle

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import uses_python_udf
from tests.support import data_dir, collect_tuples
from viewlake.llm import queries
from viewlake.llm.mixing import MixConfig, mix_sources, named_weights, permute_index
from viewlake.operators.skew import HOT_KEY_ROWS_SETTING
from viewlake.session import temporary_settings
from viewlake.sources.literals import create_local_dataframe

SCHEMA = "doc_id long, text string, source string"
MIX_CONFIG = replace(queries.TRAINING_MIX, block_words=8, shard_blocks=50)


def compute_expected_targets(
    source_sizes: dict[str | None, int],
) -> dict[str | None, float]:
    sources = sorted(source_sizes, key=lambda name: (name is None, name))
    weights, targets, budget = (
        dict(zip(sources, cycle([5, 2, 1]))),
        {},
        1.5 * sum(source_sizes.values()),
    )
    while True:
        allocations = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [
            name
            for name, allocation in allocations.items()
            if allocation > 2 * source_sizes[name]
        ]
        if not capped_sources:
            return targets | allocations
        for name in capped_sources:
            targets[name] = 2 * source_sizes[name]
            budget -= targets[name]
            del weights[name]


def assert_meets_targets(report: list[tuple], rows: list[tuple]) -> None:
    source_sizes = Counter()
    sampled_by_source = Counter()
    for _, text, source in rows:
        source_sizes[source] += len((text or "").encode().split())
    targets = compute_expected_targets(source_sizes)
    for (doc_id, text, source), report_row in zip(rows, report, strict=True):
        word_count = len((text or "").encode().split())
        sampled_count = report_row[4]
        assert report_row[:4] == (
            doc_id,
            word_count,
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert 0 <= sampled_count <= 2 * word_count
        sampled_by_source[source] += sampled_count
    assert sampled_by_source == pytest.approx(targets, abs=0.51)


@pytest.fixture(scope="module")
def rows():
    """Generate rows whose words encode their doc ID and position, about half from one source."""
    rng = random.Random(0)
    source_names = ["B", "a", "b", "c", "\uff5e", "😀", None]
    sources = rng.choices(source_names, [1, 9, 30, 9, 1, 5, 5], k=900)
    texts = [
        "\n".join(f"{n}:{i}" for i in range(rng.randrange(60))) for n in range(900)
    ]
    return [
        *zip(range(900), texts, sources),
        (900, None, "nothing"),
        (901, " 901:0 ", "tiny"),
    ]


@pytest.fixture(scope="module")
def mixture(spark, rows):
    return mix_sources(create_local_dataframe(spark, rows, SCHEMA), MIX_CONFIG)


def test_each_source_meets_target_word_count(mixture, rows):
    assert_meets_targets(collect_tuples(mixture.report()), rows)


def test_many_sources_meet_targets_with_low_hot_key_threshold(spark, rows):
    many_source_rows = [
        (doc_id, text, source and f"{source}{doc_id % 40}")
        for doc_id, text, source in rows
    ]
    with temporary_settings(spark, {HOT_KEY_ROWS_SETTING: 10}):
        report_df = mix_sources(
            create_local_dataframe(spark, many_source_rows, SCHEMA), MIX_CONFIG
        ).report()
    assert_meets_targets(collect_tuples(report_df), many_source_rows)


def test_blocks_and_documents_match_reported_word_counts(mixture):
    outputs = mixture.blocks(), mixture.documents(), mixture.report()
    blocks, docs, report = map(collect_tuples, outputs)
    block_word_counts = Counter(word for _, _, words in blocks for word in words)
    assert block_word_counts == Counter(
        word for _, text, _ in docs for word in text.split()
    )
    assert max(block_word_counts.values()) == 2
    counts_by_doc = Counter(
        int(word.split(":")[0]) for word in block_word_counts.elements()
    )
    assert counts_by_doc == {row[0]: row[4] for row in report if row[4]}
    assert sum(len(words) != 8 for _, _, words in blocks) <= 2 * 8
    assert not any(map(uses_python_udf, outputs))


def test_source_counts_per_shard_are_multinomial(mixture, rows):
    shards = defaultdict(list)
    for shard, _, words in collect_tuples(mixture.blocks()):
        shards[shard].append(rows[int(words[0].split(":")[0])][2])
    counts = [shards[shard].count("b") for shard in range(max(shards))]
    proportion = statistics.mean(counts) / 50
    assert all(42 <= len(shards[shard]) <= 58 for shard in range(max(shards)))
    assert 0.5 < statistics.variance(counts) / (50 * proportion * (1 - proportion)) < 2


def test_output_depends_on_seed_but_not_partitioning(spark, mixture, rows):
    docs = create_local_dataframe(spark, rows[::-1], SCHEMA).repartition(7)
    assert collect_tuples(mix_sources(docs, MIX_CONFIG).blocks()) == collect_tuples(
        mixture.blocks()
    )
    assert collect_tuples(
        mix_sources(docs, replace(MIX_CONFIG, seed=1)).report()
    ) != collect_tuples(mixture.report())


@pytest.mark.parametrize("count", [1, 2, 97, 1000])
def test_permute_index_is_a_permutation_with_few_fixed_points(spark, count):
    permuted_col = permute_index(col("id"), lit(count), lit(5))
    permutation = [
        position
        for _, position in collect_tuples(spark.range(count).select("id", permuted_col))
    ]
    assert sorted(permutation) == list(range(count))
    assert sum(position == index for index, position in enumerate(permutation)) < 6


def test_named_weights_with_null_ids_duplicate_rows_and_column_collisions(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (2, "c " * 50_000, "y"),
        (None, " d ", "x"),
    ]
    docs = create_local_dataframe(spark, rows, SCHEMA).selectExpr(
        "*", "5 AS key", "6 AS size", "7 AS row"
    )
    mixed_df = mix_sources(
        docs, MixConfig(named_weights({"x": 0.1}), max_passes=2)
    ).documents()
    assert collect_tuples(mixed_df) == [
        (*row, 5, 6, 7) for row in (rows[0], rows[0], rows[3], rows[3])
    ]


def test_handles_empty_input_and_zero_words(spark):
    docs = create_local_dataframe(spark, [(1, None, None)], SCHEMA)
    assert collect_tuples(mix_sources(docs, MIX_CONFIG).report()) == [
        (1, 0, 0, 0.0, 0, None)
    ]
    assert collect_tuples(mix_sources(docs.limit(0), MIX_CONFIG).report()) == []


def test_job_meets_source_targets(spark):
    docs = queries.read_table(spark, data_dir("sf0.01"), "documents")
    report = collect_tuples(queries.source_mix(spark, data_dir("sf0.01")))
    assert_meets_targets(report, collect_tuples(docs, "doc_id", "text", "source"))
