from collections import Counter
from hashlib import sha256

from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import ODD_TEXTS, replace_random_words
from tests.support import assert_same_rows, data_dir, collect_tuples
from viewlake.llm import queries
from viewlake.sources.literals import create_local_dataframe
from viewlake.storage.scratch import stage_as_parquet

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_stages(spark, docs, sf_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = stage_as_parquet(stage(spark, docs, sf_dir))
    return results


def test_each_stage_removes_only_expected_rows(spark):
    sf_dir = data_dir("sf0.1")
    labels_df, corpus_df = (
        queries.read_table(spark, sf_dir, name) for name in ("labels", "documents")
    )
    labelled_df = (
        corpus_df.join(labels_df, "doc_id").filter("n_chars > 2000").orderBy("doc_id")
    )
    high_quality, low_quality = (
        [row.text for row in labelled_df.filter(f"quality = {q}").take(4)]
        for q in (1, 0)
    )
    texts = [
        *high_quality,
        low_quality[0],
        high_quality[0],
        " ".join(replace_random_words(high_quality[1].split(" "), 2, seed=0)),
    ]
    docs = create_local_dataframe(
        spark, [(i, t, "en", "web", len(t)) for i, t in enumerate(texts)], SCHEMA
    )
    results = run_stages(spark, docs, sf_dir)

    ids_by_stage = {
        name: [i for (i,) in collect_tuples(df, "doc_id")]
        for name, df in results.items()
    }
    assert ids_by_stage["quality_filter"] == [0, 1, 2, 3, 5, 6]
    assert ids_by_stage["exact_dedup"] == [1, 2, 3, 5, 6]
    assert ids_by_stage["near_dedup"] == [1, 2, 3, 5]
    mixed_rows = collect_tuples(results["source_mix"], "doc_id", "text", "n_chars")
    input_word_count = sum(len(texts[i].split()) for i in ids_by_stage["near_dedup"])
    assert (
        abs(
            sum(len(text.split()) for _, text, _ in mixed_rows) - 1.5 * input_word_count
        )
        <= 0.5
    )
    assert max(Counter(ids_by_stage["source_mix"]).values()) == 2
    assert all(n_chars == len(text) for _, text, n_chars in mixed_rows)
    digests = sorted(
        (i, sha256(text.encode()).hexdigest()) for i, text, _ in mixed_rows
    )
    assert (
        collect_tuples(results["bpe_encoding"], "doc_id", "decoded_sha256") == digests
    )


def test_each_stage_handles_edge_case_rows_and_column_collisions(spark):
    rows = [(i, text, None, None, None) for i, text in enumerate(ODD_TEXTS)]
    docs = create_local_dataframe(
        spark, [*rows, *rows, (None, "no id", "en", "web", 5)], SCHEMA
    )
    colliding_cols = [
        "id",
        "row",
        "key",
        "hash",
        "score",
        "kept",
        "size",
        "decoded",
        "n_tokens",
    ]
    docs = docs.withColumns(dict.fromkeys(colliding_cols, lit("mine")))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs, data_dir("sf0.001"))
        assert result_df.dtypes == docs.dtypes
        assert set(collect_tuples(result_df, *colliding_cols)) <= {
            ("mine",) * len(colliding_cols)
        }
    assert (
        len(collect_tuples(corpus_pipeline.bpe_encoding(spark, docs, "")))
        == docs.count()
    )


def test_empty_input_produces_empty_output(spark):
    results = run_stages(
        spark, create_local_dataframe(spark, [], SCHEMA), data_dir("sf0.001")
    )
    assert all(df.isEmpty() for df in results.values())


def test_run_applies_all_stages_to_documents(spark):
    sf_dir = data_dir("sf0.001")
    results = run_stages(spark, queries.read_table(spark, sf_dir, "documents"), sf_dir)
    assert_same_rows(corpus_pipeline.run(spark, sf_dir), results["bpe_encoding"])
