import zlib

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.llm.corpus import (
    ODD_TEXTS,
    documents,
    get_executed_plan,
    load_document_texts,
)
from tests.support import data_dir, collect_tuples
from viewlake.llm import queries
from viewlake.llm.byte_network import STRIDE, ByteNetwork, sample_evenly_spaced_chunks
from viewlake.llm.quality import drop_low_quality, fit_quality_model, score_quality
from viewlake.sources.literals import create_local_dataframe


@pytest.fixture(scope="module")
def model(spark):
    return queries.train_quality_classifier(spark, data_dir("sf0.01"))


@pytest.fixture
def random_network():
    rng = np.random.default_rng(1)
    shapes = [array.shape for array in ByteNetwork.untrained(rng).arrays()]
    return ByteNetwork(*(rng.normal(0, 0.2, shape) for shape in shapes))


def test_held_out_documents_have_high_recall_per_class(spark):
    sf_dir = data_dir("sf0.1")
    scores_df = queries.quality_scores(spark, sf_dir)
    assert "Exchange" not in get_executed_plan(scores_df)
    rows = collect_tuples(scores_df)
    labels = dict(
        collect_tuples(queries.read_table(spark, sf_dir, "labels"), "doc_id", "quality")
    )
    assert len(rows) == len(load_document_texts("sf0.1"))
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
    for label in (0, 1):
        predictions = [
            predicted
            for i, is_held_out, _, predicted in rows
            if is_held_out and labels.get(i) == label
        ]
        assert predictions.count(label) >= 0.97 * len(predictions)


def test_held_out_labels_and_partitioning_do_not_change_the_model(
    spark, model, tmp_path
):
    sf_dir = data_dir("sf0.01")
    flipped_label = expr("if(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality)")
    labels_df = queries.read_table(spark, sf_dir, "labels").withColumn(
        "quality", flipped_label
    )
    labels_df.union(labels_df).write.parquet(str(tmp_path / "labels.parquet"))
    docs = queries.read_table(spark, sf_dir, "documents").repartition(5)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    retrained_model = queries.train_quality_classifier(spark, str(tmp_path))
    assert all(map(np.array_equal, model.arrays(), retrained_model.arrays()))


def test_gradient_matches_finite_differences(random_network):
    texts = [
        text[: 4 * STRIDE]
        for text in load_document_texts("sf0.001").values()
        if text.isascii()
    ]
    texts, labels = [t for t in texts if len(t) == 4 * STRIDE][:4], np.array(
        [0.0, 1, 1, 0]
    )
    gradient = random_network.gradient(
        np.array([sample_evenly_spaced_chunks(t, 3) for t in texts]), labels
    )

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - random_network.probabilities(texts))).mean()

    for weights, grad in zip(random_network.arrays(), gradient.arrays()):
        step = 1e-8 * np.random.default_rng(2).standard_normal(weights.shape)
        base_loss = compute_loss()
        weights += step
        assert compute_loss() - base_loss == pytest.approx(
            (grad * step).sum(), rel=1e-3, abs=1e-15
        )


def test_edits_anywhere_in_long_text_affect_score(random_network):
    original = "a" * 100_000
    edited_texts = [
        original[:pos] + "#" + original[pos + 1 :]
        for pos in (0, 63, 64, 50_001, 99_999)
    ]
    scores = random_network.probabilities([original, *edited_texts])
    assert (np.abs(scores[1:] - scores[0]) > 1e-10).all()


def test_edge_case_rows_are_scored_independently_of_their_batch(spark, model):
    docs = documents(spark, ODD_TEXTS).selectExpr("*", "'old' AS score")
    unbatched_scores = [model.probabilities([text or ""])[0] for text in ODD_TEXTS]
    scored_rows = collect_tuples(
        score_quality(docs.union(docs), model), "doc_id", "score"
    )
    assert [score for _, score in scored_rows] == pytest.approx(
        np.repeat(unbatched_scores, 2), abs=1e-4
    )
    accepted_rows = [
        (i, "old") for i, score in enumerate(unbatched_scores) if score >= 0.5
    ]
    assert (
        collect_tuples(drop_low_quality(docs, model), "doc_id", "score")
        == accepted_rows
    )
    assert collect_tuples(score_quality(docs.limit(0), model)) == []


def test_model_without_valid_labels_accepts_all_documents(spark):
    docs = documents(spark, ODD_TEXTS)
    invalid_labels = [(None, 0), (1, None), (2, 7), (99, 0)]
    labels_df = create_local_dataframe(
        spark, invalid_labels, "doc_id long, quality int"
    )
    assert set(
        collect_tuples(score_quality(docs, fit_quality_model(docs, labels_df)), "score")
    ) == {(0.5,)}
