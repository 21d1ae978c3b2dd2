"""A quality classifier: a byte-level convolutional network trained on labelled documents.

Training uses a bounded sample. Scoring reads each text in full, uses no other columns and needs no
shuffle. Null texts are treated as empty throughout.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from viewlake.llm.batches import map_texts
from viewlake.llm.byte_network import (
    CHUNK_SYMBOLS,
    ByteNetwork,
    sample_evenly_spaced_chunks,
    train,
)

DEFAULT_MIN_SCORE = 0.5


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
    sample_rows: int = 6000,
    chunks_per_row: int = 16,
    steps: int = 500,
    seed: int = 0,
) -> ByteNetwork:
    """Train a binary classifier on ``docs`` joined by id to the 0/1 labels in ``labels``.

    Samples up to ``sample_rows`` labelled documents by id hash, with ``chunks_per_row`` evenly
    spaced chunks from each (13 MB by default). The sample is independent of partitioning. Null ids,
    other label values and duplicate label rows are ignored. If there are no valid labels, the model
    scores every text 0.5.
    """
    texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    sample_order = [xxhash64("id", lit(seed)), "id", "label"]
    sampled_labels = (
        labels.select(col(id_column).alias("id"), col(label_column).alias("label"))
        .filter(col("label").isin(0, 1))
        .distinct()
        .join(texts.select("id"), "id", "left_semi")
        .orderBy(*sample_order)
        .limit(sample_rows)
    )
    packed_chunks = map_texts(
        "text",
        lambda batch: [
            sample_evenly_spaced_chunks(t, chunks_per_row).tobytes() for t in batch
        ],
        "binary",
    )
    sample = (
        texts.join(broadcast(sampled_labels), "id")
        .select("id", "label", packed_chunks.alias("chunks"))
        .distinct()
        .orderBy(*sample_order, "chunks")
        .limit(sample_rows)
        .collect()
    )
    chunks = np.frombuffer(b"".join(row.chunks for row in sample), np.uint8)
    targets = np.array([row.label for row in sample], np.float32)
    return train(
        chunks.reshape(-1, chunks_per_row, CHUNK_SYMBOLS), targets, steps, seed
    )


def score_quality(
    docs: DataFrame, model: ByteNetwork, text_column: str = "text"
) -> DataFrame:
    """Add or replace ``score``, the probability of label 1, on every row, including duplicates."""
    return docs.withColumn(
        "score", map_texts(text_column, model.probabilities, "double")
    )


def drop_low_quality(
    docs: DataFrame,
    model: ByteNetwork,
    text_column: str = "text",
    min_score: float = DEFAULT_MIN_SCORE,
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with their columns unchanged."""
    return docs.filter(
        map_texts(text_column, model.probabilities, "double") >= min_score
    )
