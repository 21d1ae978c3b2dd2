"""Corpus preprocessing pipeline: quality filtering, deduplication, source mixing and tokenization.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
All stages but the last preserve the columns of ``docs``, including any extra ones. Null text is
treated as empty, a null source is treated as a separate source, and empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from viewlake.llm import queries
from viewlake.llm.exact_dedup import drop_exact_duplicates
from viewlake.llm.minhash import drop_near_duplicates
from viewlake.llm.mixing import mix_sources
from viewlake.llm.quality import drop_low_quality
from viewlake.llm.shingles import ShingleSimilarity
from viewlake.storage.scratch import stage_as_parquet


def quality_filter(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled data in ``sf_dir``."""
    return drop_low_quality(docs, queries.train_quality_classifier(spark, sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, including duplicate rows, keeping one row with the largest ID."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID per connected component at 5-word shingle Jaccard similarity >= 0.8."""
    return drop_near_duplicates(docs, ShingleSimilarity(words=5, threshold=0.8))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, downsample and truncate documents to meet each source's target word count."""
    mixed_df = mix_sources(docs, queries.TRAINING_MIX).documents()
    if "n_chars" not in docs.columns:
        return mixed_df
    return mixed_df.withColumn("n_chars", length("text").cast("long"))


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's BPE token IDs, with SHA-256 digests of the IDs and the decoded text."""
    return queries.tokenize_documents(docs).select(
        "doc_id", "source", "n_tokens", "ids_sha256", "decoded_sha256", "packed_ids"
    )


STAGES = [
    ("quality_filter", quality_filter),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mix", source_mix),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging each result as Parquet in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stage_as_parquet(stage(spark, docs, sf_dir))
    return docs
