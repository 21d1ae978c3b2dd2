"""Corpus jobs. Each takes a session and a folder of ``<table>.parquet`` and reads tables in full.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality), ``embeddings``
(vec_id, embedding) and ``pages`` (page_id, url). Vocabularies are read from ``tokenizer_dir``,
which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    sha2,
    size,
    transform,
)

from viewlake.llm.bpe import encode_and_decode
from viewlake.llm.byte_network import ByteNetwork
from viewlake.llm.embedding_dedup import find_near_duplicate_vectors
from viewlake.llm.exact_dedup import find_exact_duplicates
from viewlake.llm.minhash import find_near_duplicates
from viewlake.llm.mixing import MixConfig, mix_sources, cyclic_weights
from viewlake.llm.quality import DEFAULT_MIN_SCORE, fit_quality_model, score_quality
from viewlake.llm.repeats import find_repeated_passages
from viewlake.llm.secret_scan import SECRET_PATTERNS, find_secrets
from viewlake.llm.shingles import ShingleSimilarity
from viewlake.llm.token_counts import count_tokens, compute_zipf_scores
from viewlake.llm.url_filter import ALLOW, BLOCK, compile_rules, classify_urls
from viewlake.session import configure
from viewlake.sources.literals import create_local_dataframe

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
BPE_RANKS = "byte_bpe_multi_50k.tiktoken"

# Crawl policy rules as (host, path, verdict).
URL_RULES = [
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
]

TRAINING_MIX = MixConfig(cyclic_weights([5, 2, 1]), total_share=1.5, max_passes=2)


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's unigram tokens, to budget training runs without storing the tokens."""
    model_path = _vocabulary(SENTENCEPIECE_MODEL, tokenizer_dir)
    counts = count_tokens(
        read_table(spark, folder, "documents"),
        model_path,
        compute_zipf_scores(model_path),
    )
    return counts.select("doc_id", "n_tokens")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Locate the credentials in each document without exposing their values in the report."""
    secrets = col("secrets")
    kinds = [pattern.kind for pattern in SECRET_PATTERNS]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter(secrets, lambda span: span.kind.isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(secrets).alias("spans"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, holding out a third of the documents from training."""
    scored = score_quality(
        read_table(spark, folder, "documents"), train_quality_classifier(spark, folder)
    )
    predicted = (col("score") >= DEFAULT_MIN_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.95 and keep one per cluster."""
    return find_near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), threshold=0.95
    )


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """List the passages of at least 50 words that appear in more than one document."""
    return find_repeated_passages(read_table(spark, folder, "documents"), min_words=50)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with identical text and keep the one with the largest id."""
    return find_exact_duplicates(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents sharing at least 85% of their 3-word shingles and keep the smallest id."""
    similarity = ShingleSimilarity(words=3, threshold=0.85)
    return find_near_duplicates(read_table(spark, folder, "documents"), similarity)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each crawled page using the most specific rule that matches its URL."""
    pages = read_table(spark, folder, "pages")
    rules = create_local_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    classified = classify_urls(pages, compile_rules(rules))
    return classified.select("page_id", "host", "path", "rule", "verdict")


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning checksums of both results for auditing."""
    encoded = tokenize_documents(read_table(spark, folder, "documents"), tokenizer_dir)
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words the training mix samples from each document."""
    return mix_sources(read_table(spark, folder, "documents"), TRAINING_MIX).report()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Configure the session and read a corpus table."""
    return configure(spark).read.parquet(f"{folder}/{name}.parquet")


def train_quality_classifier(spark: SparkSession, folder: str) -> ByteNetwork:
    """Train the quality classifier on the labelled documents outside the holdout set."""
    labels = read_table(spark, folder, "labels").filter(~_is_held_out())
    return fit_quality_model(read_table(spark, folder, "documents"), labels)


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add ``packed_ids, decoded, n_tokens, ids_sha256, decoded_sha256`` to documents."""
    return encode_and_decode(docs, _vocabulary(BPE_RANKS, tokenizer_dir)).withColumns(
        {
            "n_tokens": expr("length(packed_ids) div 4"),
            "ids_sha256": sha2("packed_ids", 256),
            "decoded_sha256": sha2("decoded", 256),
        }
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _vocabulary(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
