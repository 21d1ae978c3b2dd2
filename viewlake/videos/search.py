"""Keyword search over video documents, and popularity scores for search ranking."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    avg,
    broadcast,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    lit,
    log,
    lower,
    regexp_extract_all,
    size,
    transform,
)

from viewlake.functions.times import within
from viewlake.operators.ranking import top_per_key
from viewlake.operators.skew import skew_join
from viewlake.sources.literals import create_local_dataframe
from viewlake.storage.scratch import checkpoint_dataframe

# BM25 parameters for term-frequency saturation and length normalisation.
K1, B = 1.2, 0.75


def tokenize(text: Column) -> Column:
    """Split text into lowercase tokens of Unicode letters and decimal digits.

    Tokens are extracted first because lowercasing can add combining marks, which would split a term.
    """
    return transform(regexp_extract_all(text, lit(r"[\p{L}\p{Nd}]+"), 0), lower)


def search(
    documents: DataFrame, queries: Sequence[str], max_hits: int = 20
) -> DataFrame:
    """Return the top documents for each query, ranked by BM25 over title and description.

    The text is scanned once, retaining only each document's length and matching query terms.
    """
    spark = documents.sparkSession
    query_df = create_local_dataframe(
        spark, [(text,) for text in set(queries)], "search_text string"
    )
    query_terms = query_df.withColumn(
        "term", explode(array_distinct(tokenize(query_df.search_text)))
    )
    term_values = [row.term for row in query_terms.collect()]

    tokenized = checkpoint_dataframe(
        documents.withColumn(
            "terms", tokenize(concat_ws(" ", "title", "description"))
        ).select(
            "video_id",
            size("terms").alias("length"),
            F.filter("terms", lambda term: term.isin(term_values)).alias("found"),
        )
    )
    document_count, mean_length = tokenized.agg(count("*"), avg("length")).first()

    postings = tokenized.select("*", explode(array_distinct("found")).alias("term"))
    doc_freq = count("*")
    idf = postings.groupBy("term").agg(
        log(1 + (document_count - doc_freq + 0.5) / (doc_freq + 0.5)).alias("rarity")
    )
    # Small enough to broadcast: one row per term in each of the caller's queries.
    weighted_terms = broadcast(query_terms.join(idf, "term"))

    term_freq = size("found") - size(array_remove("found", col("term")))
    length_norm = K1 * (1 - B + B * col("length") / lit(mean_length))
    scores = (
        postings.join(weighted_terms, "term")
        .groupBy("search_text", "video_id")
        .agg(
            F.sum(col("rarity") * term_freq / (term_freq + length_norm)).alias("score")
        )
    )
    # Floating-point sums vary slightly between runs, so round to keep tie-breaking deterministic.
    order = [F.round("score", 9).desc(), "video_id"]
    top_hits = top_per_key(scores, ["search_text"], order, max_hits, "hit_rank")
    return top_hits.select("search_text", "hit_rank", "video_id", "score")


def compute_popularity(
    documents: DataFrame,
    history: DataFrame,
    until: datetime,
    lookback: timedelta = timedelta(28),
) -> DataFrame:
    """Return each video's distinct viewers in the lookback period and the fraction of videos with fewer."""
    viewer_counts = (
        history.filter(within("event_ts", until - lookback, until))
        .groupBy("video_id")
        .agg(count_distinct("user_id").alias("viewers"))
    )
    document_viewers = checkpoint_dataframe(
        documents.select("video_id")
        .join(viewer_counts, "video_id", "left")
        .fillna({"viewers": 0})
    )
    # Rank only the distinct viewer counts: n history rows produce at most sqrt(2n) + 1 of them.
    window = Window.orderBy("viewers")
    cumulative_count = F.sum("count").over(window)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    percentile = (cumulative_count - col("count")) / F.sum("count").over(full_window)
    ranks = (
        document_viewers.groupBy("viewers")
        .count()
        .select("viewers", percentile.alias("popularity"))
    )
    return skew_join(document_viewers, ranks, "viewers").select(
        "video_id", "viewers", "popularity"
    )
