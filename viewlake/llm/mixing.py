"""Weighted source mixing, using only DataFrame functions.

1. Concatenate the words of each source and split them into fixed-length blocks.
2. Draw a multinomial sample of how many blocks each output shard takes from each source.
3. Number each source's draws across all shards and map them to blocks with a pseudorandom
   permutation that changes on every pass, so no block repeats until all have been used.
4. Join the output slots to the blocks by index.

Planning shuffles only document sizes and never sends a whole source through a single task. All
randomness comes from hashing the data and the seed, so reruns and task retries are deterministic.

A null source is treated as a separate source, a null text has no words, and a null id is a valid
id. Rows are deduplicated on id, source and text. Empty input produces an empty mixture.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    md5,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    try_divide,
    try_element_at,
    unhex,
    when,
    xxhash64,
)

from viewlake.functions.numbers import ceil_div, sum_or_zero
from viewlake.llm.words import WHITESPACE_PATTERN, WORD_PATTERN
from viewlake.operators.ordered import running_sum, scan_in_order
from viewlake.operators.ranking import first_per_key
from viewlake.operators.skew import prevent_broadcast
from viewlake.session import task_count
from viewlake.storage.scratch import stage_as_parquet

WeightFunction = Callable[[Column, Column], Column]
"""Maps a source's name and zero-based index (in code point order, nulls last) to its weight."""

_SHUFFLE_ROUNDS = 24


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` to sources in round-robin order."""
    return lambda _, index: get(lit(list(weights)), (index % len(weights)).cast("int"))


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> WeightFunction:
    """Look up weights by source name, using ``default`` for unlisted sources."""
    weight_map = map_from_arrays(
        lit(list(weights)), lit([float(w) for w in weights.values()])
    )
    return lambda name, _: coalesce(try_element_at(weight_map, name), lit(default))


@dataclass(frozen=True)
class MixConfig:
    """Mixing settings. A budget of ``total_share`` times the total word count is split by weight.
    Each source is capped at ``max_passes`` times its size; any excess goes to the other sources.
    """

    weights: WeightFunction
    total_share: float = 1.0
    max_passes: int = 1
    block_words: int = 512
    shard_blocks: int = 4096
    seed: int = 0
    id_column: str = "doc_id"
    source_column: str = "source"
    text_column: str = "text"


@dataclass(frozen=True)
class Mixture:
    """A planned mixture of ``docs``.

    ``pieces`` has one row per document segment per output slot: ``shard, slot, pass_no, key,
    first_word, words, place``, where ``place`` is the segment's offset within its block.
    """

    docs: DataFrame
    recipe: MixConfig
    sizes: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def report(self) -> DataFrame:
        """Return each document's id, ``size, source_size, target, taken`` (in words) and source."""
        sampled_counts = self.pieces.groupBy("key").agg(F.sum("words").alias("taken"))
        return (
            self.sizes.join(prevent_broadcast(sampled_counts), "key", "left")
            .join(self.sources, "source")
            .select(
                col("id").alias(self.recipe.id_column),
                "size",
                "source_size",
                "target",
                coalesce("taken", lit(0)).alias("taken"),
                col("source.name").alias(self.recipe.source_column),
            )
        )

    def documents(self) -> DataFrame:
        """Return the rows of ``docs`` with all columns, once for each pass that samples them.

        Texts that a pass samples in full are unchanged; others are trimmed to the sampled words.
        """
        ranges = sort_array(collect_list(struct("first_word", "words"))).alias("ranges")
        passes = self.pieces.groupBy("key", "size", "pass_no").agg(
            ranges, F.sum("words").alias("taken")
        )
        text = col("row")[self.recipe.text_column]

        def concat_ranges(words: Column) -> Column:
            segments = transform(
                "ranges", lambda r: F.slice(words, r.first_word + 1, r.words)
            )
            return array_join(flatten(segments), "")

        # Pass the words as a lambda argument so the text is split once, not once per range.
        spaced_words = regexp_extract_all(
            text, lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
        )
        trimmed_text = transform(array(spaced_words), concat_ranges)[0]
        sampled_text = when(col("taken") == col("size"), text).otherwise(trimmed_text)
        updated_row = col("row").withField(self.recipe.text_column, sampled_text)
        return (
            self._rows()
            .join(prevent_broadcast(passes), "key")
            .select(inline(array(updated_row)))
        )

    def blocks(self) -> DataFrame:
        """Return the output blocks as ``shard, slot, words``, to be read in ``slot`` order.

        Only a source's last block and the block that completes its target can be partial.
        """
        segment = struct("shard", "slot", "place", "first_word", "words")
        doc_segments = self.pieces.groupBy("key").agg(
            collect_list(segment).alias("parts")
        )

        def extract_segments(words: Column) -> Column:
            return transform(
                "parts",
                lambda p: p.withField(
                    "words", F.slice(words, p.first_word + 1, p.words)
                ),
            )

        all_words = regexp_extract_all(
            col("row")[self.recipe.text_column], lit(WORD_PATTERN), 0
        )
        sorted_segments = sort_array(collect_list(struct("place", "words")))
        return (
            self._rows()
            .join(prevent_broadcast(doc_segments), "key")
            .select(inline(transform(array(all_words), extract_segments)[0]))
            .groupBy("shard", "slot")
            .agg(flatten(sorted_segments["words"]).alias("words"))
        )

    def _rows(self) -> DataFrame:
        keyed_docs = self.docs.select(
            _document_key(self.recipe), struct("*").alias("row")
        )
        return first_per_key(keyed_docs, ["key"], ["key"])


def mix_sources(docs: DataFrame, config: MixConfig) -> Mixture:
    """Plan a mixture in which each source contributes its target, rounded to a whole word."""
    word_count = coalesce(
        regexp_count(config.text_column, lit(WORD_PATTERN)), lit(0)
    ).cast("long")
    # Wrap the source in a struct to make it a null-safe join key.
    source = struct(col(config.source_column).alias("name"))
    doc_sizes = docs.select(_document_key(config), config.id_column, source, word_count)
    sizes = stage_as_parquet(doc_sizes.toDF("key", "id", "source", "size").distinct())
    sources = stage_as_parquet(_compute_source_targets(sizes, config))
    num_draws = sources.agg(F.sum("quota")).first()[0] or 1
    slots = _slots(_assign_shard_draws(sources, num_draws, config), num_draws, config)
    pieces = (
        prevent_broadcast(slots)
        .join(_split_into_blocks(sizes, config), ["source", "block"])
        .withColumn("words", least("words", col("room") - col("place")).cast("int"))
        .filter("words > 0")
        .select(
            "shard", "slot", "pass_no", "key", "size", "first_word", "words", "place"
        )
    )
    return Mixture(docs, config, sizes, sources, pieces)


def permute_index(index: Column, count: Column, key: Column) -> Column:
    """Map ``index`` through the pseudorandom permutation of ``0 .. count - 1`` seeded by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, "An Enciphering Scheme Based on a
    Card Shuffle", 2012), which works for any count and needs no lookup table.
    """

    def apply_round(position: Column, round_no: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_no), count) - position, count)
        should_swap = xxhash64(key, round_no, greatest(position, partner)) < 0
        return when(should_swap, partner).otherwise(position)

    return aggregate(
        sequence(lit(1), lit(_SHUFFLE_ROUNDS)), index.cast("long"), apply_round
    )


def _document_key(config: MixConfig) -> Column:
    """Build a null-safe surrogate key by hashing a document's id, source and text."""
    fields = col(config.id_column).alias("id"), col(config.source_column).alias(
        "source"
    )
    return unhex(md5(to_json(struct(*fields, xxhash64(config.text_column))))).alias(
        "key"
    )


def _compute_source_targets(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``source, source_size, target, goal, quota`` for each source.

    ``goal`` is the target in whole words and ``quota`` is the target in blocks. For weighted
    sampling, each source owns ``quota`` consecutive ticket numbers starting at ``first_ticket``.
    """
    weight, limit, size, goal = map(col, ["weight", "limit", "source_size", "goal"])
    totals = stage_as_parquet(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    weighted = stage_as_parquet(
        _with_prefix_sum(totals, lit(1), "place")
        .withColumn(
            "weight", config.weights(col("source.name"), col("place")).cast("double")
        )
        .withColumn("limit", when(weight > 0, size * config.max_passes).otherwise(0))
    )
    full_pass_blocks = _div(goal, size) * ceil_div(size, config.block_words)
    partial_pass_blocks = ceil_div(goal % size, config.block_words)
    return (
        weighted.withColumn(
            "target", least(limit, weight * _solve_words_per_weight(weighted, config))
        )
        .withColumn("goal", F.round("target").cast("long"))
        .withColumn(
            "quota", when(goal > 0, full_pass_blocks + partial_pass_blocks).otherwise(0)
        )
        .drop("place", "weight", "limit")
        .transform(_with_prefix_sum, col("quota"), "first_ticket")
    )


def _solve_words_per_weight(sources: DataFrame, config: MixConfig) -> float:
    """Find the words per unit weight by water-filling, redistributing capped sources' excess."""
    level = 0.0
    weight = col("weight")
    limit = col("limit")
    while True:
        is_capped = weight * level >= limit
        remaining = F.sum("source_size") * float(config.total_share) - sum_or_zero(
            when(is_capped, limit)
        )
        next_level = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return level
        level = next_level


def _with_prefix_sum(sources: DataFrame, value: Column, name: str) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` over sources in code point order, nulls last."""
    is_null_name = col("source.name").isNull()
    keyed_sources = sources.withColumns(
        {"line": col("source").isNull(), "nameless": is_null_name}
    )
    totals = scan_in_order(
        keyed_sources, ["line"], ["nameless", "source"], {name: running_sum(value)}
    )
    return totals.withColumn(name, col(name) - value).drop("line", "nameless")


def _assign_shard_draws(
    sources: DataFrame, num_draws: int, config: MixConfig
) -> DataFrame:
    """Split each source's draws into per-shard ranges: ``shard, first_draw, end_draw``.

    Each slot samples one of ``num_draws`` tickets (one per output block), of which each source owns
    its quota. The cumulative counts are then rescaled to end exactly at the quota, which spreads
    the sampling error evenly across shards.
    """
    spark = sources.sparkSession
    bin_size = num_draws // (sources.count() + 1) + 1
    first_ticket = col("first_ticket")
    quota = col("quota")

    # Bin the ticket ranges to turn the range join into an equi-join.
    bins = sequence(
        _div(first_ticket, bin_size), _div(first_ticket + quota - 1, bin_size)
    )
    active_sources = sources.filter(quota > 0)
    source_bins = active_sources.select(
        "source", first_ticket, quota, explode(bins).alias("cell")
    )
    ticket = pmod(xxhash64(lit(config.seed), "id"), lit(num_draws))
    samples = (
        spark.range(num_draws, numPartitions=task_count(spark, num_draws))
        .withColumn("cell", _div(ticket, bin_size))
        .join(source_bins, "cell")
        .filter(ticket.between(first_ticket, first_ticket + quota - 1))
        .select("source", "id")
    )
    # Add one sample per source so that even the smallest has a nonzero count to rescale.
    extra_samples = active_sources.select(
        "source", pmod(xxhash64(lit(config.seed), "source"), lit(num_draws))
    )
    shard = _div(col("id"), config.shard_blocks).alias("shard")
    counts = samples.union(extra_samples).groupBy("source", shard).count()

    source_window = Window.partitionBy("source")
    running_count = F.sum("count").over(source_window.orderBy("shard"))

    def rescale(count: Column) -> Column:
        return _div(
            count.cast("decimal(19, 0)") * quota, F.sum("count").over(source_window)
        )

    return (
        counts.join(active_sources, "source")
        .withColumns(
            {
                "first_draw": rescale(running_count - col("count")),
                "end_draw": rescale(running_count),
            }
        )
        .filter("first_draw < end_draw")
    )


def _slots(counts: DataFrame, num_draws: int, config: MixConfig) -> DataFrame:
    """Return ``source, shard, slot, pass_no, block, room``; ``room`` is the remaining word budget.

    A source's partial block is last in every pass, so each draw's word offset needs no running sum.
    """
    size = col("source_size")
    draw = col("draw")
    block_size = config.block_words
    full_blocks = _div(size, block_size)
    total_blocks = ceil_div(size, block_size)
    pass_no = _div(draw, total_blocks)
    index = draw % total_blocks
    permutation_key = xxhash64(lit(config.seed), "source", pass_no)
    # Pass these as a lambda argument so they are evaluated once, not in every permutation round.
    arguments = array(
        struct(
            index.alias("index"), full_blocks.alias("of"), permutation_key.alias("key")
        )
    )
    permuted_index = transform(
        arguments, lambda args: permute_index(args.index, args.of, args.key)
    )[0]
    return (
        counts.repartition(
            task_count(counts.sparkSession, num_draws), "shard", "source"
        )
        .withColumn("draw", explode(sequence("first_draw", col("end_draw") - 1)))
        .select(
            "source",
            "shard",
            xxhash64(lit(config.seed), col("first_ticket") + draw).alias("slot"),
            pass_no.alias("pass_no"),
            coalesce(when(index < full_blocks, permuted_index), index).alias("block"),
            (col("goal") - pass_no * size - index * block_size).alias("room"),
        )
    )


def _split_into_blocks(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``source, block, place, key, size, first_word, words`` for each document segment.

    Offsets come from a two-level prefix sum: within each hash bucket (``lane``) and across the
    buckets of a source. For n documents, each window covers about sqrt(n) rows.
    """
    block_size = config.block_words
    size = col("size")
    doc_hash = xxhash64(lit(config.seed), "key")
    bucketed = sizes.filter(size > 0).withColumn(
        "lane", pmod(doc_hash, math.isqrt(sizes.count()) + 1)
    )
    bucket_start = F.sum(size).over(Window.partitionBy("source").orderBy("lane")) - size
    bucket_sizes = bucketed.groupBy("source", "lane").agg(F.sum(size).alias("size"))
    offset_in_bucket = (
        F.sum(size).over(Window.partitionBy("source", "lane").orderBy(doc_hash, "key"))
        - size
    )
    doc_offsets = bucketed.withColumn("in_lane", offset_in_bucket).join(
        bucket_sizes.select("source", "lane", bucket_start.alias("lane_start")),
        ["source", "lane"],
    )

    doc_start = col("lane_start") + col("in_lane")
    block_start = col("block") * block_size
    segment_start = greatest(doc_start, block_start)
    segment_end = least(doc_start + size, block_start + block_size)
    spanned_blocks = sequence(
        _div(doc_start, block_size), _div(doc_start + size - 1, block_size)
    )
    return doc_offsets.withColumn("block", explode(spanned_blocks)).select(
        "source",
        "block",
        (segment_start - block_start).alias("place"),
        "key",
        "size",
        (segment_start - doc_start).cast("int").alias("first_word"),
        (segment_end - segment_start).alias("words"),
    )


def _div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))
