"""Iterative join-based graph algorithms, checkpointed to shared storage to truncate lineage."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
)

from viewlake.functions.numbers import ceil_div
from viewlake.operators.skew import skew_join
from viewlake.session import task_count
from viewlake.storage.scratch import cached, checkpoint_dataframe, stage_as_parquet

_EDGES_PER_SLICE = 256


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over ``source, target, weight`` edges and return ``node, score``.

    Weights must sum to 1 per source. In each iteration, a node receives contributions from its
    incoming edges plus an equal share of the teleport mass and the scores of dangling nodes.
    Edges are shuffled and sorted once; after that, only scores are shuffled.
    """
    edges = stage_as_parquet(edges.select("source", "target", "weight"))
    nodes = edges.select(explode(array("source", "target")).alias("source")).distinct()
    node_count = nodes.count() or 1
    # Zero-weight self-loops keep nodes with no incoming edges in the result.
    self_loops = nodes.select("source", "source", lit(0.0))
    num_partitions = task_count(edges.sparkSession, edges.count())
    edges_by_source = partition_edges_by_source(edges.union(self_loops), num_partitions)

    inflow = F.sum(damping * col("score") * col("weight")).alias("inflow")
    slice_count = F.max(when(col("source") == col("target"), col("slices"))).alias(
        "slices"
    )
    with cached(edges_by_source):
        inflows, total_inflow = (
            edges_by_source.groupBy("target").agg(
                lit(0.0).alias("inflow"), slice_count
            ),
            0,
        )
        for _ in range(iterations):
            scores = inflows.select(
                col("target").alias("source"),
                explode(sequence(lit(0), col("slices") - 1)).alias("slice"),
                (col("inflow") + (1 - total_inflow) / node_count).alias("score"),
            )
            contributions = edges_by_source.join(scores, ["source", "slice"])
            inflows = checkpoint_dataframe(
                contributions.groupBy("target").agg(inflow, slice_count)
            )
            total_inflow = inflows.selectExpr("sum(inflow)").first()[0] or 0.0
    score = col("inflow") + (1 - total_inflow) / node_count
    return inflows.select(col("target").alias("node"), score.alias("score"))


def partition_edges_by_source(edges: DataFrame, num_partitions: int) -> DataFrame:
    """Partition and sort edges by ``source, slice``. A high-degree node is salted into multiple
    ``slices`` to spread its edges across tasks, each of which gets a copy of its score.
    """
    slice_counts = edges.groupBy("source").agg(
        ceil_div(count("*"), _EDGES_PER_SLICE).alias("slices")
    )
    salted = skew_join(edges, slice_counts, "source").withColumn(
        "slice", pmod(F.hash("target"), "slices")
    )
    return salted.repartition(num_partitions, "source", "slice").sortWithinPartitions(
        "source", "slice"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for undirected edges ``a, b``, labelled by minimum node id.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star around its minimum node. This
    takes a logarithmic number of iterations in practice, and no step collects an adjacency list.
    """
    canonical_edges = checkpoint_dataframe(
        edges.filter(col("a") != col("b"))
        .select(greatest("a", "b").alias("high"), least("a", "b").alias("low"))
        .distinct()
    )
    while not _is_star_forest(canonical_edges):
        canonical_edges = checkpoint_dataframe(
            _small_star(_large_star(canonical_edges))
        )
    endpoints = explode(array("high", "low")).alias("node")
    return canonical_edges.select(endpoints, col("low").alias("component")).distinct()


def trace_to_roots(nodes: DataFrame) -> DataFrame:
    """Resolve ``node, parent, marked`` rows to ``node, root, depth, marked`` by pointer jumping.

    Roots have a null parent, and ``marked`` propagates to all ancestors. Root and depth are null
    if the parent chain leads to a cycle. Each iteration doubles the distance a pointer spans, so
    the iteration count is logarithmic in the chain length. Iteration stops once all nodes are
    resolved, or no additional node is resolved or marked.
    """
    state = checkpoint_dataframe(
        nodes.select(
            "node",
            coalesce("parent", "node").alias("pointer"),
            col("parent").isNotNull().cast("bigint").alias("distance"),
            col("parent").isNull().alias("at_root"),
            "marked",
        )
    )
    prev_progress = None
    progress = _measure_progress(state)
    while progress != prev_progress and progress.unfinished:
        state = checkpoint_dataframe(_double_pointers(state))
        prev_progress = progress
        progress = _measure_progress(state)
    at_root = col("at_root")
    return state.select(
        "node",
        when(at_root, col("pointer")).alias("root"),
        when(at_root, col("distance")).alias("depth"),
        "marked",
    )


def _get_min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_alias)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = skew_join(edges, _get_min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined = skew_join(edges, _get_min_neighbours(edges, "high"), "high")
    return joined.select(new_high.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("links"), F.max("is_high").alias("high")
    )
    return degrees.filter((col("high") == 1) & (col("links") > 1)).isEmpty()


def _double_pointers(state: DataFrame) -> DataFrame:
    next_hops = state.select(
        col("node").alias("pointer"),
        struct("pointer", "distance", "at_root").alias("ahead"),
    )
    marked_ancestors = state.filter("marked").select(
        col("pointer").alias("node"), lit(True).alias("reached")
    )
    return (
        state.join(marked_ancestors.distinct(), "node", "left")
        .join(next_hops, "pointer")
        .select(
            "node",
            "ahead.pointer",
            (col("distance") + col("ahead.distance")).alias("distance"),
            "ahead.at_root",
            (col("marked") | col("reached").isNotNull()).alias("marked"),
        )
    )


def _measure_progress(state: DataFrame) -> Row:
    unfinished_count = count_if(~col("at_root")).alias("unfinished")
    return state.agg(unfinished_count, count_if("marked")).first()
