"""Graph algorithms built from joins and aggregations. No node's neighbours are ever collected in one task."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    struct,
)

from loamstar.operators.joins import lookup
from loamstar.operators.products import unordered_pairs
from loamstar.sources.scratch import make_rolling_materializer, materialize

_HOPS_PER_PASS = 3
_STEPS_PER_CHECKPOINT = 5


def _with_min_neighbour(edges: DataFrame, node_col: str, graph: DataFrame) -> DataFrame:
    return lookup(
        edges,
        graph.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("least")),
        node_col,
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``, identified by its minimum node.

    The minimum node itself has no output row. Uses the large-star/small-star algorithm of Kiveris
    et al. (2014), which needs a logarithmic number of iterations for a chain. Runs until convergence
    and stores at most two copies of the graph, regardless of the number of iterations.
    """
    node_cols = edges.columns
    checkpoint = make_rolling_materializer(edges.sparkSession)
    graph = checkpoint(
        edges.select(
            greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
        ).filter("high > low")
    )
    while True:
        large_star = graph.withColumn("moved", lit(False))
        for _ in range(_HOPS_PER_PASS):
            large_star = _with_min_neighbour(large_star, "low", graph).selectExpr(
                "high", "nvl(least, low) AS low", "moved OR least IS NOT NULL AS moved"
            )
        # Small-star step: connect each node's other smaller neighbours to its minimum neighbour.
        small_star = _with_min_neighbour(large_star, "high", large_star).selectExpr(
            "if(low = least, high, low) AS high",
            "least AS low",
            "moved OR low != least AS moved",
        )
        observation = Observation()
        graph = checkpoint(
            small_star.groupBy("high", "low")
            .agg(F.max("moved").alias("moved"))
            .observe(observation, count_if("moved").alias("moved"))
            .drop("moved")
        )
        if not observation.get["moved"]:
            return graph.toDF("node", "component")


def bipartite_pagerank(
    edges: DataFrame, ranked_col: str, other_col: str, iterations: int, damping: float
) -> DataFrame:
    """Run PageRank for ``iterations`` and return the ``degree`` and ``score`` of each node in ``ranked_col``.

    ``edges`` must be distinct and are treated as undirected. All nodes start with the same score. Each
    side's scores depend only on the other side's previous scores, so each iteration computes one side.
    """
    edges, checkpoint = materialize(edges), make_rolling_materializer(
        edges.sparkSession
    )
    node_count = max(
        sum(edges.agg(count_distinct(ranked_col), count_distinct(other_col)).first()), 1
    )
    source, target = (
        (other_col, ranked_col) if iterations % 2 else (ranked_col, other_col)
    )
    degree = count("*").alias("degree")
    updated_score = ((1 - damping) / node_count + damping * F.sum("share")).alias(
        "score"
    )
    scores = edges.groupBy(source).agg(degree, lit(1 / node_count).alias("score"))
    for iteration in range(1, iterations + 1):
        contributions = scores.selectExpr(source, "score / degree AS share")
        scores = (
            lookup(edges, contributions, source)
            .groupBy(target)
            .agg(degree, updated_score)
        )
        if iteration % _STEPS_PER_CHECKPOINT == 0:
            scores = checkpoint(scores)
        source, target = target, source
    return scores


def find_cooccurring_pairs(
    edges: DataFrame, holder_col: str, item_col: str
) -> DataFrame:
    """Return item pairs ``a < b`` shared by at least two holders, with ``shared``, ``holders_a`` and ``holders_b``.

    ``edges`` must be distinct and are scanned several times, so pass a materialized DataFrame.

    Counts are exact without enumerating every holder's pairs. Each item's largest holder is excluded
    from pair generation for that item: any qualifying pair has a second holder that generates it, so
    a single skewed holder generates no pairs. This misses at most one holder per pair, the smaller of
    the two items' largest holders, and one lookup checks whether that holder has both items.
    """
    edges = edges.select(col(holder_col).alias("holder"), col(item_col).alias("item"))
    holder_sizes = edges.groupBy("holder").agg(count("*").alias("size"))
    item_stats = materialize(
        lookup(edges, holder_sizes, "holder")
        .groupBy("item")
        .agg(
            count("*").alias("holders"),
            F.max(struct("size", "holder")).alias("largest"),
        )
    )
    pruned_edges = (
        lookup(edges, item_stats, "item")
        .filter("holder != largest.holder")
        .select("holder", "item")
    )
    pairs = (
        unordered_pairs(pruned_edges, "holder", "item")
        .groupBy("a", "b")
        .agg(count("*").alias("listed"))
    )
    for side in "ab":
        pairs = lookup(
            pairs, item_stats.toDF(side, f"holders_{side}", f"largest_{side}"), side
        )
    candidates = pairs.selectExpr(
        "*",
        "least(largest_a, largest_b).holder AS holder",
        "if(largest_a <= largest_b, b, a) AS item",
    )
    return (
        lookup(candidates, edges.withColumn("missed", lit(1)), ["holder", "item"])
        .selectExpr(
            "a", "b", "listed + nvl(missed, 0) AS shared", "holders_a", "holders_b"
        )
        .filter("shared >= 2")
    )
