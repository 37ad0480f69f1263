"""Connected components of the crosswalk graph, for resolving ambiguous tangles.

Nodes are left IDs and right IDs (kept apart even when equal as text);
edges are crosswalk pairs.  Components are found with the alternating
large-star / small-star rounds of Kiveris et al., "Connected Components in
MapReduce and Beyond" (SoCC 2014): each round is a pair of aggregations and
joins over the edge list, and the number of rounds grows with the logarithm
of the component size, not its diameter, so long chains stay cheap.  The
edge list is checkpointed after each round to keep the lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Left nodes sort before right nodes, so a component's least node is its
# least left ID (in code point order).
LEFT_TAG = "0"
RIGHT_TAG = "1"


def _both_directions(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the node's least neighbourhood member."""
    both = _both_directions(edges)
    low = both.groupBy("u").agg(F.min("v").alias("_m"))
    low = low.select("u", F.least(F.col("u"), F.col("_m")).alias("m"))
    out = both.join(low, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return out.where(F.col("u") != F.col("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the least of them."""
    both = _both_directions(edges)
    lower = both.where(F.col("v") <= F.col("u"))
    low = lower.groupBy("u").agg(F.min("v").alias("m"))
    moved = lower.join(low, "u").select(F.col("v").alias("u"), "m")
    self_edge = low.select("u", "m")
    out = moved.unionByName(self_edge).select("u", F.col("m").alias("v"))
    return out.where(F.col("u") != F.col("v")).distinct()


def _canonical(edges: DataFrame) -> DataFrame:
    """Each undirected edge once, as (lesser, greater), without self-loops."""
    out = edges.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
    return out.where(F.col("u") != F.col("v")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of an undirected edge list ``u, v``.

    The component label is the least node.  Rounds repeat until the edge set
    stops changing, checked with two bounded ``isEmpty`` probes per round.
    """
    current = _canonical(edges).checkpoint()
    while True:
        nxt = _canonical(_small_star(_large_star(current))).checkpoint()
        settled = nxt.subtract(current).isEmpty() and current.subtract(nxt).isEmpty()
        current = nxt
        if settled:
            break
    # Now every component is a star around its least node.
    stars = _both_directions(current).groupBy("u").agg(F.min("v").alias("m"))
    return stars.select(F.col("u").alias("node"), F.least("u", "m").alias("component"))


def pair_clusters(pairs: DataFrame, min_pairs: int = 2) -> DataFrame:
    """Crosswalk pairs in connected clusters of at least ``min_pairs`` pairs.

    Returns ``left_id, right_id, cluster`` (least left ID of the cluster),
    ``cluster_pairs`` and ``cluster_ids`` (distinct left plus right IDs).
    Any pair that shares no ID with another pair is a cluster of one, so
    callers pass only the ambiguous pairs and the graph stays small.
    """
    tagged = pairs.select("left_id", "right_id",
                          F.concat(F.lit(LEFT_TAG), "left_id").alias("u"),
                          F.concat(F.lit(RIGHT_TAG), "right_id").alias("v"))
    comp = connected_components(tagged.select("u", "v"))
    with_c = tagged.join(comp.select(F.col("node").alias("u"), "component"), "u")
    sizes = with_c.groupBy("component").agg(
        F.count(F.lit(1)).cast("long").alias("cluster_pairs"),
        (F.countDistinct("u") + F.countDistinct("v")).cast("long").alias("cluster_ids"))
    out = with_c.join(sizes, "component").where(F.col("cluster_pairs") >= min_pairs)
    return out.select("left_id", "right_id", F.expr("substring(component, 2)").alias("cluster"),
                      "cluster_pairs", "cluster_ids")
