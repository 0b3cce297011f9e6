"""Connected components of a large undirected graph, as DataFrame rounds.

Uses the alternating large-star / small-star rounds of Kiveris et al.
("Connected Components in MapReduce and Beyond", SoCC 2014): every round is
one aggregation and one join over the edge list, and the number of rounds
grows with the logarithm of the component size, not its diameter.  A node
shared by a large share of all edges costs a partial aggregate and an
adaptively split join, never one task holding its neighbours.  Each
round's edges are checkpointed to the shared checkpoint folder, which cuts
the lineage so a lost executor recomputes one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewscope.session import checkpoint_dir


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(edges: DataFrame) -> DataFrame:
    adj = _both_ways(edges)
    low = adj.groupBy("src").agg(F.min("dst").alias("m")).select(
        "src", F.least("src", "m").alias("m"))
    return (adj.filter(F.col("dst") > F.col("src")).join(low, "src")
            .select(F.col("dst").alias("src"), F.col("m").alias("dst"))
            .filter(F.col("src") != F.col("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    adj = _both_ways(edges).filter(F.col("dst") < F.col("src"))
    low = adj.groupBy("src").agg(F.min("dst").alias("m"))
    linked = adj.join(low, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    centre = low.select("src", F.col("m").alias("dst"))
    return linked.unionByName(centre).filter(F.col("src") != F.col("dst")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (columns ``src``, ``dst``) to its component.

    Returns (``node``, ``component``) where ``component`` is the smallest
    node of the component.  Nodes must be orderable (strings or numbers).
    """
    checkpoint_dir(edges.sparkSession)
    current = (edges.select("src", "dst").filter(F.col("src") != F.col("dst"))
               .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
               .distinct().checkpoint())
    # Done when every component is a star around its smallest node: then no
    # centre points to another node, and no node points to two.
    while not (current.select(F.col("dst").alias("src")).join(current, "src", "left_semi").isEmpty()
               and current.groupBy("src").count().filter("count > 1").isEmpty()):
        current = _small_star(_large_star(current)).checkpoint()
    nodes = edges.select(F.col("src").alias("node")).unionByName(
        edges.select(F.col("dst").alias("node"))).distinct()
    return (nodes.join(current.select(F.col("src").alias("node"), F.col("dst").alias("c")),
                       "node", "left")
            .select("node", F.coalesce("c", "node").alias("component")))
