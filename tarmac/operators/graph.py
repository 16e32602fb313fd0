"""Graph traversal over edge DataFrames: connected components and hop counts.

Both run as a loop of joins and aggregations, one round per step of the
longest shortest path, so the number of rounds is bounded by the graph's
diameter; the vertex state is written out every round to keep the lineage
(and the plan) from growing with the rounds.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.config import checkpoint_dir, materialize


def connected_components(vertices: DataFrame, edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label each vertex (column ``v``) with the smallest vertex id of its connected component.

    ``edges`` holds undirected links between vertices. Each round, every
    vertex takes the smallest label among itself and its neighbours
    (min-label propagation) until no label changes.
    """
    links = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(F.col("a") != F.col("b"))
    both = materialize(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = materialize(vertices.select("v").distinct().select("v", F.col("v").alias("label")), "labels")
    while True:
        offered = both.join(labels, both["a"] == labels["v"]).select(F.col("b").alias("v"), "label")
        own = labels.select("v", "label", F.col("label").alias("old"))
        best = own.unionByName(offered, allowMissingColumns=True).groupBy("v").agg(
            F.min("label").alias("label"), F.min("old").alias("old"))
        best = materialize(best, "labels")
        labels = best.select("v", "label")
        if best.where("label < old").isEmpty():
            return labels


def hops_from(sources: DataFrame, edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Least number of directed links from the ``sources`` vertices (column ``v``) to each reachable vertex.

    Breadth-first: each round extends the newest frontier by one link and
    keeps only vertices not reached before.
    """
    checkpoint_dir(edges.sparkSession)
    links = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).distinct().checkpoint(eager=True)
    reached = sources.select("v").distinct().select("v", F.lit(0).cast("int").alias("hops")).checkpoint(eager=True)
    frontier = reached
    for step in count(1):
        nxt = (
            frontier.join(links, frontier["v"] == links["a"]).select(F.col("b").alias("v")).distinct()
            .join(reached.select("v"), "v", "left_anti")
            .select("v", F.lit(step).cast("int").alias("hops"))
            .checkpoint(eager=True)
        )
        if nxt.isEmpty():
            return reached
        reached = reached.unionByName(nxt).checkpoint(eager=True)
        frontier = nxt
