"""Connected components by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.session import checkpoint_dir


def _star(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of every node to the smallest node of its neighbourhood.

    With ``larger_only`` a node moves its larger neighbours, otherwise itself
    and its smaller ones. Only minima are aggregated, so the neighbours of a
    node with very many edges are never gathered.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger_only else edges
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    linked = both.join(least, "a")
    if larger_only:
        moved = linked.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = linked.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
    return moved.where("a > b").distinct()


def component_labels(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node of an undirected graph; the component is its smallest node.

    Large-star and small-star steps alternate until every node hangs directly
    on its smallest node, which takes few rounds even for very long chains.
    Rounds are not limited: the loop ends when the edges no longer change.
    Edges are checkpointed to the shared folder after each round, so a lost
    executor costs one round. Nodes must be of one orderable type and not null.
    """
    checkpoint_dir(edges.sparkSession)
    rows = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a is not null and b is not null")
    nodes = rows.select(F.col("a").alias("node")).union(rows.select("b")).distinct()
    now = rows.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        now = _star(_star(now, True), False).checkpoint()
        # a sum of hashes over distinct edges: equal exactly when the edge set is (up to hash collisions)
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    return nodes.join(now.withColumnRenamed("a", "node"), "node", "left").select("node", F.coalesce("b", "node").alias("component"))


def connected_components(edges: DataFrame, node: str, link: str) -> DataFrame:
    """Component (the smallest node id, in binary text order) of every node of a bipartite graph.

    ``edges`` holds (node, link) pairs; two nodes are connected when they share
    a link. Links rank after nodes, so a component is always named by a node.
    """
    tag = lambda side, column: F.struct(F.lit(side).alias("side"), F.col(column).alias("id"))
    labels = component_labels(
        edges.where(F.col(node).isNotNull() & F.col(link).isNotNull()).select(tag(0, node).alias("n"), tag(1, link).alias("l")), "n", "l"
    )
    return labels.where("node.side = 0").select(F.col("node.id").alias(node), F.col("component.id").alias("component_id"))
