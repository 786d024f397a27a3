"""Connected components by star contraction, as iterated DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.session import checkpoint_root


def _least_neighbour(links: DataFrame) -> DataFrame:
    """``(_a, _m)``: the least of each ``_a`` and its neighbours ``_b`` (a partial aggregate)."""
    return links.groupBy("_a").agg(F.min("_b").alias("_m")).select("_a", F.least("_a", "_m").alias("_m"))


def link_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Component of every value that occurs in ``links``, named by its least member.

    Two steps alternate until no link changes.  The first points each node's
    larger neighbours at the least node it knows; the second does the same for
    its smaller neighbours and the node itself.  Every link then leads from a
    node to the least node of its component.  Chains shrink by a constant
    factor or better each time, so the number of rounds grows with the
    logarithm of the node count, not with the length of the longest path.

    A node with very many links costs no more than others: its least neighbour
    is a partial aggregate, and the joins have one row per node on one side,
    so Spark splits a heavy node's links over tasks.  Each round's links are
    checkpointed to the shared checkpoint folder.

    Links with a null end and links from a node to itself are ignored.
    Returns ``(node, component)`` with one row per linked node.
    """
    checkpoint_root(links.sparkSession)
    current = (links.select(F.greatest(a, b).alias("_a"), F.least(a, b).alias("_b"))
               .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("_a") != F.col("_b")))
               .distinct().checkpoint())
    before = None
    while True:
        both = current.union(current.select(F.col("_b"), F.col("_a")))
        larger = (both.where("_b > _a").join(_least_neighbour(both), "_a")
                  .select(F.col("_b").alias("_a"), F.col("_m").alias("_b")).distinct())
        smaller = larger.join(_least_neighbour(larger), "_a")
        current = (smaller.select(F.explode(F.array("_a", "_b")).alias("_a"), F.col("_m").alias("_b"))
                   .where("_a != _b").distinct().checkpoint())
        state = current.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(_a, _b))")).first()
        if state == before:
            break
        before = state
    labels = current.select(F.col("_a").alias("node"), F.col("_b").alias("component"))
    return labels.union(labels.select("component", "component").distinct())


def connected_components(nodes: DataFrame, edges: DataFrame, node: str, via: str) -> DataFrame:
    """Label every ``node`` with the least node id reachable through shared ``via`` values.

    ``edges`` links nodes to ``via`` values (e.g. videos to commenters).  Nodes
    that share a value are linked through the least of them, so a value with
    many nodes gives as many links as it has nodes, never all their pairs.

    Returns ``(node, component)``.
    """
    e = edges.select(node, via).where(F.col(node).isNotNull() & F.col(via).isNotNull())
    links = e.join(e.groupBy(via).agg(F.min(node).alias("_hub")), via).select(node, "_hub")
    found = link_components(links, node, "_hub").select(F.col("node").alias(node), "component")
    return (nodes.select(node).distinct().join(found, node, "left")
            .select(node, F.coalesce("component", node).alias("component")))
