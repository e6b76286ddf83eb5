"""Connected components in a number of rounds that grows with the logarithm of the longest chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """(node, label) of every node that has an edge; the label is the smallest node of its component.

    Each round links the neighbours of a node to the smallest of them: first
    those above the node (large star), then those below it (small star). The
    distance to the smallest node about halves each time, and a component ends
    as one star. Edges with a null side and loops link nothing. Rounds are
    checkpointed to the shared checkpoint folder.
    """
    pairs = edges.select(F.col(left).alias("u"), F.col(right).alias("v")).where("u <> v")
    nodes = pairs.select("u").union(pairs.select("v")).distinct()
    pairs = pairs.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    before = None
    while True:
        both = pairs.union(pairs.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = small.union(least.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return nodes.join(pairs, nodes["u"] == pairs["u"], "left").select(nodes["u"].alias("node"), F.coalesce(pairs["v"], nodes["u"]).alias("label"))


def components_by_shared_keys(members: DataFrame, node: str = "node", group: str = "group") -> DataFrame:
    """Label each node with the smallest node id of its connected component.

    ``members`` lists (node, group) memberships; two nodes are linked when they
    share a group. Each node is linked to the smallest of its group, so that a
    large group has no more links than members. Returns (node, label).
    """
    m = members.select(F.col(node).alias("node"), F.col(group).alias("grp")).where(F.col("grp").isNotNull())
    first = m.groupBy("grp").agg(F.min("node").alias("first"))
    labels = connected_components(m.join(first, "grp").where("node <> first"), "node", "first").withColumnRenamed("node", "linked")
    every = m.select("node").distinct()
    return every.join(labels, every["node"] == labels["linked"], "left").select("node", F.coalesce("label", "node").alias("label"))
