"""Connected components, and clusters of listings linked through shared keys (phone, web host).

Components are found by alternating two star operations on the links: every node hands the smallest
node it knows to its larger neighbours, then to its smaller ones. Links only ever move towards
smaller nodes, and the number of rounds grows with the logarithm of the component size, so a long
chain takes a few rounds rather than one per link (exact, with no cap on size or rounds).

The smallest neighbour is a grouped ``min``, which combines partially before the shuffle, so a node
with very many links costs one row per map task. Each round is checkpointed to the session's shared
folder, which cuts the lineage (a lost executor recomputes one round, not all of them).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def link_edges(df: DataFrame, node: str, keys: dict) -> DataFrame:
    """(node, key) edges: one per non-NULL key expression, tagged by its name so keys of
    different kinds never collide; keys held by a single node link nothing and are dropped."""
    parts = [
        df.select(F.col(node).alias("node"), F.concat(F.lit(name + ":"), expr).alias("key")).where(
            expr.isNotNull()
        )
        for name, expr in keys.items()
    ]
    edges = parts[0]
    for p in parts[1:]:
        edges = edges.unionByName(p)
    edges = edges.distinct()
    shared = edges.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("key")
    return edges.join(shared, "key", "left_semi")


def _to_smallest(links: DataFrame, smallest: DataFrame) -> DataFrame:
    return links.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def linked_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns ``a`` and ``b``, either order).

    The component is the smallest node reachable. A link from a node to itself gives the node a
    component of its own; links with a NULL end are ignored.
    """
    ends = links.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL")
    ends = ends.checkpoint()
    nodes = ends.select(F.col("a").alias("node")).union(ends.select("b")).distinct()
    current = ends.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current, state = current.distinct().checkpoint(), None
    while True:
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = _to_smallest(both.where("b > a"), smallest).distinct()
        # A node's own smallest neighbour is kept; its other smaller neighbours move to that one.
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = _to_smallest(large, smallest).where("a <> b").union(smallest.select("a", "m"))
        current = small.distinct().checkpoint()
        found = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
    labels = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.join(labels, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for bipartite ``edges`` (node, key): nodes that share a key are linked.

    Every node is linked to the smallest node of each of its keys, so a key held by many nodes
    gives one link per node, never all pairs.
    """
    hubs = edges.groupBy("key").agg(F.min("node").alias("b"))
    return linked_components(edges.join(hubs, "key").select(F.col("node").alias("a"), "b"))


def clusters(df: DataFrame, node: str, keys: dict, min_size: int = 2) -> DataFrame:
    """Nodes in components of at least ``min_size``: node, cluster_id (smallest id), size."""
    comp = connected_components(link_edges(df, node, keys))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= min_size)
    return comp.join(sizes, "component").select(
        F.col("node").alias(node), F.col("component").alias("cluster_id"), F.col("size").cast("bigint")
    )
