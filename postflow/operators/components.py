"""Connected components of large link graphs.

Components are found with alternating *large-star* and *small-star* steps (Kiveris et al.,
"Connected Components in MapReduce and Beyond"): every node hands its larger neighbours, then its
smaller ones, to the smallest node it knows. Long chains collapse in a number of rounds that grows
with the logarithm of their length, and the edge list never grows beyond the links given.

Both steps are a grouped minimum, combined before its shuffle, and a join that adaptive execution
can split, so a node with millions of links does not overload a task. Every round is written to
the shared checkpoint folder, so a lost executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the smallest of that node's neighbourhood."""
    both = edges.select(F.col("big").alias("node"), F.col("small").alias("near")).unionAll(
        edges.select(F.col("small").alias("node"), F.col("big").alias("near"))
    )
    low = both.groupBy("node").agg(F.min("near").alias("low")).select("node", F.least("node", "low").alias("low"))
    return both.join(low, "node").where("near > node").select(F.col("near").alias("big"), F.col("low").alias("small")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    low = edges.groupBy("big").agg(F.min("small").alias("low"))
    moved = edges.join(low, "big").where("small > low").select(F.col("small").alias("big"), F.col("low").alias("small"))
    return moved.unionAll(low.select("big", F.col("low").alias("small"))).distinct()


def link_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Components of the graph with one edge per (``a``, ``b``) row.

    Returns ``node``, ``component`` (the smallest node id of the component) for every node that has
    a link to another node. Links that hold a NULL or join a node to itself are ignored.
    """
    edges = (
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("big"), F.least(a, b).alias("small"))
        .distinct()
        .checkpoint()
    )
    mark = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("big", "small"))).first()
        if now == mark:
            break
        mark = now
        edges = _small_star(_large_star(edges)).checkpoint()
    # A fixed point is a set of stars: every other node points at its component's smallest node.
    stars = edges.select(F.col("big").alias("node"), F.col("small").alias("component"))
    return stars.unionAll(edges.select(F.col("small").alias("node"), F.col("small").alias("component")).distinct())


def connected_components(edges: DataFrame, item: str = "item", key: str = "key", items: DataFrame | None = None) -> DataFrame:
    """Label every item with the smallest item id of its component; items sharing a key are linked.

    ``edges`` holds (``item``, ``key``) rows; ``items`` (one ``item`` column) adds items without
    keys, which form components of their own. Returns ``item``, ``component``. Every item is linked
    to the smallest item of each of its keys, never to all others, so a key carried by millions of
    items costs one edge per item.
    """
    carried = edges.select(F.col(item).alias("item"), F.col(key).alias("key")).where(F.col("item").isNotNull())
    links = carried.where(F.col("key").isNotNull()).distinct()
    hubs = links.groupBy("key").agg(F.min("item").alias("hub"))
    found = link_components(links.join(hubs, "key").select("item", "hub"), "item", "hub")
    nodes = carried.select("item")
    if items is not None:
        nodes = nodes.unionByName(items.select(F.col(item).alias("item")))
    return (
        nodes.distinct()
        .join(found.withColumnRenamed("node", "item"), "item", "left")
        .select(F.col("item").alias(item), F.coalesce("component", "item").alias("component"))
    )
