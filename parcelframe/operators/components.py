"""Connected components by the large-star / small-star method.

Both rounds (Kiveris et al., 2014, "Connected Components in MapReduce and
Beyond") are a grouped minimum and a join, and converge in a logarithmic
number of rounds.  The minima are stored before they are joined: the join
then reads two plain shuffles, so that adaptive execution can split a hub
whose neighbours would otherwise all meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelframe.session import ensure_checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    m = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("m", "u").alias("m")).checkpoint()
    return both.where("v > u").join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    m = edges.groupBy("u").agg(F.min("v").alias("m")).checkpoint()
    return (edges.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(m.select("u", F.col("m").alias("v")))
            .where("u != v").distinct())


def components_of_links(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` of every node that a link between ``a`` and ``b`` touches.

    ``component`` is the smallest node that can be reached.  Rounds go on
    until one changes nothing.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .where("u != v").distinct().checkpoint())
    size = edges.count()
    while size:
        new = _small_star(_large_star(edges)).checkpoint()
        new_size = new.count()
        settled = new_size == size and new.join(edges, ["u", "v"], "left_anti").isEmpty()
        edges, size = new, new_size
        if settled:
            break
    # every component is now a star around its smallest node
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))


def connected_components(membership: DataFrame, node: str, keys: list[str]) -> DataFrame:
    """Component of each node: ``(node, component)`` with component = smallest node id in it.

    ``membership`` has one row per (node, key...) link; a node may carry
    several keys and a key several nodes.  Each key first becomes a star
    around its smallest node, so a key with ``m`` nodes contributes ``m - 1``
    links, never all pairs.  Nodes are integers.
    """
    ensure_checkpoint_dir(membership.sparkSession)
    links = membership.select(F.col(node).alias("n"), *keys).distinct().checkpoint()
    hub = links.groupBy(*keys).agg(F.min("n").alias("hub")).checkpoint()
    found = components_of_links(links.join(hub, keys).select("n", "hub"), "n", "hub")
    return (links.select(F.col("n").alias("node")).distinct().join(found, "node", "left")
            .select(F.col("node").alias(node), F.coalesce("component", "node").alias("component")))
