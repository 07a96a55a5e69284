"""Connected components of a link table, as joins and aggregates that never hold a component in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabmend.llm.storage import stored

HUB_SHARE = 4096
# No node with fewer links is a hub.
HUB_LINKS = 64


def _signature(edges: DataFrame) -> tuple:
    """Row count and an order-free checksum: equal for equal sets of edges."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _with_least(edges: DataFrame, least: DataFrame, total: int) -> DataFrame:
    """``edges`` with ``m``, the smallest node that ``least`` (``a, m, n``) names for their end ``a``.

    Nodes with more than one in ``HUB_SHARE`` of the links are hubs. There are at most
    ``HUB_SHARE`` times two of them, so they are broadcast, and their links stay where they are.
    """
    is_hub = F.col("n") > max(HUB_LINKS, total // HUB_SHARE)
    hubs = F.broadcast(least.where(is_hub).select("a", F.col("m").alias("hub_m")))
    tagged = edges.join(hubs, "a", "left")
    others = tagged.where("hub_m is null").select("a", "b").join(least.where(~is_hub).select("a", "m"), "a")
    return tagged.where("hub_m is not null").select("a", "b", F.col("hub_m").alias("m")).union(others)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each linked node with the smallest node it can reach.

    ``edges`` has two bigint columns ``a`` and ``b``; direction, repeats and
    self-links do not matter, and rows with a NULL end are ignored. Returns
    ``node, component`` for every node that has a link to another one.

    Large-star and small-star steps alternate until nothing changes, which takes
    a number of rounds logarithmic in the longest chain. A hub's neighbours are
    never gathered: each round is a pre-aggregated minimum and a join that leaves the
    links of hubs in place.
    """
    larger = F.greatest("a", "b"), F.least("a", "b")
    edges = stored(
        edges.where("a <> b").select(larger[0].alias("a"), larger[1].alias("b")).distinct(), "component-links"
    )
    seen = _signature(edges)
    while seen[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"), F.count("*").alias("n"))
        # Large star: neighbours above a node move to the node's smallest neighbour.
        edges = _with_least(both, least, 2 * seen[0]).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # Small star: a node and its neighbours below it move to the smallest of them.
        least = edges.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n"))
        moved = _with_least(edges, least, seen[0]).select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(
            moved.union(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct(), "component-links"
        )
        now = _signature(edges)
        if now == seen:
            break
        seen = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
