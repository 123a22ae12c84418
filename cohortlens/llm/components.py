"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cohortlens.llm.storage import checkpointed

#: At most so many nodes are treated as hubs, whose data all tasks get.
HUBS = 10_000
#: A node with fewer links is never one.
LEAST_HUB_LINKS = 100


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for the ends of ``links`` (``a``, ``b``).

    Every round hangs the neighbours of each node below the smallest of them,
    until all nodes hang below the smallest of their component. Rounds grow
    with the logarithm of the longest chain. Links of a hub stay spread over all
    tasks. A component's smallest node itself is left out, as are links from a
    node to itself.
    """
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, seen = checkpointed(down.where("a <> b").distinct()), None
    while (state := _state(links)) != seen:
        # Each link has two ends, so no more than HUBS nodes have this many.
        hub_links = max(LEAST_HUB_LINKS, 2 * state[0] // HUBS + 1)
        larger = _hang_larger(links, hub_links)
        seen, links = state, checkpointed(_hang_smaller(larger, hub_links).distinct())
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _with_lowest(links: DataFrame, hub_links: int) -> DataFrame:
    """``links`` with ``low``, the smallest ``b`` of their ``a``."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("n"))
    hubs = lowest.where(F.col("n") >= hub_links).select("a", F.col("low").alias("hub_low"))
    marked = links.join(F.broadcast(hubs), "a", "left")
    of_hubs = marked.where("hub_low IS NOT NULL").select("a", "b", F.col("hub_low").alias("low"))
    others = marked.where("hub_low IS NULL").select("a", "b").join(lowest.select("a", "low"), "a")
    return of_hubs.unionByName(others)


def _hang_larger(links: DataFrame, hub_links: int) -> DataFrame:
    """Link the larger neighbours of each node to the smallest of all and itself."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _with_lowest(both, hub_links).where("b > a").select(F.col("b").alias("a"), F.least("low", "a").alias("b"))


def _hang_smaller(links: DataFrame, hub_links: int) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    joined = _with_lowest(links, hub_links)
    own = joined.select("a", F.col("low").alias("b"))
    others = joined.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return own.unionByName(others)
