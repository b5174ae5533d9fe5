"""Connected components of a graph whose edges never leave the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlens.llm.common import stored

# A node with more than this share of all links is a hub, so there are fewer hubs than its inverse.
HUB_SHARE = 1e-3


def with_lowest(links: DataFrame, lowest: DataFrame, total: int) -> DataFrame:
    """Links (``a``, ``b``) with the ``low`` that ``lowest`` (``a``, ``low``, ``n`` links) has for ``a``.

    A hub's links stay where they are and meet its one row in a broadcast of
    fewer than ``1 / HUB_SHARE`` rows; only the other nodes' links are shuffled.
    """
    is_hub = F.col("n") > total * HUB_SHARE
    hubs = F.broadcast(lowest.where(is_hub).drop("n"))
    others = links.join(hubs, "a", "left_anti").join(lowest.where(~is_hub).drop("n"), "a")
    return links.join(hubs, "a").unionByName(others)


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches, from edges (``a``, ``b``) of non-null longs.

    Alternates two steps until nothing changes: every node hangs its larger
    neighbours on its smallest one, then its smaller ones too. Chains halve in
    each round, and the edges never outnumber those given. Returns ``node`` and
    ``root`` for all nodes but the roots.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    smallest = [F.min("b").alias("low"), F.count("*").alias("n")]
    before = None
    while (state := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(*smallest).withColumn("low", F.least("a", "low"))
        hung = with_lowest(both, lowest, 2 * state[0]).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        hung = stored(hung)  # the next step reads it three times
        lowest = hung.groupBy("a").agg(*smallest)
        rest = with_lowest(hung, lowest, state[0]).where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges, before = stored(rest.union(lowest.select("a", "low")).distinct()), state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
