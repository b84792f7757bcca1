"""Connected components of very large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.common import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _stars(links: DataFrame, neighbours: DataFrame, larger: bool) -> DataFrame:
    """Hang each node's neighbours on the smallest node in its neighbourhood.

    ``larger`` moves the neighbours above the node itself; otherwise those
    below it, and the node.
    """
    least = neighbours.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root"))
    moved = neighbours.join(least, "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        moved = moved.select("b", "root").union(least.select(F.col("a").alias("b"), "root")).toDF("a", "b")
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: columns ``node``, ``root``.

    ``links`` has comparable columns ``a`` and ``b``. Star operations of two
    kinds alternate until every node hangs on its root (a logarithmic number of
    rounds); each is a grouped minimum and a join, so no task ever holds a
    node's whole neighbourhood. Links of a node to itself are ignored.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        links = stored(_stars(links, _both_ways(links), larger=True), "stars")
        links = stored(_stars(links, links.where("b < a"), larger=False), "stars")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38, 0)"))).first()
        if now == state:
            return links.toDF("node", "root")
        state = now
