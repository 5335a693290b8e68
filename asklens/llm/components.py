"""Connected components of a link table, by alternating star contraction.

Each round is two joins and two grouped minima over the links, so the work is spread by Spark
however large a component grows, and no link or component passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from asklens.llm.linking import join_evenly


def _nodes(links: DataFrame) -> DataFrame:
    """``node, least, hangs, holds``: the smallest node next to each, and how many smaller and larger ones are."""
    def end(node: str, other: str, hangs: int) -> Column:
        return F.struct(F.col(node).alias("node"), F.col(other).alias("other"), F.lit(hangs).alias("hangs"))

    return (links.select(F.inline(F.array(end("high", "low", 1), end("low", "high", 0)))).groupBy("node")
            .agg(F.min("other").alias("least"), F.sum("hangs").alias("hangs"), F.sum(1 - F.col("hangs")).alias("holds")))


def _large_star(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node next to it."""
    least = nodes.filter("holds > 0").select(F.col("node").alias("low"), F.least("node", "least").alias("least"), "holds")
    return join_evenly(links, least, "low", "holds").select("high", F.col("least").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    links = links.repartition("high")  # moved once for both sides of the join
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    hung = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return links.join(least, "high").select(hung.alias("high"), F.col("least").alias("low")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the two-column link table ``links``.

    ``component`` is the smallest node that can be reached.  Self-links, repeated links and
    links with a null end are ignored; a node without any other link is absent from the result.
    Each round is written to the shared checkpoint folder, so lost executors cost one round.
    """
    a, b = links.columns
    links = (links.filter(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
             .distinct().checkpoint())
    nodes = _nodes(links).checkpoint()
    # Done when every node either hangs on one smaller node or holds others, and none does both.
    while not nodes.filter("hangs > 1 or hangs = 1 and holds > 0").isEmpty():
        links = _small_star(_large_star(links, nodes)).checkpoint()
        nodes = _nodes(links).checkpoint()
    return nodes.select("node", F.least("node", "least").alias("component"))
