"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.session import cut_lineage


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links from the larger node ``u`` to the smaller ``v``."""
    return (links.where("u is not null and v is not null and u != v")
            .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (u, v); a component is named by its smallest node.

    Alternating large-star and small-star steps: nodes hang themselves under
    the smallest neighbour until every component is a star. Neighbourhoods are
    only ever reduced to their minimum, so a node with very many links needs
    no more memory than others. The number of steps grows with the logarithm
    of the graph's size; each step's links go to the checkpoint folder.
    """
    links, before = cut_lineage(_downward(links)), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select("v", "v").distinct())
        before = state
        both = links.union(links.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        links = _downward(both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")))
        lowest = links.groupBy("u").agg(F.min("v").alias("low"))
        links = cut_lineage(_downward(
            links.join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).union(lowest)))
