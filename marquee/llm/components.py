"""Connected components of a link table by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.texts import settle


def _attach_to_lowest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Re-link the neighbours of every node to the lowest node among them.

    With ``both_ways`` a node's larger neighbours move to its lowest neighbour;
    without, its smaller neighbours and the node itself do.
    """
    sides = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low"))) if both_ways else links
    lowest = sides.groupBy("high").agg(F.min("low").alias("root")).select(
        F.col("high").alias("node"), F.least("root", "high").alias("root")
    )
    joined = sides.join(lowest, sides["high"] == lowest["node"])
    if both_ways:
        moved = joined.where(F.col("low") > F.col("high")).select(F.col("low").alias("high"), F.col("root").alias("low"))
    else:
        moved = joined.select(F.col("low").alias("high"), F.col("root").alias("low")).union(
            lowest.select(F.col("node").alias("high"), F.col("root").alias("low"))
        )
    return moved.where(F.col("high") != F.col("low")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (two integer columns, in any order).

    The root is the smallest node that can be reached.  Each round links nodes
    to the smallest neighbour of a neighbour, which takes about as many rounds
    as the logarithm of the longest chain; a node with any number of links is
    summed before the shuffle and joined back by a join that splits hot keys.
    Links to itself and links with a null end are ignored.
    """
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")
    )
    links, before = settle(links.distinct(), "links"), None
    while True:
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if seen == before or not seen[0]:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
                links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
            )
        before = seen
        links = settle(_attach_to_lowest(_attach_to_lowest(links, True), False), "links")
