"""Connected components of a table of links, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``); the smallest node names it.

    Each round hooks all neighbours of a node onto its smallest neighbour,
    first the larger ones, then the smaller, until every component is a star.
    Paths halve, so rounds grow with the logarithm of the longest one.  Rows
    never gather by node: minima are aggregates, and joins on popular nodes
    can be split.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("node"),
                                         F.least("a", "b").alias("to")).distinct().checkpoint()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.min("to").alias("low")) \
                    .select("node", F.least("node", "low").alias("low"))
        larger = both.join(least, "node").where("to > node").select(F.col("to").alias("node"),
                                                                    F.col("low").alias("to"))
        least = larger.groupBy("node").agg(F.min("to").alias("low"))
        edges = larger.join(least, "node").where("to > low") \
                      .select(F.col("to").alias("node"), F.col("low").alias("to")) \
                      .unionByName(least.select("node", F.col("low").alias("to"))) \
                      .distinct().checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select("node", F.col("to").alias("component")) \
                .unionByName(edges.select(F.col("to").alias("node"), F.col("to").alias("component"))
                                  .distinct())
