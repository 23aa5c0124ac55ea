"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breachlens.session import written


def components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node can reach: node, component.

    ``links`` has two long columns, a and b.  Rounds of large-star and
    small-star steps point nodes to smaller neighbours until every node points
    to the smallest of its component.  Minima are aggregated before they are
    shuffled, so a node with very many links is no burden.
    """
    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("u").agg(F.min("v").alias("m"))

    def links_of(pairs: DataFrame) -> DataFrame:
        return pairs.where("u <> v").distinct()

    edges = written(links_of(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))), "links")
    state = None
    while True:
        # Every neighbour above a node joins the least node around it.
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = smallest(both).select("u", F.least("u", "m").alias("m"))
        large = links_of(both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")))
        # Every smaller neighbour of a node, and the node itself, join the least of them.
        down = large.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        least = smallest(down)
        small = down.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")) \
            .union(least.select("u", F.col("m").alias("v")))
        edges = written(links_of(small), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_003)).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")) \
                .union(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        state = now
