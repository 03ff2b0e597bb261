"""Connected groups of a link table that may be larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemill.sources.workspace import materialize


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """One row (``node``, ``root``) for each node that has a link; ``root`` is the
    smallest node that it is connected to.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014), until the links form stars.  A step asks
    only for the smallest neighbour of each node, which is summed before the shuffle, so
    a node with very many links gathers no list.  Each round's links are written to the
    shared work folder.
    """
    edges = materialize(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                        .where("u > v").distinct())
    before = None
    while True:
        # Large star: the larger neighbours of each node move to its smallest neighbour.
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.where("v > u").join(least, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        # Small star: a node and its smaller neighbours move to the smallest of them.
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.select("u", F.col("m").alias("v"))).where("u > v").distinct())
        edges = materialize(small)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return (edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
                    .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()))
        before = now
