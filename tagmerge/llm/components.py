"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """The smallest node that each node of `edges` (a, b) is connected with: node, component.

    Each round links every node's greater neighbours to the smallest one, then every node's
    smaller neighbours too, until each component is a star around its smallest node. That takes
    a number of rounds that grows with the logarithm of the longest path. Nodes are never
    gathered: a round is two minima by key and two joins. `folder` gets the edges of each round.
    """
    spark, state, number = edges.sparkSession, None, 0
    stars = edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
    while True:
        stars.distinct().write.parquet(f"{folder}/{number}")
        stars = spark.read.parquet(f"{folder}/{number}")
        found = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first()
        if found == state or not found[0]:
            return stars
        state, number = found, number + 1
        both = stars.union(stars.select("component", "node")).toDF("node", "near")
        least = both.groupBy("node").agg(F.least("node", F.min("near")).alias("least"))
        large = both.join(least, "node").where("near > node").select(F.col("near").alias("node"), F.col("least").alias("near")).distinct()
        least = large.groupBy("node").agg(F.min("near").alias("least"))
        small = large.join(least, "node").where("near <> least").select("near", "least")
        stars = least.union(small).toDF("node", "component")
