"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiermatch.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (a, b); the component is named by its smallest node.

    Each round hangs every node's larger neighbours on its smallest neighbour, then every node and its
    smaller neighbours on the smallest of them. The number of rounds grows with the logarithm of the
    longest chain; the number of links never grows. Links are minima per node, summed up before they are
    shuffled, so a node with very many links costs no more than others.
    """
    current = stored(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    while True:
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u <> v").distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").select(F.explode(F.array(
            F.struct(F.col("u"), F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("x"))
            .select("x.u", "x.v").where("u <> v").distinct())
        following = stored(small)
        # a forest of stars: no node has two parents and no parent has one
        settled = following.select("u").distinct().count() == following.count() and \
            following.join(following.select(F.col("u").alias("v")), "v", "left_semi").isEmpty()
        current = following
        if settled:
            break
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
