"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.session import cut_lineage


def connected(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component``, the smallest node that links reach, for every linked node.

    Every node hangs its larger neighbours, then its smaller ones, on the smallest
    node it sees, until nothing changes.  The number of rounds grows with the
    logarithm of the longest path; the number of links never grows.
    """
    edges = cut_lineage(links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("to")).filter("node > to").distinct())
    last = None
    while True:
        # Larger neighbours move to the smallest one.
        both = edges.union(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.first("node")).alias("least"))
        large = both.join(least, "node").filter("to > node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        # Smaller neighbours and the node itself move to the smallest one.
        low = large.filter("node > to").distinct()
        least = low.groupBy("node").agg(F.min("to").alias("least"))
        small = low.join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to")).union(least.select("node", F.col("least").alias("to")))
        edges = cut_lineage(small.filter("node > to").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == last:
            break
        last = state
    roots = edges.select(F.col("to").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select("node", F.col("to").alias("component")).union(roots)
