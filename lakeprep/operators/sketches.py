"""Approximate answers from small mergeable summaries."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sketches of tasks are merged in this many groups before the last one.
_GROUPS = 64


def frequent_items(df: DataFrame, col: str, share: float, error: float, count: str = "count") -> DataFrame:
    """Values of ``col`` with more than ``share`` of all rows, and estimated counts.

    Counts differ from the true ones by at most ``error`` times the number of rows.
    The rows are read once; each task keeps a sketch whose size depends on ``error``
    alone, so neither many distinct values nor a very common one need more memory or a
    larger shuffle.  ``share`` must exceed ``error``.  NULL must be filtered out.
    """
    # A sketch with room for m items errs by up to 3.5 / m of the rows, and is filled to three quarters.
    tracked = 3 * 2 ** math.ceil(math.log2(3.5 / error)) // 4
    most = min(tracked, math.ceil(1 / (share - error)))
    task = F.pmod(F.spark_partition_id(), F.lit(_GROUPS)).alias("part")
    parts = df.select(task, F.col(col).alias("item")).groupBy("part").agg(F.expr(f"approx_top_k_accumulate(item, {tracked})").alias("sketch"), F.count("*").alias("rows"))
    # Grouping by a constant gives no row for an empty table, which has no sketch.
    whole = parts.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"), F.sum("rows").alias("rows"))
    found = whole.select("rows", F.expr(f"inline(approx_top_k_estimate(sketch, {most}))"))
    return found.filter(F.col("count") > share * F.col("rows")).select(F.col("item").alias(col), F.col("count").alias(count))
