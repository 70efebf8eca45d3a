"""Gapless positions within groups, without a task that holds a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeprep.session import cut_lineage

# monotonically_increasing_id keeps the partition above these bits.
_ROW_BITS = 33


def numbered(rows: DataFrame, groups: list[str], order: list[str], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each group, in ``order``.

    Rows are dealt out in ranges of group and order, so a group of any size
    spreads over many tasks; only one count per group and partition is summed.
    The ranged rows are checkpointed, because their partitions must not change
    between counting and numbering.  Null group values form a group.
    """
    keys = groups + order
    ranged = cut_lineage(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", _ROW_BITS)
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranged.groupBy(*groups, part.alias("_part")).agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
        .select(*[F.col(g).alias(f"_{g}") for g in groups], "_part", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    )
    same = part == F.col("_part")
    for group in groups:
        same &= F.col(group).eqNullSafe(F.col(f"_{group}"))
    return ranged.join(starts, same).select(*rows.columns, (F.col("_at") + F.col("_shift")).alias(name))
