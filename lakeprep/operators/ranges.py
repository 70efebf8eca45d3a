"""Ordered operators whose work is dealt out in ranges of rows.

A window per entity puts an entity with a third of all rows into one task.  Here rows
are sampled and dealt out in ranges of entity and order, so any entity spreads over many
tasks; one summary row per entity and range carries values from range to range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeprep.session import cut_lineage

# monotonically_increasing_id keeps the partition above these bits.
_ROW_BITS = 33


def row_ranges(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``df`` with ``__at``, which rises along ``keys`` and ``order``, and ``__range``,
    the number of the range that a row lies in.

    ``order`` should be unique within ``keys``.  The rows are checkpointed: their
    ranges are sampled and must not change between uses.
    """
    by = [*keys, *order]
    dealt = df.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("__at", F.monotonically_increasing_id())
    return cut_lineage(dealt).withColumn("__range", F.shiftright("__at", _ROW_BITS))


def _with_carried(ranged: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of every range beside its summary row; NULL keys form an entity too."""
    names = [f"__key{i}" for i in range(len(keys))]
    same = F.col("__range") == F.col("__of")
    for key, name in zip(keys, names, strict=True):
        same &= F.col(key).eqNullSafe(F.col(name))
    renamed = {**dict(zip(keys, names, strict=True)), "__range": "__of"}
    return ranged.join(summary.withColumnsRenamed(renamed), same).drop(*names, "__of")


def running_total(df: DataFrame, keys: Sequence[str], order: Sequence[str], col: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``col`` over the entity's earlier rows, this one left out.

    Without ``keys`` all rows form one entity.  Sums keep their type, so decimals stay exact.
    """
    ranged = row_ranges(df, keys, order)
    earlier = Window.partitionBy(*keys).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*keys, "__range").orderBy("__at").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy(*keys, "__range").agg(F.sum(col).alias("__sum"))
    before = sums.select(*keys, "__range", F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__before"))
    total = F.col("__before") + F.coalesce(F.sum(col).over(inside), F.lit(0))
    return _with_carried(ranged, before, keys).select(*df.columns, total.alias(name))


def carry_forward(df: DataFrame, keys: Sequence[str], order: Sequence[str], col: str) -> DataFrame:
    """Replace each NULL in ``col`` by the entity's last earlier value, if it has one."""
    ranged = row_ranges(df, keys, order)
    earlier = Window.partitionBy(*keys).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*keys, "__range").orderBy("__at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = ranged.groupBy(*keys, "__range").agg(F.max_by(col, F.when(F.col(col).isNotNull(), F.col("__at"))).alias("__last"))
    before = last.select(*keys, "__range", F.last("__last", ignorenulls=True).over(earlier).alias("__before"))
    value = F.coalesce(F.last(col, ignorenulls=True).over(inside), "__before")
    return _with_carried(ranged, before, keys).select(*[value.alias(c) if c == col else c for c in df.columns])


def count_smaller(df: DataFrame, col: str, name: str) -> DataFrame:
    """Add ``name``: the number of rows whose ``col`` is strictly smaller.

    Rows are counted per distinct value and only these counts are ordered, so equal
    values get equal results and no task sees all rows.  ``col`` must not be NULL.
    """
    counts = df.groupBy(col).agg(F.count("*").alias("__rows"))
    return df.join(running_total(counts, [], [col], "__rows", name).select(col, name), col).select(*df.columns, name)
