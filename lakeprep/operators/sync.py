"""Reconciling a master table with a full snapshot, and identity numbering.

Parquet tables have no ``MERGE`` or ``DELETE``; these operators return the new
table as a DataFrame, which a job publishes as a new version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeprep.operators.filters import any_null
from lakeprep.session import cut_lineage

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def check_keys(source: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``ValueError`` if a key is NULL or repeated in ``source``.  Only a
    single offending key (if any) reaches the driver."""
    keys = list(keys)
    counts = source.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    bad = counts.filter((F.col("__n") > 1) | any_null(keys)).limit(1).collect()
    if bad:
        raise ValueError(f"source key {keys} is NULL or repeated, e.g. {bad[0].asDict()}")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], checked: bool = True) -> DataFrame:
    """Every source row, plus the target rows whose key is not in the source.
    Matched keys take all source values, NULLs included; sides never mix."""
    keys = list(keys)
    if checked:
        check_keys(source, keys)
    kept = target.join(source.select(*keys), keys, "left_anti")
    return kept.unionByName(source.select(*target.columns))


def delete_missing(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key still occurs in the source, values unchanged."""
    keys = list(keys)
    return target.join(source.select(*keys), keys, "left_semi")


def change_actions(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Label every key of either side: ``insert`` (source only), ``delete``
    (target only), ``unchanged`` (all other columns equal, NULL equal to NULL)
    or ``update``."""
    keys = list(keys)
    others = [c for c in target.columns if c not in keys]
    t = target.select(*keys, F.struct(*others).alias("__t"), F.lit(True).alias("__in_t"))
    s = source.select(*keys, F.struct(*others).alias("__s"), F.lit(True).alias("__in_s"))
    both = t.join(s, keys, "full")
    same = F.col("__t").eqNullSafe(F.col("__s"))
    action = (
        F.when(F.col("__in_t").isNull(), "insert")
        .when(F.col("__in_s").isNull(), "delete")
        .when(same, "unchanged")
        .otherwise("update")
    )
    return both.select(*keys, action.alias("action"))


def sync_snapshot(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Upsert then delete: returns (new master, per-key actions).

    After updating matched keys, inserting new ones and deleting vanished ones
    the master equals the (validated) snapshot, so the new master is the
    snapshot itself and only the action report needs a join.  An empty
    snapshot empties the master."""
    keys = list(keys)
    check_keys(source, keys)
    return source.select(*target.columns), change_actions(target, source, keys)


def assign_identity(
    df: DataFrame,
    name: str,
    order: Sequence[str],
    start: int = 1,
    step: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Number rows ``start, start + step, ...`` without gaps in ``order`` (which
    must be unique), in parallel.

    Rows are range-partitioned on ``order`` and sorted within each partition;
    ``monotonically_increasing_id`` then gives (partition, position) pairs,
    pinned by a checkpoint.  Partition sizes (one row per partition) are summed
    into offsets, which are broadcast: their size is bounded by the partition
    count, not by the data.  No step moves all rows into one task.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = (
        df.repartitionByRange(n, *[F.col(c) for c in order])
        .sortWithinPartitions(*order)
        .withColumn("__mid", F.monotonically_increasing_id())
    )
    pinned = cut_lineage(ranged).withColumns(
        {
            "__part": F.shiftright(F.col("__mid"), _POS_BITS),
            "__pos": F.col("__mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1)),
        }
    )
    sizes = pinned.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = sizes.select("__part", (F.sum("__n").over(before) - F.col("__n")).alias("__base"))
    numbered = pinned.join(F.broadcast(offsets), "__part").withColumn(
        name, (F.lit(start) + (F.col("__base") + F.col("__pos")) * F.lit(step)).cast("bigint")
    )
    return numbered.select(name, *df.columns)
