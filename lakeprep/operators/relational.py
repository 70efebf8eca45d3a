"""Joins, aggregations, sorts and top-k.

No operator here forces a join strategy: adaptive execution measures each side
at run time and broadcasts only a side that is actually small, otherwise it
keeps a shuffle join and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Keys = str | Sequence[str]


def _keys(on: Keys) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def inner_join(left: DataFrame, right: DataFrame, on: Keys | Column) -> DataFrame:
    """Equi-join keeping matched rows only."""
    return left.join(right, on if isinstance(on, Column) else _keys(on), "inner")


def right_join(left: DataFrame, right: DataFrame, cond: Column) -> DataFrame:
    """Keep every right row, with its left matches if any.  Joined on an explicit
    condition so both sides' key columns stay addressable."""
    return left.join(right, cond, "right")


def unmatched(left: DataFrame, right: DataFrame, on: Keys) -> DataFrame:
    """Left rows with no right row of the same key (``LEFT JOIN ... IS NULL``),
    planned directly as an anti join.  NULL keys never match, so they stay."""
    keys = _keys(on)
    return left.join(right.select(*keys).distinct(), keys, "left_anti")


def not_exists(left: DataFrame, right: DataFrame, on: Keys) -> DataFrame:
    """Correlated ``NOT EXISTS``: the same rows as :func:`unmatched`."""
    return unmatched(left, right, on)


def existing(left: DataFrame, right: DataFrame, on: Keys) -> DataFrame:
    """Left rows that have a right row of the same key (semi join)."""
    keys = _keys(on)
    return left.join(right.select(*keys), keys, "left_semi")


def summarize(df: DataFrame, keys: Sequence[str], value: str, prefix: str = "") -> DataFrame:
    """Sum, average and count of ``value`` per group (map-side combined)."""
    return df.groupBy(*keys).agg(
        F.sum(value).alias(f"{prefix}total"),
        F.avg(value).alias(f"{prefix}avg"),
        F.count(F.lit(1)).alias(f"{prefix}count"),
    )


def sum_by(df: DataFrame, keys: Sequence[str | Column], expr: Column, name: str) -> DataFrame:
    """Sum of an expression per group."""
    return df.groupBy(*keys).agg(F.sum(expr).alias(name))


def count_by(df: DataFrame, exprs: Mapping[str, Column], name: str = "count") -> DataFrame:
    """Row count per computed key, e.g. ``{"year": F.year(d), "month": F.month(d)}``."""
    return df.groupBy(*[e.alias(k) for k, e in exprs.items()]).agg(F.count(F.lit(1)).alias(name))


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of the named columns."""
    return df.select(*cols).distinct()


def sort_rows(df: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    """Global sort (range-partitioned, so it stays parallel)."""
    return df.orderBy(*by)


def top_k(df: DataFrame, by: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``by``; ``by`` should end in a unique tie-breaker.
    Planned as ``TakeOrderedAndProject``: each task keeps only its best ``k``."""
    return df.orderBy(*by).limit(k)


def row_counts(stages: Mapping[str, DataFrame]) -> DataFrame:
    """One row with the row count of each named stage, each a scalar subquery."""
    first = next(iter(stages.values()))
    carrier = first.sparkSession.range(1)
    return carrier.select(
        *[df.select(F.count(F.lit(1))).scalar().alias(name) for name, df in stages.items()]
    )
