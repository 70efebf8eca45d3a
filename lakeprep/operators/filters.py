"""Row filters. All are plain predicates, so Catalyst pushes them into scans."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def require_present(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows with a NULL in any named column."""
    return df.na.drop(subset=list(cols))


def keep_at_least(df: DataFrame, col: str, low: float = 0) -> DataFrame:
    """Keep rows whose value is at least ``low`` (``low`` itself stays) and not NaN."""
    c = F.col(col)
    return df.filter((c >= F.lit(low)) & ~F.isnan(c))


def keep_values(df: DataFrame, col: str, allowed: Iterable[object]) -> DataFrame:
    """Allow-list filter."""
    return df.filter(F.col(col).isin(list(allowed)))


def exclude_values(df: DataFrame, col: str, denied: Iterable[object]) -> DataFrame:
    """Deny-list filter; NULL values are dropped as well."""
    return df.filter(~F.col(col).isin(list(denied)))


def lookup(df: DataFrame, key: str, value: object) -> DataFrame:
    """Rows whose ``key`` equals ``value`` (pushed down to the scan)."""
    return df.filter(F.col(key) == F.lit(value))


def any_null(cols: Iterable[str]) -> Column:
    """True when any of the named columns is NULL."""
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def rows_with_nulls(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Rows where at least one named column is NULL."""
    return df.filter(any_null(list(cols)))
