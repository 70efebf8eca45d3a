"""Column-level operators: naming, projection and casting."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def normalized_name(name: str) -> str:
    """Header trimmed of white space, lower-cased, inner spaces turned into ``_``."""
    return re.sub(" ", "_", name.strip().lower())


def normalize_names(df: DataFrame) -> DataFrame:
    """Rename every column to its normalized form; fail if two names collide."""
    names = [normalized_name(n) for n in df.columns]
    seen: dict[str, str] = {}
    for original, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {original!r} both normalize to {new!r}")
        seen[new] = original
    return df.toDF(*names)


def keep_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Ordered projection."""
    return df.select(*cols)


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove the named columns."""
    return df.drop(*cols)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by an old -> new mapping."""
    return df.withColumnsRenamed(dict(mapping))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns with ``try_cast``: values that do not convert become NULL."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})
