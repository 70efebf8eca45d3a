"""Compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    return con


def assert_matches(df, sql: str, tables_dir: str) -> None:
    """Same columns and the same multiset of rows (floats to 6 decimals)."""
    rel = duck(tables_dir).sql(sql)
    expected = rel.fetchall()
    got = df.collect()
    assert df.columns == rel.columns
    g, x = bag(got), bag(expected)
    assert g == x, f"spark-only {list((g - x).items())[:3]} duckdb-only {list((x - g).items())[:3]}"
