"""Per-entity ordered operators: latest row, gap filling, run collapsing, first occurrences.

Where an aggregate can express the result (latest row, first occurrence) it is
used instead of a window: aggregates combine map-side, so an entity holding a
large share of all rows never lands whole in one task.  Gap filling and run
collapsing need row order; they run per (entity, chunk) window partitions and
carry values across chunks through a small per-chunk summary, which splits a
hot entity into many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeprep.operators.ranges import row_ranges


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Keep one row per key: the first under ``order`` (give descending columns for
    "latest").  ``order`` must end in enough tie-breakers to make it repeatable.

    Planned as ``row_number() == 1``, which Spark turns into a partial
    ``WindowGroupLimit`` before the shuffle and a final one after it, so at most
    one row per key per map task is shuffled.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def first_row_by(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Per key, the values of ``cols`` on the row that is smallest in ``order``
    (all ascending), as a map-side-combinable ``min`` over a struct."""
    packed = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"__v_{c}") for c in cols]))
    out = df.groupBy(*keys).agg(packed.alias("__first"))
    return out.select(*keys, *[F.col(f"__first.__v_{c}").alias(c) for c in cols])


def last_row_by(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Per key, the values of ``cols`` on the row that is largest in ``order``."""
    packed = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"__v_{c}") for c in cols]))
    out = df.groupBy(*keys).agg(packed.alias("__last"))
    return out.select(*keys, *[F.col(f"__last.__v_{c}").alias(c) for c in cols])


def first_occurrences(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], col: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Order-preserving distinct: per entity and distinct value of ``col`` (NULL is
    one value), the first row carrying it; ``carry`` columns come from that row."""
    first = first_row_by(df, [*keys, col], order, [*order, *carry])
    return first.select(*keys, col, *order, *[c for c in carry if c not in order])


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def fill_gaps(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    cols: Sequence[str],
    chunk: Column | None = None,
    backward: bool = True,
) -> DataFrame:
    """Fill each NULL in ``cols`` from the entity's nearest earlier non-NULL value,
    else (with ``backward``) the nearest later one; an entity with no value
    keeps NULL.  Non-NULL values never change (``ROWS`` frames over a unique
    ``order``).  Entity keys must not be NULL.

    ``chunk`` is a column that is non-decreasing along ``order`` within an
    entity.  Rows are windowed per (entity, chunk), so a hot entity is spread
    over many tasks; :func:`fill_gaps_in_ranges` samples such chunks from the
    rows.  For entities with several chunks, each chunk's first and last
    non-NULL values form a small summary, whose values are carried across
    chunks by a window per entity and joined back on (entity, chunk).  The whole plan is one SQL statement, analyzed
    once however many columns are filled.
    """
    cols = list(cols)
    data = df.withColumn("__chunk", chunk if chunk is not None else F.lit(0))
    part = ", ".join([*map(_q, keys), "__chunk"])
    by_keys = ", ".join(map(_q, keys))
    asc = ", ".join(_q(o) for o in order)
    desc = ", ".join(_q(o) + " DESC" for o in order)
    running = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    before = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    idx = list(enumerate(cols))
    fwd = ", ".join(f"last({_q(c)}, true) OVER (PARTITION BY {part} ORDER BY {asc} {running}) AS __f{i}" for i, c in idx)
    bwd = ", ".join(
        f"last({_q(c)}, true) OVER (PARTITION BY {part} ORDER BY {desc} {running}) AS __b{i}"
        if backward else f"CAST(NULL AS {data.schema[c].dataType.simpleString()}) AS __b{i}"
        for i, c in idx
    )
    local = f"SELECT *, {fwd}, {bwd} FROM {{data}}"
    if chunk is None:
        out = ", ".join(
            f"coalesce(l.{_q(c)}, l.__f{cols.index(c)}, l.__b{cols.index(c)}) AS {_q(c)}" if c in cols else f"l.{_q(c)}"
            for c in df.columns
        )
        return df.sparkSession.sql(f"SELECT {out} FROM ({local}) l", data=data)
    at = asc if len(order) == 1 else f"struct({asc})"
    own = " AND ".join(f"d.{_q(k)} = s.{_q(k)}" for k in keys)
    summary = ", ".join(
        [f"max_by({_q(c)}, {at}) FILTER (WHERE {_q(c)} IS NOT NULL) AS __cl{i}" for i, c in idx]
        + [f"min_by({_q(c)}, {at}) FILTER (WHERE {_q(c)} IS NOT NULL) AS __cf{i}" for i, c in idx]
    )
    carried = ", ".join(
        [f"last(__cl{i}, true) OVER (PARTITION BY {by_keys} ORDER BY __chunk {before}) AS __fi{i}" for i, _ in idx]
        + [f"last(__cf{i}, true) OVER (PARTITION BY {by_keys} ORDER BY __chunk DESC {before}) AS __bi{i}" for i, _ in idx]
    )
    out = ", ".join(
        f"coalesce(l.{_q(c)}, l.__f{j}, c.__fi{j}, l.__b{j}, c.__bi{j}) AS {_q(c)}" if c in cols else f"l.{_q(c)}"
        for c in df.columns
        for j in [cols.index(c) if c in cols else -1]
    )
    on = " AND ".join([*(f"l.{_q(k)} = c.{_q(k)}" for k in keys), "l.__chunk = c.__chunk"])
    sql = f"""
    WITH local AS ({local}),
    spanning AS (SELECT {by_keys} FROM {{data}} GROUP BY {by_keys} HAVING min(__chunk) < max(__chunk)),
    summary AS (SELECT {part}, {summary} FROM {{data}} d LEFT SEMI JOIN spanning s ON {own} GROUP BY {part}),
    carried AS (SELECT {part}, {carried} FROM summary)
    SELECT {out} FROM local l LEFT JOIN carried c ON {on}
    """
    return df.sparkSession.sql(sql, data=data)


def fill_gaps_in_ranges(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """:func:`fill_gaps` over ranges of rows, so an entity of any size and any dates
    spreads over many tasks."""
    ranged = row_ranges(df, keys, order)
    return fill_gaps(ranged, keys, ["__at"], cols, chunk=F.col("__range")).select(*df.columns)


def collapse_runs_in_ranges(df: DataFrame, keys: Sequence[str], order: Sequence[str], col: str) -> DataFrame:
    """:func:`collapse_runs` over ranges of rows."""
    ranged = row_ranges(df, keys, order)
    return collapse_runs(ranged, keys, ["__at"], col, chunk=F.col("__range")).select(*df.columns)


def forward_fill(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str] | None = None
) -> DataFrame:
    """Carry each column's last non-NULL value forward within an entity (leading
    gaps stay NULL)."""
    cols = list(cols) if cols is not None else [c for c in df.columns if c not in (*keys, *order)]
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols})


def backward_fill(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str] | None = None
) -> DataFrame:
    """Fill each NULL from the next non-NULL value within an entity (the order is
    reversed so the frame stays a running one)."""
    cols = list(cols) if cols is not None else [c for c in df.columns if c not in (*keys, *order)]
    w = (
        Window.partitionBy(*keys)
        .orderBy(*[F.col(o).desc() for o in order])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols})


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    col: str,
    chunk: Column | None = None,
) -> DataFrame:
    """Keep an entity's first row and every row whose ``col`` differs from the row
    just before it (NULL equals NULL and differs from any value).  Entity keys
    must not be NULL.

    With ``chunk`` (non-decreasing along ``order``) rows are compared inside
    (entity, chunk) window partitions; the first row of a chunk is compared
    with the last row of the entity's previous chunk, taken from a summary of
    one row per chunk.  The plan is one SQL statement.
    """
    data = df.withColumn("__chunk", chunk if chunk is not None else F.lit(0))
    part = ", ".join([*map(_q, keys), "__chunk"])
    by_keys = ", ".join(map(_q, keys))
    asc = ", ".join(_q(o) for o in order)
    desc = ", ".join(_q(o) + " DESC" for o in order)
    c = _q(col)
    on = " AND ".join([*(f"l.{_q(k)} = p.{_q(k)}" for k in keys), "l.__chunk = p.__chunk"])
    out = ", ".join(f"l.{_q(x)}" for x in df.columns)
    sql = f"""
    WITH local AS (
      SELECT *, lag({c}) OVER (PARTITION BY {part} ORDER BY {asc}) AS __prev,
             row_number() OVER (PARTITION BY {part} ORDER BY {asc}) AS __pos,
             row_number() OVER (PARTITION BY {part} ORDER BY {desc}) = 1 AS __last
      FROM {{data}}),
    chunk_last AS (SELECT {part}, named_struct('v', {c}) AS __lv FROM local WHERE __last),
    previous AS (
      SELECT {part}, lag(__lv) OVER (PARTITION BY {by_keys} ORDER BY __chunk) AS __chunk_prev FROM chunk_last)
    SELECT {out} FROM local l LEFT JOIN previous p ON {on}
    WHERE CASE WHEN l.__pos = 1 THEN p.__chunk_prev IS NULL OR NOT (l.{c} <=> p.__chunk_prev.v)
               ELSE NOT (l.{c} <=> l.__prev) END
    """
    return df.sparkSession.sql(sql, data=data)
