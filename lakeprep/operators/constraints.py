"""Declared-constraint checks run as Spark jobs: keys, required columns and
lengths, references.  Each returns a report; nothing is fixed silently."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.operators.filters import any_null


def duplicate_keys(df: DataFrame, key: Sequence[str], table_name: str) -> DataFrame:
    """Key values found on two or more rows, plus one row grouping every row whose
    key has a NULL part.  ``key_text`` joins the parts with ``|`` (NULL for the
    NULL group).  Counting is map-side combined, so a hot key costs one partial
    count per task."""
    key = list(key)
    packed = F.when(~any_null(key), F.struct(*[F.col(k) for k in key]))
    counts = df.groupBy(packed.alias("__k")).agg(F.count(F.lit(1)).alias("rows"))
    text = F.concat_ws("|", *[F.col(f"__k.{k}").cast("string") for k in key])
    return counts.filter((F.col("rows") >= 2) | F.col("__k").isNull()).select(
        F.lit(table_name).alias("table_name"),
        F.when(F.col("__k").isNotNull(), text).alias("key_text"),
        "rows",
    )


def column_violations(
    df: DataFrame,
    table_name: str,
    required: Mapping[str, int],
    optional: Mapping[str, int] | None = None,
) -> DataFrame:
    """Per checked column: NULLs in required columns and values longer than the
    column's limit (Unicode characters, spaces counted), from one aggregate."""
    optional = dict(optional or {})
    checks = [(c, n, True) for c, n in required.items()] + [(c, n, False) for c, n in optional.items()]
    aggs = []
    for c, limit, needed in checks:
        nulls = F.count_if(F.col(c).isNull()) if needed else F.lit(0).cast("bigint")
        aggs.append(nulls.alias(f"__n_{c}"))
        aggs.append(F.count_if(F.char_length(F.col(c)) > limit).alias(f"__l_{c}"))
    one_row = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.col(f"__n_{c}").alias("nulls"),
                F.col(f"__l_{c}").alias("too_long"),
            )
            for c, _, _ in checks
        ]
    )
    return one_row.select(F.inline(rows))


def orphan_rows(child: DataFrame, column: str, parent: DataFrame, parent_column: str, reference: str) -> DataFrame:
    """One row: child rows with a non-NULL reference (``checked``) and those whose
    value matches no parent row (``orphans``).  Child values are counted first, so
    a value repeated on many rows is joined once."""
    counts = child.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("__v")).agg(
        F.count(F.lit(1)).alias("__n")
    )
    parents = parent.select(F.col(parent_column).alias("__v")).distinct().withColumn("__found", F.lit(True))
    matched = counts.join(parents, "__v", "left")
    return matched.agg(
        F.lit(reference).alias("reference"),
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("checked"),
        F.coalesce(F.sum(F.when(F.col("__found").isNull(), F.col("__n"))), F.lit(0)).cast("bigint").alias("orphans"),
    )
