"""Profiles of tables: nulls and exact distinct values of every column."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Longer values are told apart by a SHA-256 digest, so event texts do not travel whole.
_SHORT = 64


def _as_text(df: DataFrame, name: str) -> Column:
    """The column as text that is equal exactly for equal values."""
    column = F.col(f"`{name}`")
    if df.schema[name].dataType.simpleString() in ("double", "float"):
        column = column + F.lit(0.0)  # turns -0.0 into 0.0
    return column.cast("string")


def _shortened(text: str) -> Column:
    """Short texts as they are, longer ones as a digest; the first sign tells them apart."""
    return F.when(F.octet_length(text) > _SHORT, F.concat(F.lit("#"), F.sha2(text, 256))).otherwise(F.concat(F.lit("="), text))


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, row_count, null_count, distinct_count) for every column.

    Each table is read once: every row gives one value per column, and equal values are
    counted before they are shuffled, so neither a common value nor a wide table lands in
    one task.  Empty tables give their columns with zeros.  Text is compared exactly; NaN
    is a value.
    """
    spark = next(iter(tables.values())).sparkSession
    counted, columns = [], []
    for table, df in tables.items():
        numbers = range(len(columns), len(columns) + len(df.columns))
        columns += [(number, table, name) for number, name in zip(numbers, df.columns, strict=True)]
        values = F.array(*[F.struct(F.lit(number).alias("column"), _as_text(df, name).alias("value")) for number, name in zip(numbers, df.columns, strict=True)])
        texts = df.select(F.inline(values)).select("column", _shortened("value").alias("value"))
        counted.append(texts.groupBy("column", "value").agg(F.count("*").alias("rows")))
    totals = reduce(DataFrame.union, counted).groupBy("column").agg(
        F.sum("rows").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("rows"))).alias("null_count"), F.count("value").alias("distinct_count")
    )
    names = spark.createDataFrame(columns, "column int, table_name string, column_name string")
    figures = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("row_count", "null_count", "distinct_count")]
    return names.join(totals, "column", "left").select("table_name", "column_name", *figures)
