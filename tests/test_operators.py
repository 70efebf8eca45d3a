"""Generic column, filter, relational and window operators on small rows."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from lakeprep.functions import clean_code, digits_to_long, full_name, line_amount, parse_date, parse_decimal_text, tokens
from lakeprep.operators.columns import cast_columns, drop_columns, keep_columns, rename_columns
from lakeprep.operators.filters import exclude_values, keep_at_least, keep_values, lookup, require_present, rows_with_nulls
from lakeprep.operators.relational import (
    count_by,
    distinct_values,
    existing,
    inner_join,
    not_exists,
    right_join,
    row_counts,
    sort_rows,
    sum_by,
    summarize,
    top_k,
    unmatched,
)
from lakeprep.operators.windows import backward_fill, forward_fill, latest_per_key


def test_columns(spark):
    df = spark.createDataFrame([("1", "x", "2.5")], "a string, b string, c string")
    assert keep_columns(df, ["c", "a"]).columns == ["c", "a"]
    assert drop_columns(df, ["b"]).columns == ["a", "c"]
    assert rename_columns(df, {"a": "id"}).columns == ["id", "b", "c"]
    typed = cast_columns(df, {"a": "int", "c": "int", "b": "int"}).first()
    assert (typed.a, typed.b, typed.c) == (1, None, None)


def test_filters(spark):
    df = spark.createDataFrame(
        [(1, "A", 0.0), (2, None, -1.0), (3, "B", float("nan")), (None, "LOD", 5.0)], "k int, s string, v double"
    )
    assert require_present(df, ["k", "s"]).count() == 2
    assert sorted(r.k for r in keep_at_least(df, "v").collect() if r.k) == [1]
    assert keep_values(df, "s", ["A", "B"]).count() == 2
    assert sorted(r.s for r in exclude_values(df, "s", ["LOD"]).collect()) == ["A", "B"]
    assert lookup(df, "k", 2).first().v == -1.0
    assert rows_with_nulls(df, ["k", "s"]).count() == 2
    empty = df.limit(0)
    assert require_present(empty, ["k"]).count() == 0 and rows_with_nulls(empty, ["k"]).count() == 0


def test_joins(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k int, x string")
    right = spark.createDataFrame([(1, "r"), (3, "s")], "k int, y string")
    assert [tuple(r) for r in inner_join(left, right, "k").collect()] == [(1, "a", "r")]
    kept = right_join(left, right, left["k"] == right["k"]).select(left["x"], right["y"]).collect()
    assert sorted(map(tuple, kept), key=repr) == sorted([("a", "r"), (None, "s")], key=repr)
    assert sorted(map(tuple, unmatched(left, right, "k").collect()), key=repr) == sorted([(2, "b"), (None, "n")], key=repr)
    assert sorted(map(tuple, not_exists(left, right, "k").collect()), key=repr) == sorted(
        map(tuple, unmatched(left, right, "k").collect()), key=repr
    )
    assert [r.k for r in existing(left, right, "k").collect()] == [1]


def test_aggregates_and_sorts(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 1, 5), "x", 2, 1.5), (dt.date(2024, 1, 9), "y", 3, 2.5), (dt.date(2024, 2, 1), "x", 1, 1.0)],
        "d date, g string, q int, p double",
    )
    s = {r.g: (r.total, r.avg, r["count"]) for r in summarize(df, ["g"], "p").collect()}
    assert s == {"x": (2.5, 1.25, 2), "y": (2.5, 2.5, 1)}
    assert {r.g: r.v for r in sum_by(df, ["g"], F.col("q") * F.col("p"), "v").collect()} == {"x": 4.0, "y": 7.5}
    by_month = {(r.y, r.m): r["count"] for r in count_by(df, {"y": F.year("d"), "m": F.month("d")}).collect()}
    assert by_month == {(2024, 1): 2, (2024, 2): 1}
    assert sorted(r.g for r in distinct_values(df, ["g"]).collect()) == ["x", "y"]
    assert [r.q for r in sort_rows(df, [F.col("q").desc()]).collect()] == [3, 2, 1]
    assert [r.q for r in top_k(df, [F.col("p").desc(), F.col("g")], 2).collect()] == [3, 2]
    counts = row_counts({"all": df, "x": df.filter("g = 'x'"), "none": df.limit(0)}).first()
    assert (counts["all"], counts["x"], counts["none"]) == (3, 2, 0)


def test_window_operators(spark):
    df = spark.createDataFrame(
        [(1, 1, None), (1, 2, 4), (1, 3, None), (2, 1, None), (2, 2, None)], "k int, t int, v int"
    )
    f = {(r.k, r.t): r.v for r in forward_fill(df, ["k"], ["t"], ["v"]).collect()}
    assert f == {(1, 1): None, (1, 2): 4, (1, 3): 4, (2, 1): None, (2, 2): None}
    b = {(r.k, r.t): r.v for r in backward_fill(forward_fill(df, ["k"], ["t"], ["v"]), ["k"], ["t"], ["v"]).collect()}
    assert b[(1, 1)] == 4 and b[(2, 2)] is None
    latest = latest_per_key(df, ["k"], [F.col("t").desc()]).collect()
    assert sorted((r.k, r.t) for r in latest) == [(1, 3), (2, 2)]
    assert latest_per_key(df.limit(0), ["k"], [F.col("t")]).count() == 0


def test_scalar_functions(spark):
    df = spark.createDataFrame(
        [(" 42 ", " pending\t", "12.50", "07-04-2024", "Ann", "Lee", 3)], "i string, s string, a string, d string, f string, l string, q int"
    )
    r = df.select(
        digits_to_long("i").alias("i"), clean_code("s").alias("s"), parse_decimal_text("a").alias("a"),
        parse_date("d").alias("d"), full_name("f", "l").alias("n"),
        line_amount(F.col("q"), F.lit(12.5).cast("decimal(10,2)")).alias("amt"), tokens(F.lit("a  b")).alias("t"),
    ).first()
    assert (r.i, r.s, r.a, r.d, r.n) == (42, "PENDING\t", 12.5, dt.date(2024, 4, 7), "Ann Lee")
    assert str(r.amt) == "37.50" and r.t == ["a", "", "b"]
    bad = spark.createDataFrame([("1.5", "1,250.00", "NaN")], "i string, a string, n string").select(
        digits_to_long("i"), parse_decimal_text("a"), parse_decimal_text("n")
    ).first()
    assert bad[0] is None and bad[1] is None and math.isnan(bad[2])
