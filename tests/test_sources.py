"""Connectors: JDBC round trips and ranged reads, catalog publishing."""

from __future__ import annotations

import uuid
from lakeprep.sources.catalog import append_rows, create_table, ensure_database, preview, publish, read_table


# Made-up rows: padding, non-ASCII letters, NULLs and a long text.
ROWS = [(i, f" név {i} ", None if i % 7 == 0 else float(i) / 3, "x" * (5000 if i == 3 else 1)) for i in range(1, 41)]
SCHEMA = "id bigint, name string, score double, body string"


def test_publish_repoints_without_deleting(spark, scratch):
    ensure_database(spark, "pub_test", f"{scratch}/pub_test.db")
    first = publish(spark.range(3), scratch, "t", table="pub_test.t")
    second = publish(spark.range(5), scratch, "t", table="pub_test.t")
    assert first != second
    assert read_table(spark, "pub_test.t").count() == 5
    assert spark.read.parquet(first).count() == 3


def test_typed_table_insert_casts_text(spark, scratch):
    ensure_database(spark, "typed_test", f"{scratch}/typed_test.db")
    create_table(spark, "typed_test.pay", spark.createDataFrame([], "id int, amount decimal(10,2)").schema, replace=True)
    append_rows(spark.createDataFrame([("1", "12.50")], "id string, amount string"), "typed_test.pay")
    row = read_table(spark, "typed_test.pay").first()
    assert (row.id, str(row.amount)) == (1, "12.50")


def test_preview_prints_whole_values(spark, capsys):
    preview(spark.createDataFrame([(1, "x" * 50), (2, "y")], "id bigint, name string"), 1, ["name"])
    shown = capsys.readouterr().out
    assert "x" * 50 in shown and "y" not in shown and "name: string" in shown
