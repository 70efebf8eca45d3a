"""Streaming jobs: results equal the batch jobs, also across a stop and restart."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lakeprep.operators.text import to_lines, word_counts
from lakeprep.plans import orders
from lakeprep.plans.orders import RAW_COLUMNS
from lakeprep.streaming import orders as stream_orders
from lakeprep.streaming import words as stream_words
from lakeprep.streaming.sinks import schema_of
from lakeprep.streaming.tables import KeyedTable


def _land(df, folder, parts):
    pos = df.withColumn("__pos", F.monotonically_increasing_id())
    pos.repartitionByRange(parts, "__pos").sortWithinPartitions("__pos").drop("__pos").write.parquet(folder)


def _split(df, fraction_id):
    """First and second part of a table in stored order."""
    pos = df.withColumn("__pos", F.monotonically_increasing_id())
    cut = pos.approxQuantile("__pos", [fraction_id], 0.0)[0]
    return pos.filter(F.col("__pos") <= cut).drop("__pos"), pos.filter(F.col("__pos") > cut).drop("__pos")


def _bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_clean_orders_stream_survives_restart(spark, tables, scratch):
    raw = spark.read.parquet(f"{tables}/raw_orders.parquet").select(*RAW_COLUMNS)
    first, second = _split(raw, 0.5)
    _land(first, f"{scratch}/landing/a", 3)
    ckpt, out = f"{scratch}/ckpt", f"{scratch}/out"
    stream_orders.run_clean_orders(spark, f"{scratch}/landing", ckpt, out, files_per_batch=1)
    _land(second, f"{scratch}/landing/b", 3)
    got = stream_orders.run_clean_orders(spark, f"{scratch}/landing", ckpt, out, files_per_batch=2)
    assert _bag(got) == _bag(orders.clean_orders(raw))
    table = stream_orders.clean_orders_table(spark, out).current()
    assert table.count() == table.select("order_id").distinct().count() == got.count()


def test_keyed_table_rewrites_touched_buckets_only(spark, scratch):
    schema = schema_of("id bigint, v bigint")
    table = KeyedTable(spark, f"{scratch}/t", schema, "id", buckets=8)
    assert table.current().count() == 0

    def largest(rows):
        return rows.groupBy("id").agg(F.max("v").alias("v"))

    batches = [[(i, 0) for i in range(100)], [(7, 5)], [], [(7, 3), (200, 1)]]
    for number, rows in enumerate(batches):
        for _ in range(2):  # a batch may run again
            table.upsert(spark.createDataFrame(rows, schema), number, largest)
    assert dict(map(tuple, table.current().collect())) == {i: 0 for i in range(100)} | {7: 5, 200: 1}
    assert sum(batch == 1 for batch in table.places(1).values()) == 1 and table.places(2) == table.places(1)
    with pytest.raises(AnalysisException):  # the stream's history is lost
        KeyedTable(spark, f"{scratch}/other", schema, "id").upsert(spark.createDataFrame([(1, 1)], schema), 4, largest)


def test_monthly_stream_retracts_replaced_versions(spark, scratch):
    # Made-up rows: order 1 moves from April to May in a later file; order 2 is late.
    # Order 4 first has an amount beyond all numbers.
    rows_a = [("1", "01-04-2024", "7", "COMPLETE", "10"), ("3", "02-04-2024", "8", "COMPLETE", "5"), ("4", "01-04-2024", "8", "COMPLETE", "1e999")]
    rows_b = [("1", "03-05-2024", "7", "COMPLETE", "12"), ("2", "01-03-2024", None, "CLOSED", "1"), ("4", "03-04-2024", "8", "COMPLETE", "2")]
    schema = ", ".join(f"`{c}` string" for c in RAW_COLUMNS)
    spark.createDataFrame(rows_a, schema).coalesce(1).write.parquet(f"{scratch}/landing/a")
    ckpt, out = f"{scratch}/ckpt", f"{scratch}/out"
    stream_orders.run_monthly_revenue(spark, f"{scratch}/landing", ckpt, out)
    spark.createDataFrame(rows_b, schema).coalesce(1).write.parquet(f"{scratch}/landing/b")
    got = _bag(stream_orders.run_monthly_revenue(spark, f"{scratch}/landing", ckpt, out))
    raw = spark.createDataFrame(rows_a + rows_b, schema)
    assert got == _bag(orders.monthly_summary(orders.clean_orders(raw)))
    assert [r[:2] for r in got] == [(2024, 3), (2024, 4), (2024, 5)]


def test_word_count_stream_survives_restart(spark, tables, scratch):
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    first, second = _split(docs, 0.3)
    _land(first, f"{scratch}/landing/a", 2)
    ckpt, out = f"{scratch}/ckpt", f"{scratch}/out"
    stream_words.run_word_count(spark, f"{scratch}/landing", docs.schema, ckpt, out)
    _land(second, f"{scratch}/landing/b", 2)
    got = stream_words.run_word_count(spark, f"{scratch}/landing", docs.schema, ckpt, out)
    assert _bag(got) == _bag(word_counts(to_lines(docs)))
