"""Frequent items against exact counts."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from lakeprep.operators.sketches import frequent_items
from lakeprep.operators.text import frequent_tokens


@pytest.mark.parametrize("error", [0.0005, 0.004])
def test_frequent_items_hold_their_bounds(spark, error):
    """Far more distinct values than a sketch has room for; one value has a third of all rows."""
    rng = random.Random(1)
    values = [f"v{int(rng.paretovariate(0.4)) % 10**9}" for _ in range(60_000)] + ["hot"] * 30_000 + [""] * 900
    rng.shuffle(values)
    exact, rows, share = Counter(values), len(values), 0.008
    df = spark.createDataFrame([(v,) for v in values], "v string").repartition(12)
    found = {row["v"]: row["count"] for row in frequent_items(df, "v", share, error).collect()}
    assert "hot" in found and "" in found
    assert all(v in found for v, n in exact.items() if n > (share + error) * rows)
    assert all(abs(n - exact[v]) <= error * rows and exact[v] > (share - error) * rows for v, n in found.items())


def test_frequent_tokens_of_documents(spark, tables):
    lines = spark.read.parquet(f"{tables}/documents.parquet").selectExpr("explode(split(text, '\n')) as value")
    exact = Counter(word for row in lines.collect() for word in row["value"].split(" "))
    found = {row["word"]: row["count"] for row in frequent_tokens(lines).collect()}
    total = exact.total()
    assert all(word in found for word, n in exact.items() if n > 0.001 * total)
    assert all(exact[word] > 0.0005 * total and abs(n - exact[word]) <= 0.0001 * total for word, n in found.items())


def test_no_rows(spark):
    assert frequent_items(spark.createDataFrame([], "v string"), "v", 0.1, 0.01).count() == 0
