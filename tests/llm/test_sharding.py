"""Slots, their map and its edits."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lakeprep.llm import sharding

SCHEMA = "doc_id long, text string, size string, shard string"


def made(rng, size=2_000):
    rows = [(i, "x" * rng.randint(0, 300) + str(i % (size * 9 // 20)), None, "own") for i in range(size)]
    # One text fills a third of the table, others a good part of a shard; some ids and texts are missing.
    copies = {"copied text" * 20: size // 2, "half a shard" * 10: size // 12, "another part" * 9: size // 14, "a short one": size // 3}
    rows += [(10_000 * n + i, text, None, None) for n, (text, count) in enumerate(copies.items(), 1) for i in range(count)]
    return rows + [(None, None, None, None), (None, None, None, None), (5, "", None, None)]


@pytest.mark.parametrize("size", [200, 1_000, 2_000])
def test_shards_hold_equal_bytes_and_keep_copies_together(spark, size):
    rows = made(random.Random(size), size)
    sharded = sharding.shard_documents(spark.createDataFrame(rows, SCHEMA), 8).collect()
    assert len(sharded) == len(rows)
    load, places, weight = Counter(), defaultdict(set), Counter()
    for row in sharded:
        load[row["shard"]] += len(row["text"] or "") + 8
        weight[row["text"]] += len(row["text"] or "") + 8
        places[row["text"]].add(row["shard"])
    assert set(load) == set(range(8)) and max(load.values()) < 1.05 * min(load.values())
    split = {text for text, found in places.items() if len(found) > 1}
    assert split == {text for text, total in weight.items() if 8 * total > weight.total()} == {"copied text" * 20}


def test_rebalancing_moves_few_slots(spark):
    sizes = spark.range(4096).select(F.col("id").cast("int").alias("virtual_slot"), (100 + F.col("id") % 7).alias("bytes"))
    first = sharding.slot_map(sizes, 10).cache()
    grown = sharding.slot_map(sizes, 11, previous=first)
    both = first.join(grown.select("slot", F.col("shard").alias("new"), F.col("version").alias("next")), "slot").collect()
    moved = [row for row in both if row["shard"] != row["new"]]
    assert {row["version"] for row in both} == {1} and {row["next"] for row in both} == {2}
    assert len(both) == 4096 and 0 < len(moved) < 1.3 * 4096 / 11 and sum(row["new"] == 10 for row in moved) > 0.9 * 4096 / 11 * 0.9


def test_grown_corpus_edits_the_stored_map(spark, tmp_path):
    rng, maps = random.Random(2), str(tmp_path / "maps")
    rows = [(i, f"{i} " + "x" * rng.randint(0, 300), None, None) for i in range(8_000)]
    first, grown = ({r["doc_id"]: r["shard"] for r in sharding.shard_documents(spark.createDataFrame(part, SCHEMA), 8, maps=maps).collect()} for part in (rows[:7_500], rows))
    assert sum(grown[i] != shard for i, shard in first.items()) < 0.2 * len(first)
    assert {r["version"] for r in spark.read.parquet(maps).select("version").distinct().collect()} == {1, 2}
    assert sharding.latest_map(spark, maps).agg(F.min("version"), F.count("*")).first() == (2, 4096)


def test_report_numbers_rows_without_gaps(spark, odd_tables):
    places = defaultdict(list)
    for row in sharding.shard_report(spark, odd_tables).collect():
        places[row["shard"]].append(row["slot"])
    assert all(sorted(found) == list(range(len(found))) for found in places.values())


def test_empty_table(spark):
    assert sharding.shard_documents(spark.createDataFrame([], SCHEMA)).count() == 0
