"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from lakeprep.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans({chr(b): chr(b + 32) for b in range(65, 91)})


def terms(text):
    return [term.translate(UPPER) for term in TERM.findall(text or "")]


def brute(docs, queries, results):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    counted = [(doc_id, found) for doc_id, found in counted if found]
    documents, total = len(counted), sum(found.total() for _, found in counted)
    holding = Counter(term for _, found in counted for term in found)
    for item, text in set(queries):
        scored = []
        for doc_id, found in counted:
            measure = 100 - 50 + (50 * found.total() * documents) // total
            score = sum(
                math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1))) * (1_000_000_000 * found[t] // (1000 * found[t] + 20 * measure))
                for t in set(terms(text)) if t in found
            )
            if score > 0:
                scored.append((-score, doc_id is not None, doc_id or 0, doc_id))
        for rank, (score, _, _, doc_id) in enumerate(sorted(scored)[:results], 1):
            yield item, rank, doc_id, -score


def made(seed):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)] + ["É", "é", "Größe", "中文", "W1", "12", "x_y", "ſ"]
    odds = [1 / (i + 1) for i in range(len(words))]

    def text(length):
        return rng.choice([" ", ", ", "\n", "_"]).join(rng.choices(words, odds, k=length))

    docs = [(i, text(rng.choice([1, 5, 40, 200]))) for i in range(700)]
    docs += [(1000 + i, docs[3][1]) for i in range(90)]  # many equal scores
    docs += [(2000, None), (2001, ""), (2002, "..!"), (None, docs[5][1]), docs[7], (2003, text(30_000))]
    rng.shuffle(docs)
    queries = [(i, text(rng.choice([1, 3, 30]))) for i in range(25)] + [(100, None), (101, "--"), (102, "unknown"), (103, docs[3][1] or "w1"), (1, "w7 W7 w7"), (104, "w0")]
    return docs, queries + queries[:2]


@pytest.mark.parametrize(("block", "rows"), [(1000, 10_000), (7, 60)])
def test_results_equal_brute_force(spark, monkeypatch, block, rows):
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK", block)
    monkeypatch.setattr(lexical_search, "_STRETCH", 500)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)
    docs, queries = made(block)
    try:
        found = lexical_search.search(
            spark.createDataFrame([(*row, 1) for row in docs], "doc_id long, text string, score int"), spark.createDataFrame(queries, "item_id long, text string")
        )
        assert found.columns == ["item_id", "rank", "doc_id", "score"]
        assert Counter(map(tuple, found.collect())) == Counter(brute(docs, queries, lexical_search.RESULTS))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_empty_tables(spark):
    docs, queries = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(docs.limit(0), queries).count() == 0
    assert lexical_search.search(docs, queries.limit(0)).count() == 0


def test_pair_bounds_skip_more_than_single_ones(spark):
    """Two terms that never meet on one document bound each other."""
    docs = spark.createDataFrame([(i, "a x" if i % 2 else "b y") for i in range(200)], "doc_id long, text string")
    counts = lexical_search.term_counts(docs, [b"a", b"b"]).toArrow().combine_chunks().to_batches()[0]
    index = lexical_search.Index(counts, lexical_search.np.array([700, 700]), 200, 400, [(0, 1)], 50)
    assert index.bounds([0, 1])[2] == index.highest[0] < index.highest[0] + index.highest[1]
