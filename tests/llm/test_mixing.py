"""Source targets by repeated resharing, and the sampled totals."""

import random
from collections import defaultdict

import pytest

from lakeprep.llm import mixing, text

SCHEMA = "doc_id long, text string, source string, copies string"


def reshared(sizes, weights=(1, 2, 3), most=3):
    """Fix every source above its limit and share again, until none is."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    fixed, total = {}, sum(sizes.values())
    while True:
        open_ = [s for s in order if s not in fixed]
        left = total - sum(fixed.values())
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = [s for s in open_ if share[s] > most * sizes[s]]
        if not over:
            return fixed | share
        fixed |= {s: most * sizes[s] for s in over}


@pytest.mark.parametrize("seed", range(3))
def test_targets_and_taken_words(spark, seed):
    rng = random.Random(seed)
    rows = [(i, " ".join("w" * rng.randint(1, 40)).strip(), rng.choice(["a", "b", "b", "b", "b", "é", "Z", None]), "own") for i in range(600)]
    rows += [(1000, None, "a", None), (1001, "", "only empty", None), (3, "same id", "a", None), (3, "same id", "a", None), (None, "x y", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    sizes, largest, rows_of = defaultdict(int), defaultdict(int), defaultdict(int)
    for _, text, source, _ in rows:
        n = len((text or "").split())
        sizes[source] += n
        largest[source] = max(largest[source], n)
        rows_of[source] += 1
    targets = reshared(sizes)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    taken, times = defaultdict(int), defaultdict(int)
    for doc_id, text, source, _ in mixed.collect():
        taken[source] += len((text or "").split())
        times[doc_id, text, source] += 1
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 2 * largest[source]
    assert times[3, "same id", "a"] % 2 == 0 and max(times.values()) <= 6
    again = mixing.mix_documents(docs.repartition(7)).collect()
    assert sorted(map(str, again)) == sorted(map(str, mixed.collect()))


def test_empty_table(spark):
    assert mixing.mix_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_words_are_counted_as_they_are_split(spark):
    odd = ["", " ", "\n\t", "x", " x ", "a  b\nc", "é\u00a0ü 😀 $1", "w" * 100_000, "a " * 50_000, None]
    rows = spark.createDataFrame([(t,) for t in odd], "t string")
    assert rows.filter(text.word_count(rows.t) != text.F.size(text.words(rows.t))).isEmpty()
    assert rows.filter(text.word_count(rows.t).isNull()).isEmpty()
