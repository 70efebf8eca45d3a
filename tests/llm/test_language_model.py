"""Scores against plain counts, and the model's total probability."""

import itertools
import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeprep.llm import language_model


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def test_base_scores_and_counts(spark, odd_tables):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{odd_tables}/documents.parquet").collect()}
    counts = Counter()
    for row in spark.read.parquet(f"{odd_tables}/documents.parquet").collect():
        if zlib.crc32(str(row["doc_id"]).encode()) % 5 != 1:
            counts.update(tokens(row["text"]))
    total, floor = sum(counts.values()), sum(counts.values()) + 0.5 * (len(counts) + 1)
    rows = language_model.language_scores(spark, odd_tables).collect()
    assert len(rows) == spark.read.parquet(f"{odd_tables}/documents.parquet").count()
    for row in rows:
        own = tokens(texts[row["doc_id"]])
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[t] + 0.5) / floor) for t in own))
    unseen = [r for r in rows if r["held_out"]]
    assert sum(r["score"] for r in unseen) > sum(r["base_score"] for r in unseen)


def test_chances_add_up_to_one(spark):
    """All texts together have the whole chance, with one word for all that were never seen."""
    learned = [(i, text) for i, text in enumerate(["a", "", "A a", None, "a b"] * 3)]
    texts = [" ".join(words) for n in range(9) for words in itertools.product(["a", "b", "zz"], repeat=n)]
    docs = spark.createDataFrame([*learned, *[(100 + i, text) for i, text in enumerate(texts)], (None, "b")], "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in language_model.score_texts(docs, F.coalesce(F.col("doc_id") < 100, F.lit(False))).collect()}
    assert scores[None] == pytest.approx(scores[100 + texts.index("b")])
    assert 0.97 < sum(10 ** scores[100 + i] for i in range(len(texts))) < 1 + 1e-9


@pytest.mark.parametrize(("known", "bucket"), [(1_000_000, 4_000_000), (2_500, 3_000)])
def test_word_order_matters(spark, monkeypatch, known, bucket):
    """Made-up words with equal endings are likelier in the order that was learned."""
    monkeypatch.setattr(language_model, "KNOWN", known)
    monkeypatch.setattr(language_model, "BUCKET", bucket)
    rng = random.Random(1)
    names = [f"w{i}ing" for i in range(1_000)]
    learned = [(i, " ".join(names[(i * 37 + k) % 1_000] for k in range(50))) for i in range(400)]
    ordered = [(1_000 + i, " ".join(names[i * 40 : i * 40 + 30])) for i in range(20)]
    mixed = [(2_000 + i, " ".join(rng.sample(text.split(), 30))) for i, (_, text) in enumerate(ordered)]
    scores = {r["doc_id"]: r["score"] for r in language_model.score_texts(spark.createDataFrame(learned + ordered + mixed, "doc_id long, text string"), F.col("doc_id") < 1_000).collect()}
    assert all(scores[1_000 + i] > scores[2_000 + i] + 20 for i in range(20))


def test_rare_words_keep_their_contexts(spark, monkeypatch):
    """Made-up texts have the same scores however many words and pairs are sent to every task."""
    rng = random.Random(2)
    phrases = [" ".join(f"w{int(rng.paretovariate(0.6)) % 5_000}" for _ in range(6)) for _ in range(1_500)]
    docs = spark.createDataFrame([(i, " ".join(rng.choices(phrases, k=10))) for i in range(400)], "doc_id long, text string")
    found = []
    for known, bucket in ((1_000_000, 4_000_000), (500, 5_000)):
        monkeypatch.setattr(language_model, "KNOWN", known)
        monkeypatch.setattr(language_model, "BUCKET", bucket)
        rows = language_model.score_texts(docs, F.col("doc_id") % 2 == 0).collect()
        found.append({r["doc_id"]: (r["n_tokens"], r["n_known"], r["base_score"], r["score"]) for r in rows})
    for doc_id, (size, known, base, score) in found[0].items():
        assert found[1][doc_id][:2] == (size, known)
        assert found[1][doc_id][2] == pytest.approx(base)
        assert found[1][doc_id][3] == pytest.approx(score, abs=0.05 * size)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert language_model.score_texts(docs, F.lit(True)).count() == 0
