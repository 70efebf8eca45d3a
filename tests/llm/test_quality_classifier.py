"""Held-out accuracy of the quality classifier."""

import numpy as np

from lakeprep.llm import quality_classifier


def test_held_out_accuracy(spark, data_root):
    tables = f"{data_root}/sf0.1"
    scores = quality_classifier.quality_scores(spark, tables)
    assert scores.count() == spark.read.parquet(f"{tables}/documents.parquet").count()
    rows = scores.filter("held_out").join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").collect()
    good, bad = ([r["score"] for r in rows if r["quality"] == label] for label in (1, 0))
    wins = np.mean([[g > b for b in bad] for g in good])
    assert wins > 0.97
    assert np.mean([r["predicted"] == r["quality"] for r in rows]) > 0.95


def test_odd_rows_and_missing_labels(spark, odd_tables):
    rows = quality_classifier.quality_scores(spark, odd_tables).collect()
    assert len(rows) == spark.read.parquet(f"{odd_tables}/documents.parquet").count()
    assert all(0 <= r["score"] <= 1 for r in rows)
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a b a")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, text string, label int")
    assert [r["score"] for r in quality_classifier.score_quality(docs, none).collect()] == [0.5] * 3


def test_vocabulary_tells_texts_apart_when_endings_agree(spark):
    rng = np.random.default_rng(4)
    # Made up for the test: the words, and the characters before the last, differ only by label.
    spaced = [[f"{stem}{i}ing" for i in range(20)] for stem in ("spam", "fact")]
    unspaced = [list("買賣錢快"), list("山水花鳥")]
    rows = []
    for i in range(400):
        label = i % 2
        text = " ".join(rng.choice(spaced[label], 12)) if i % 4 < 2 else "".join(rng.choice(unspaced[label], 12)) + "。"
        rows.append((i, text, label))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    scores = {r["doc_id"]: r["score"] for r in quality_classifier.score_quality(docs, docs.filter("doc_id < 200")).collect()}
    assert all((scores[i] > 0.5) == (label == 1) for i, _, label in rows if i >= 200)


def test_learned_weights_equal_plain_ones():
    """Log-ratios against counting by hand, the linear model against plain subgradient steps."""
    rng = np.random.default_rng(6)
    labels = np.arange(60) % 2
    rows = [np.unique(np.concatenate([rng.integers(0, 12, 4), rng.integers(0, 6, 3) + 20 * (1 + label)])) for label in labels]
    scale = quality_classifier.log_ratios(quality_classifier.presence(rows, labels))
    good, bad = ([sum(f in row for row, label in zip(rows, labels, strict=True) if label == wanted) + 1 for f in range(60)] for wanted in (1, 0))
    rest = quality_classifier.FEATURES - 60
    expected = np.log(np.array(good) / (sum(good) + rest)) - np.log(np.array(bad) / (sum(bad) + rest))
    assert np.allclose(scale[:60], expected)

    weights, bias = quality_classifier.fit_hinge(rows, labels, scale, passes=400)
    x = np.zeros((60, 61))
    for i, row in enumerate(rows):
        x[i, row] = scale[row] / np.linalg.norm(scale[row])
    x[:, 60], signs = 1, np.where(labels, 1, -1)

    def loss(w):
        return w @ w / 2 + np.maximum(0, 1 - signs * (x @ w)).sum()

    plain = np.zeros(61)
    best = loss(plain)
    for step in range(1, 20_000):
        wrong = signs * (x @ plain) < 1
        plain -= (plain - (signs * wrong) @ x) / step
        best = min(best, loss(plain))
    assert loss(np.append(weights[:60], bias)) <= best + 1e-3


def test_sample_is_bounded(spark):
    docs = spark.createDataFrame([(i, f"a{i} b{i} c", i % 2) for i in range(300)], "doc_id long, text string, label int")
    labels, rows = quality_classifier.chosen_rows(docs, docs, 100, 10**6)
    assert len(labels) == len(rows) == 100 and set(labels.tolist()) == {0, 1}
    fewer = quality_classifier.chosen_rows(docs, docs, 100, sum(map(len, rows)) // 2)[1]
    assert 40 <= len(fewer) <= 60
    assert quality_classifier.score_quality(docs.limit(0), docs).count() == 0
