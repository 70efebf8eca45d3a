"""Learned document quality: naive Bayes features in a linear support vector machine.

A text is the set of its words, pairs of neighbouring words and word endings, and of the
characters and character pairs of scripts that may be written without spaces, all hashed
into a fixed number of features.  Each feature is scaled by the log-ratio of its frequencies
in good and bad documents.  Dual coordinate descent then fits a linear model with hinge
loss, and a logistic curve turns margins into scores.  All of it is learned from a bounded
sample of labelled rows, so no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.llm.hashing import scrambled, small_batches, stretches, text_bytes, word_hashes, word_places
from lakeprep.session import cut_lineage, load, prepare

FEATURES = 1 << 20
# The model learns from this many labelled rows at most, and from fewer if these have more features.
SAMPLE, SAMPLE_FEATURES = 20_000, 40_000_000
COST, PASSES, SEED = 1.0, 12, 7
ACCEPTED = 0.3
# Stands for a word that repeats the one before it.
_AGAIN = np.uint64(1)


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each text and their bounds.

    Words and pairs of neighbouring words count in lower case, the last three bytes of
    a word as written.  Null and blank texts have no features.
    """
    data, ends = text_bytes(texts)
    places, shapes, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
    owners, grams = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for at, stop in stretches(data, ends):
        starts, stops = word_places(data, ends, at, stop)
        places.append(starts)
        hashes.append(word_hashes(data, starts, stops, at, stop))
        last = [np.where(stops - i > starts, data[np.maximum(stops - 1 - i, 0)], 0).astype(np.uint64) << np.uint64(8 * i) for i in range(3)]
        shapes.append(last[0] + last[1] + last[2] + np.uint64(2))
        where, gram = _character_grams(data, at, stop)
        owners.append(np.searchsorted(ends, where, "right") - 1)
        grams.append(gram)
    word, shape, bounds = np.concatenate(hashes), np.concatenate(shapes), np.searchsorted(np.concatenate(places), ends)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    again = 1 + np.flatnonzero(owner[1:] == owner[:-1])
    pair = scrambled(word[again - 1]) + word[again]
    shape[again[word[again] == word[again - 1]]] = _AGAIN
    feature = scrambled(np.concatenate([word, pair, shape, *grams])) % np.uint64(FEATURES)
    both = np.unique(np.concatenate([owner, owner[again], owner, *owners]) * FEATURES + feature.astype(np.int64))
    return both % FEATURES, np.searchsorted(both, np.arange(len(texts) + 1) * FEATURES)


def _character_grams(data: np.ndarray, at: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and codes of characters of three or four bytes, and of pairs of such neighbours."""
    first = np.flatnonzero(data[at:stop] >= 0xE0) + at
    length = np.where(data[first] >= 0xF0, 4, 3)
    code = sum(np.where(i < length, data[np.minimum(first + i, stop - 1)], 0).astype(np.uint64) << np.uint64(8 * i) for i in range(4))
    near = np.flatnonzero(first[1:] == first[:-1] + length[:-1])
    return np.concatenate([first, first[near]]), np.concatenate([code + np.uint64(1 << 40), scrambled(code[near]) + code[near + 1]])


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        features, bounds = text_features(batch.column("text"))
        lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(features.astype(np.int32)))
        yield pa.RecordBatch.from_arrays([batch.column("at"), batch.column("label"), lists], names=["at", "label", "features"])


def log_ratios(counts: np.ndarray) -> np.ndarray:
    """Log of each feature's share among good documents over its share among bad ones."""
    smooth = counts + 1.0
    shares = smooth / smooth.sum(axis=0)
    return np.log(shares[:, 1] / shares[:, 0])


def fit_hinge(rows: list[np.ndarray], labels: np.ndarray, scale: np.ndarray, cost: float = COST, passes: int = PASSES) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear model with hinge loss, by dual coordinate descent.

    Each row is a set of features, scaled and brought to unit length, with a
    constant beside them.  The two labels weigh the same in total.
    """
    rng, signs = np.random.default_rng(SEED), np.where(labels > 0, 1.0, -1.0)
    share = np.array([max((signs < 0).mean(), 1e-9), max((signs > 0).mean(), 1e-9)])
    limits = cost / (2 * share[(signs > 0).astype(int)])
    # Scaled rows are made when needed, as all of them together would fill the driver.
    norms = np.array([max(np.linalg.norm(scale[row]), 1e-9) for row in rows])
    weights, bias, dual = np.zeros(FEATURES), 0.0, np.zeros(len(rows))
    squares = np.array([(np.linalg.norm(scale[row]) / norm) ** 2 + 1.0 for row, norm in zip(rows, norms)])
    for _ in range(passes):
        for i in rng.permutation(len(rows)):
            value = scale[rows[i]] / norms[i]
            gradient = signs[i] * (weights[rows[i]] @ value + bias) - 1
            moved = min(max(dual[i] - gradient / squares[i], 0.0), limits[i])
            if step := (moved - dual[i]) * signs[i]:
                weights[rows[i]] += step * value
                bias += step
                dual[i] = moved
    return weights, bias


def fit_curve(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margins to the chance of a good label."""
    x, theta = np.column_stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        bend = (x * (chance * (1 - chance))[:, None]).T @ x + 1e-3 * np.eye(2)
        theta -= np.linalg.solve(bend, x.T @ (chance - labels) + 1e-3 * theta)
    return max(theta[0], 1e-3), theta[1]


def chosen_rows(docs: DataFrame, labels: DataFrame, sample: int, most: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Labels and features of a bounded sample, chosen by a hash of the ids.

    At most ``sample`` labelled ids are sent to the documents, so texts stay where they
    are; of these, the driver gets as many as have ``most`` features together.
    """
    known = labels.filter("label in (0, 1) and doc_id is not null").select("doc_id", F.col("label").cast("long").alias("label"), F.xxhash64("doc_id").alias("at"))
    few = F.broadcast(known.orderBy("at", "doc_id", "label").limit(sample))
    featured = cut_lineage(docs.select("doc_id", "text").join(few, "doc_id").select("at", "label", "text").mapInArrow(_featured, "at long, label long, features array<int>"))
    sizes = featured.select("at", F.size("features").alias("size")).orderBy("at").limit(sample).toArrow()
    fitting = np.cumsum(sizes["size"].to_numpy()) <= most
    if not fitting.any():
        return np.zeros(0, np.int64), []
    found = featured.filter(F.col("at") <= int(sizes["at"].to_numpy()[fitting][-1])).toArrow()
    return found["label"].to_numpy(), [row for part in found["features"].chunks for row in np.split(part.flatten().to_numpy(), np.cumsum(part.value_lengths().to_numpy())[:-1])]


def presence(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """In how many rows of each label every feature occurs."""
    counts = np.zeros((FEATURES, 2))
    for row, label in zip(rows, labels, strict=True):
        counts[row, label] += 1
    return counts


def score_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Add to ``doc_id`` of every row of ``docs`` the ``score`` that its text is good.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1); the model learns from at most
    ``sample`` of its rows.  Null and empty texts have no features and get the score of
    an undecided text.  Without both labels every score is 0.5.
    """
    spark = docs.sparkSession
    labels, rows = chosen_rows(docs, labels, sample, SAMPLE_FEATURES)
    if len(set(labels.tolist())) < 2:
        return docs.select("doc_id", F.lit(0.5).alias("score"))
    scale = log_ratios(presence(rows, labels))
    weights, bias = fit_hinge(rows, labels, scale)
    margins = np.array([weights[row] @ scale[row] / max(np.linalg.norm(scale[row]), 1e-9) + bias for row in rows])
    slope, offset = fit_curve(margins, labels)
    model = spark.sparkContext.broadcast((weights * scale, scale**2))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pull, square = model.value
        for batch in small_batches(batches):
            features, bounds = text_features(batch.column("text"))
            sums = [np.diff(np.concatenate([[0.0], np.cumsum(values[features])])[bounds]) for values in (pull, square)]
            margin = sums[0] / np.sqrt(np.maximum(sums[1], 1e-18)) + bias
            score = 1 / (1 + np.exp(-np.clip(slope * margin + offset, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """One in five documents, by their id, that the model never learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every row of ``documents``, learned from ``labels``."""
    prepare(spark)
    docs = load(spark, base_dir, "documents").select("doc_id", "text")
    labels = load(spark, base_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    scores = score_quality(docs, labels.filter(~held_out(F.col("doc_id"))))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
