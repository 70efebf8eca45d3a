"""Ranked search of a corpus for a set of queries, by MaxScore with bounds for pairs.

Every batch of documents becomes a small index of the query terms.  Beside each term's
highest impact, the index stores what neighbouring terms of a query reach together on
one document.  Combining both gives a lower bound on what can be skipped: documents
that hold only terms whose joint bound stays under the best results so far are never
scored.  Results are exact; bounds only save work.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeprep.session import load, new_run_id, prepare, shared_dir

RESULTS = 50
# Queries are searched in blocks of this many, whose terms and results fit each task.
QUERY_BLOCK = 1_000
# Digits, letters and non-ASCII signs make terms, with A-Z in lower case.
TERM_BYTES = bytes(b if chr(b).isalnum() and b < 128 or b >= 128 else 0x20 for b in range(256)).lower()
# Long texts are split into words in stretches of about this many bytes.
_STRETCH = 1 << 20
_NO_ID = np.iinfo(np.int64).min


def terms(text: bytes | None) -> Iterator[list[bytes]]:
    """All terms of a text in UTF-8, stretch by stretch; null has none."""
    signs, at = (text or b"").translate(TERM_BYTES), 0
    while at < len(signs):
        stop = len(signs) if len(signs) - at <= _STRETCH else signs.find(b" ", at + _STRETCH)
        stop = len(signs) if stop < 0 else stop
        yield signs[at:stop].split()
        at = stop


def term_counts(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """``doc_id``, the number of all terms, and each term of ``vocabulary`` with how often it occurs.

    ``docs`` has ``doc_id`` and ``text``.  Documents without any term are left out.
    """
    known = docs.sparkSession.sparkContext.broadcast({term: i for i, term in enumerate(vocabulary)})

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value.get
        for batch in batches:
            sizes, found, owner = [], [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                size, before = 0, len(found)
                for stretch in terms(text):
                    size += len(stretch)
                    found.extend(n for n in map(number, stretch) if n is not None)
                sizes.append(size)
                owner.append(len(found) - before)
            keys = np.repeat(np.arange(len(sizes)), owner) * (len(vocabulary) + 1) + np.array(found, np.int64)
            keys, times = np.unique(keys, return_counts=True)
            ends = np.concatenate([np.zeros(1, np.int32), np.cumsum(np.bincount(keys // (len(vocabulary) + 1), minlength=len(sizes)), dtype=np.int32)])
            out = pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(sizes, pa.int64()),
                pa.ListArray.from_arrays(ends, pa.array(keys % (len(vocabulary) + 1), pa.int32())), pa.ListArray.from_arrays(ends, pa.array(times, pa.int64())),
            ], names=["doc_id", "n_terms", "terms", "times"])
            yield out.filter(pa.compute.greater(out.column("n_terms"), 0))

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(counted, "doc_id long, n_terms long, terms array<int>, times array<long>")


class Index:
    """Postings of one batch of documents: for each term its documents and their impacts."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, documents: int, total: int, pairs: list[tuple[int, int]], results: int) -> None:
        terms, times = (batch.column(name).flatten().to_numpy() for name in ("terms", "times"))
        docs = np.repeat(np.arange(batch.num_rows), batch.column("terms").value_lengths().to_numpy())
        measure = 50 + 50 * batch.column("n_terms").to_numpy() * documents // total
        impacts = weights[terms] * (1_000_000_000 * times // (1_000 * times + 20 * measure[docs]))
        order = np.argsort(terms, kind="stable")
        self.size, self.docs, self.impacts = batch.num_rows, docs[order], impacts[order]
        self.starts = np.searchsorted(terms[order], np.arange(len(weights) + 1))
        self.highest = [int(self.of(t)[1].max(initial=0)) for t in range(len(weights))]
        # For each pair, the highest joint impact, and one that enough documents reach for a full result.
        self.joint, self.reached = {}, {}
        for pair in pairs:
            both = self.intersection(*pair)
            self.joint[pair] = max(int(both.max(initial=0)), *(self.highest[t] for t in pair))
            self.reached[pair] = int(np.partition(both, -results)[-results]) if len(both) >= results else 0

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of a term in rising order, and their impacts."""
        part = slice(self.starts[term], self.starts[term + 1])
        return self.docs[part], self.impacts[part]

    def intersection(self, first: int, second: int) -> np.ndarray:
        """Joint impacts of the documents that hold both terms."""
        _, one, other = np.intersect1d(self.of(first)[0], self.of(second)[0], assume_unique=True, return_indices=True)
        return self.of(first)[1][one] + self.of(second)[1][other]

    def bounds(self, query: list[int]) -> list[int]:
        """The most that a document can score with the first 0, 1, 2, ... terms of ``query`` alone."""
        most = [0]
        for i, term in enumerate(query):
            alone = most[i] + self.highest[term]
            most.append(min(alone, most[i - 1] + self.joint[query[i - 1], term]) if i else alone)
        return most

    def search(self, query: list[int], least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may score ``least`` or more, and the scores of all that do."""
        least = max([least, 1, *(self.reached[pair] for pair in zip(query, query[1:], strict=False))])
        most = self.bounds(query)
        skipped = max(i for i, bound in enumerate(most) if bound < least)
        scores = np.zeros(self.size, np.int64)
        for term in query[skipped:]:
            docs, impacts = self.of(term)
            scores[docs] += impacts
        found = np.flatnonzero(scores)
        scores = scores[found]
        for i in range(skipped, 0, -1):
            hopeful = scores + most[i] >= least
            found, scores = found[hopeful], scores[hopeful]
            docs, impacts = self.of(query[i - 1])
            if len(found) and len(docs):
                at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
                scores = scores + np.where(docs[at] == found, impacts[at], 0)
        good = scores >= least
        return found[good], scores[good]


def _search_block(docs: DataFrame, queries: list[tuple[object, set[bytes]]], results: int, kind: str) -> DataFrame:
    """The best documents for each of ``queries``, which are ids with their terms."""
    spark = docs.sparkSession
    vocabulary = sorted(set().union(*(words for _, words in queries)))
    folder = shared_dir(spark, "lexical_search", f"run={new_run_id()}")
    term_counts(docs, vocabulary).write.parquet(folder)
    counts = spark.read.parquet(folder)
    documents, total = counts.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = dict(counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(vocabulary))], np.int64)
    # Terms by rising weight, so that common ones are skipped first.
    number = {term: i for i, term in enumerate(vocabulary)}
    wanted = [sorted((number[word] for word in words), key=lambda i: (weights[i], i)) for _, words in queries]
    pairs = sorted({pair for query in wanted for pair in zip(query, query[1:], strict=False)})
    shared = spark.sparkContext.broadcast((weights, wanted, pairs))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, wanted, pairs = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(wanted)
        for batch in batches:
            index = Index(batch, weights, documents, total, pairs, results)
            ids = pa.compute.fill_null(batch.column("doc_id"), int(_NO_ID)).to_numpy()
            for i, query in enumerate(wanted):
                known, scores = best[i]
                found, more = index.search(query, int(scores[-1]) if len(scores) == results else 0)
                if found.size:
                    known, scores = np.concatenate([known, ids[found]]), np.concatenate([scores, more])
                    order = np.lexsort((known, -scores))[:results]
                    best[i] = known[order], scores[order]
        for i, (known, scores) in enumerate(best):
            ids = pa.array(known, pa.int64(), mask=known == _NO_ID)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(known), i), pa.int32()), ids, pa.array(scores)], names=["query", "doc_id", "score"])

    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
    found = counts.mapInArrow(searched, "query int, doc_id long, score long").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= results)
    names = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(queries)], f"query int, item_id {kind}")
    return found.join(F.broadcast(names), "query").select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, results: int = RESULTS) -> DataFrame:
    """The ``results`` best documents for each row of ``queries``.

    ``docs`` has ``doc_id`` (whole numbers) and ``text``, ``queries`` ``item_id`` and
    ``text``.  Returns ``item_id``, ``rank``, ``doc_id`` and ``score``, best first and
    equal scores by ``doc_id``, null first; documents without a query term are no result.
    Null and blank texts match nothing.  Repeated documents are ranked one by one; equal
    queries are searched once.  Query rows pass through the driver in blocks of
    ``QUERY_BLOCK``, and each block reads the corpus once.
    """
    spark, kind = docs.sparkSession, queries.schema["item_id"].dataType.simpleString()
    rows = queries.select("item_id", F.col("text").cast("binary").alias("text")).distinct().toLocalIterator()
    asked = ((row["item_id"], {term for stretch in terms(row["text"]) for term in stretch}) for row in rows)
    asked = (query for query in asked if query[1])
    out = None
    while block := list(islice(asked, QUERY_BLOCK)):
        found = _search_block(docs, block, results, kind)
        out = found if out is None else out.union(found)
    return spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long") if out is None else out


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 best of all ``documents`` for each item of ``benchmark``."""
    prepare(spark)
    return search(load(spark, base_dir, "documents"), load(spark, base_dir, "benchmark"))
