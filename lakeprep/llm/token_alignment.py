"""Alignment of the tokens of two vocabularies.

Both tokenizers cut the same bytes.  The shorter list of token ends searches the longer
one in doubling and then halving steps; where both end, the text falls into groups, and
the differences of ranks give the tokens of either side in a group.  Tokens of a group
are linked, and every linked pair of ids is rated by the number of documents with it.

Documents are worked on in blocks that remember their distinct pairs, so corpus-wide
counts travel once for each block instead of once for each document.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeprep.llm.token_counts import PIECES, byte_signs
from lakeprep.session import load, new_run_id, prepare, shared_dir

BYTE_LEVEL, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Texts are aligned together up to this many characters, which bounds the arrays made from them.
TOGETHER = 1 << 20
# A block ends after this many pairs of its documents.
BLOCK_PAIRS = 1 << 23
# In larger groups, repeated ids are counted before they are paired.
WIDE = 1 << 12
# The fast encoder can't split longer texts safely: endless white space exceeds its stack.
LONG_TEXT = 500_000
# Pairs of a block travel in rows of this many.
_ROW = 1 << 13


class Side(NamedTuple):
    """Tokens of one vocabulary for several texts: ids, tokens of each text, and byte ends over all texts."""

    ids: np.ndarray
    counts: np.ndarray
    ends: np.ndarray


class Links(NamedTuple):
    """Distinct pairs of each text, ordered by text: text number, pair of ids and how often it is linked."""

    texts: np.ndarray
    pairs: np.ndarray
    times: np.ndarray


def gallop(targets: np.ndarray, ends: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Index of the first of the rising ``ends`` that is not below each target.

    Searches start at ``at`` and move away in doubling steps until they enclose their
    target, then halve the range.  The last end must not be below any target.
    """
    ends, low, high = np.concatenate([np.full(1, -1, ends.dtype), ends]), at + 1, at + 1
    beyond, step = np.flatnonzero(ends[low] >= targets), 1
    high = high.copy()
    while beyond.size:
        high[beyond] = low[beyond]
        low[beyond] = np.maximum(low[beyond] - step, 0)
        beyond, step = beyond[ends[low[beyond]] >= targets[beyond]], 2 * step
    short, step = np.flatnonzero(ends[high] < targets), 1
    while short.size:
        low[short] = high[short]
        high[short] = np.minimum(high[short] + step, len(ends) - 1)
        short, step = short[ends[high[short]] < targets[short]], 2 * step
    wide = np.flatnonzero(high - low > 1)
    while wide.size:
        middle = (low[wide] + high[wide]) >> 1
        below = ends[middle] < targets[wide]
        low[wide[below]], high[wide[~below]] = middle[below], middle[~below]
        wide = wide[high[wide] - low[wide] > 1]
    return high - 1


def common_ends(left: Side, right: Side) -> tuple[np.ndarray, np.ndarray]:
    """For each token of either side, whether a token of the other side ends with it."""
    closes = np.zeros(len(left.ids), bool), np.zeros(len(right.ids), bool)
    sides = (left, right)
    for short, drives in ((0, left.counts <= right.counts), (1, left.counts > right.counts)):
        mine, other = sides[short], sides[1 - short]
        text = np.repeat(np.arange(len(drives)), np.where(drives, mine.counts, 0))
        if not text.size:
            continue
        first, other_first = np.cumsum(mine.counts) - mine.counts, np.cumsum(other.counts) - other.counts
        chosen = np.flatnonzero(np.repeat(drives, mine.counts))
        # A token's share of its text is a good place to start in the longer list.
        start = other_first[text] + (chosen - first[text]) * other.counts[text] // mine.counts[text]
        found = gallop(mine.ends[chosen], other.ends, start)
        equal = other.ends[found] == mine.ends[chosen]
        closes[short][chosen[equal]] = True
        closes[1 - short][found[equal]] = True
    return closes


class Aligner:
    """Aligns texts under a byte-level BPE definition and a piece model."""

    def __init__(self, definition: str, model: bytes) -> None:
        parsed, signs = json.loads(definition), byte_signs()
        special = {token["content"] for token in parsed["added_tokens"]}
        entries = {bytes(signs[sign] for sign in entry): number for entry, number in parsed["model"]["vocab"].items() if entry not in special}
        merges = [entry if isinstance(entry, str) else " ".join(entry) for entry in parsed["model"]["merges"]]
        if any(parsed["model"]["vocab"][pair.replace(" ", "")] != 256 + rank for rank, pair in enumerate(merges)):
            raise ValueError("entries must be numbered in the order of their merges")
        self.fast = tiktoken.Encoding("first", pat_str=PIECES.pattern, mergeable_ranks=entries, special_tokens={})
        self.slow = Tokenizer.from_str(definition)
        self.slow.encode_special_tokens = True
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        numbers = range(self.pieces.get_piece_size())
        self.piece_bytes = [
            bytes([int(self.pieces.id_to_piece(i)[3:5], 16)]) if self.pieces.is_byte(i) else self.pieces.id_to_piece(i).replace("▁", " ").encode()
            for i in numbers
        ]
        self.sizes = np.zeros(max(entries.values()) + 1, np.int64), np.array([len(piece) for piece in self.piece_bytes])
        for entry, number in entries.items():
            self.sizes[0][number] = len(entry)
        self.other = len(self.piece_bytes)
        # Each id with the sign that follows it: within a side, and at the end of its group.
        self.written = [f"{i}{sign}" for count, signs in ((len(self.sizes[0]), ",|"), (self.other, ",;")) for sign in signs for i in range(count)]

    def encode(self, texts: list[str | None]) -> tuple[Side, Side]:
        """Tokens of every text after a space; none where a side does not give back the text's bytes."""
        first, second = [], self.pieces.encode([text or "" for text in texts], num_threads=1)
        for i, text in enumerate(texts):
            whole = f" {text}"
            if not text or b"".join(map(self.piece_bytes.__getitem__, second[i])) != whole.encode():
                first.append([])
                second[i] = []
            else:
                first.append(self.fast.encode_ordinary(whole) if len(text) <= LONG_TEXT else self.slow.encode(whole, add_special_tokens=False).ids)
        sides = []
        for lists, sizes in zip((first, second), self.sizes, strict=True):
            counts = np.fromiter(map(len, lists), np.int64, len(lists))
            ids = np.concatenate([np.array(ids, np.int64) for ids in lists]) if lists else np.zeros(0, np.int64)
            sides.append(Side(ids, counts, np.cumsum(sizes[ids])))
        return sides[0], sides[1]

    def groups_text(self, left: Side, right: Side, closes: tuple[np.ndarray, np.ndarray]) -> list[str]:
        """Groups of each text as ``a1,a2|b1;a3|b2,b3``."""
        # Within a group, tokens of the right side follow those of the left one.
        before = [np.cumsum(ends) - ends for ends in closes]
        sums = [np.concatenate([np.zeros(1, np.int64), np.flatnonzero(ends) + 1]) for ends in closes]
        codes = np.zeros(len(left.ids) + len(right.ids), np.int64)
        size = len(self.sizes[0])
        codes[np.arange(len(left.ids)) + sums[1][before[0]]] = left.ids + closes[0] * size
        codes[np.arange(len(right.ids)) + sums[0][before[1] + 1]] = right.ids + 2 * size + closes[1] * self.other
        signs, stops = list(map(self.written.__getitem__, codes.tolist())), np.cumsum(left.counts + right.counts).tolist()
        return ["".join(signs[at:stop])[:-1] for at, stop in zip([0, *stops], stops, strict=False)]

    def link(self, left: Side, right: Side, closes: tuple[np.ndarray, np.ndarray]) -> tuple[Links, np.ndarray]:
        """Distinct linked pairs of each text, and the text of each group."""
        last = [np.flatnonzero(ends) for ends in closes]
        a_count, b_count = (np.diff(ends, prepend=-1) for ends in last)
        a_first, b_first = last[0] + 1 - a_count, last[1] + 1 - b_count
        text = np.searchsorted(np.cumsum(left.counts), last[0], "right")
        many = a_count * b_count > WIDE
        size = np.where(many, 0, a_count * b_count)
        group = np.repeat(np.arange(len(size)), size)
        within = np.arange(len(group)) - (np.cumsum(size) - size)[group]
        a = left.ids[a_first[group] + within // b_count[group]]
        b = right.ids[b_first[group] + within % b_count[group]]
        keys, times = [(text[group] * len(self.sizes[0]) + a) * self.other + b], [np.ones(len(group), np.int64)]
        for g in np.flatnonzero(many).tolist():
            a, a_times = np.unique(left.ids[a_first[g] : last[0][g] + 1], return_counts=True)
            b, b_times = np.unique(right.ids[b_first[g] : last[1][g] + 1], return_counts=True)
            keys.append(((text[g] * len(self.sizes[0]) + a[:, None]) * self.other + b).ravel())
            times.append((a_times[:, None] * b_times).ravel())
        key = np.concatenate(keys)
        if many.any():
            order = np.argsort(key, kind="stable")
            key, weight = key[order], np.concatenate(times)[order]
        else:
            key, weight = np.sort(key), None
        new = np.flatnonzero(np.diff(key, prepend=-1))
        total = np.diff(new, append=len(key)) if weight is None else np.add.reduceat(weight, new)
        pairs = len(self.sizes[0]) * self.other
        return Links(key[new] // pairs, key[new] % pairs, total), text


class Block:
    """Numbers the distinct pairs of a block in the order they come up, and counts their documents."""

    def __init__(self, number: int) -> None:
        self.number, self.seen = number, 0
        self.known, self.places, self.docs = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, pairs: np.ndarray) -> np.ndarray:
        """Numbers of ``pairs``, each of which stands for one document."""
        self.seen += len(pairs)
        at = np.searchsorted(self.known, pairs)
        new = np.unique(pairs[self.known[np.minimum(at, len(self.known) - 1)] != pairs]) if len(self.known) else np.unique(pairs)
        if new.size:
            into = np.searchsorted(self.known, new)
            self.places = np.insert(self.places, into, np.arange(len(self.known), len(self.known) + len(new)))
            self.known = np.insert(self.known, into, new)
            at = np.searchsorted(self.known, pairs)
        places = self.places[at]
        docs = np.bincount(places, minlength=len(self.known))
        docs[: len(self.docs)] += self.docs
        self.docs = docs
        return places

    def rows(self) -> Iterator[dict[str, list]]:
        """The block's pairs and their numbers of documents, in the order of their places."""
        pairs = self.known[np.argsort(self.places)]
        for at in range(0, len(pairs), _ROW):
            yield {"block": [self.number], "first": [at], "pairs": [pairs[at : at + _ROW]], "docs": [self.docs[at : at + _ROW]]}


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """``values`` cut into lists of ``counts`` items."""
    return pa.ListArray.from_arrays(np.concatenate([np.zeros(1, np.int32), np.cumsum(counts, dtype=np.int32)]), pa.array(values, pa.int32()))


def _pieces(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``TOGETHER`` bytes; a longer text stands alone."""
    sizes, at, total = pa.compute.fill_null(pa.compute.binary_length(texts), 0).to_pylist(), 0, 0
    for i, size in enumerate(sizes):
        if i > at and total + size > TOGETHER:
            yield at, i
            at, total = i, 0
        total += size
    if at < len(sizes):
        yield at, len(sizes)


def align_tokens(docs: DataFrame, byte_level: str, piece_model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Align the tokens of every text under the vocabulary files ``byte_level`` and ``piece_model``.

    Returns ``key``, the numbers of tokens, groups and links (``n_a``, ``n_b``,
    ``n_groups``, ``n_links``), ``groups`` as text (``a1,a2|b1;a3|b2,b3``) and what
    ``rate_links`` needs: the links of each row, and rows without a ``key`` of their own
    that list the pairs of a block.  Special strings count as plain text.  Texts that
    are null, empty or not given back byte by byte have no tokens.  Rows may repeat, and
    ``key`` may be null.  The files have a fixed size of a few MB and are sent to the
    workers once.
    """
    context = docs.sparkSession.sparkContext
    with open(byte_level, encoding="utf-8") as definition, open(piece_model, "rb") as model:
        files = context.broadcast((definition.read(), model.read()))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, block long, places array<int>, times array<int>, first int, pairs array<long>, docs array<int>"

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, part, fields = Aligner(*files.value), TaskContext.get().partitionId() << 32, None
        block = Block(part)
        for batch in batches:
            if fields is None:
                fields = pa.schema([
                    ("key", batch.schema.field("key").type), *[(name, pa.int64()) for name in ("n_a", "n_b", "n_groups", "n_links")], ("groups", pa.string()),
                    ("block", pa.int64()), ("places", pa.list_(pa.int32())), ("times", pa.list_(pa.int32())), ("first", pa.int32()), ("pairs", pa.list_(pa.int64())), ("docs", pa.list_(pa.int32())),
                ])

            def filled(rows: int, columns: dict, fields: pa.Schema = fields) -> pa.RecordBatch:
                return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(rows, f.type) for f in fields], schema=fields)

            for at, stop in _pieces(batch.column("text")):
                texts = batch.column("text").slice(at, stop - at).to_pylist()
                left, right = aligner.encode(texts)
                closes = common_ends(left, right)
                links, group_text = aligner.link(left, right, closes)
                found = np.bincount(links.texts, minlength=len(texts))
                yield filled(len(texts), {
                    "key": batch.column("key").slice(at, stop - at), "n_a": left.counts, "n_b": right.counts, "n_groups": np.bincount(group_text, minlength=len(texts)),
                    "n_links": np.bincount(links.texts, links.times, len(texts)).astype(np.int64), "groups": aligner.groups_text(left, right, closes),
                    "block": np.full(len(texts), block.number), "places": _lists(block.add(links.pairs), found), "times": _lists(links.times, found),
                })
                if block.seen >= BLOCK_PAIRS:
                    yield from (filled(1, row) for row in block.rows())
                    block = Block(block.number + 1)
        if block.seen:
            yield from (filled(1, row) for row in block.rows())

    return rows.mapInArrow(aligned, schema)


def rate_links(aligned: DataFrame, pairs_per_id: int) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to the rows of ``align_tokens``, stored in a table.

    A pair's count is the number of documents that link it.  ``count_sum`` adds up the
    counts of a document's links; ``n_best`` is the number of links whose count is the
    highest of their left id, ties included.  ``pairs_per_id`` is the size of the
    right vocabulary, by which pairs are numbered.
    """
    listed = aligned.filter("pairs is not null").select("block", "first", F.posexplode(F.arrays_zip("pairs", "docs")).alias("at", "pair"))
    listed = listed.select("block", (F.col("first") + F.col("at")).alias("place"), F.col("pair.pairs").alias("pair"), F.col("pair.docs").alias("docs"))
    counts = listed.groupBy("pair").agg(F.sum("docs").alias("count"))
    highest = F.max("count").over(Window.partitionBy(F.expr(f"pair div {pairs_per_id}")))
    counts = counts.select("pair", "count", (F.col("count") == highest).alias("best"))
    values = listed.select("block", "place", "pair").join(counts, "pair").select(F.col("block").alias("of_block"), "place", "count", "best")

    texts = aligned.filter("pairs is null").drop("first", "pairs", "docs")
    added = [c for c in texts.columns if c not in ("block", "places", "times")]

    def rated(rows: pa.Table, values: pa.Table) -> pa.Table:
        place = values.column("place").to_numpy()
        count, best = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
        count[place], best[place] = values.column("count").to_numpy(), values.column("best").to_numpy()
        out = rows.select(added)
        sums: dict[str, list[np.ndarray]] = {"n_best": [], "count_sum": []}
        for batch in rows.select(["places", "times"]).to_batches():
            places, times = batch.column("places"), batch.column("times").flatten().to_numpy()
            ends = np.concatenate([np.zeros(1, np.int64), np.cumsum(places.value_lengths().to_numpy())])
            at = places.flatten().to_numpy()
            for name, value in (("n_best", best), ("count_sum", count)):
                total = np.concatenate([np.zeros(1, np.int64), np.cumsum(value[at] * times)])
                sums[name].append(total[ends[1:]] - total[ends[:-1]])
        for name, parts in sums.items():
            out = out.append_column(name, pa.array(np.concatenate(parts)))
        return out

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.select(added).schema) + ", n_best long, count_sum long"
    return texts.groupBy("block").cogroup(values.groupBy("of_block")).applyInArrow(rated, schema)


def document_alignments(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Alignment figures of every row of ``documents``, with a digest of its groups.

    ``folder`` holds the vocabulary files; it defaults to ``$TOKENIZER_DIR``.  Texts are
    tokenized once: their links are stored below the shared folder, then rated.
    """
    prepare(spark)
    folder = folder or os.environ["TOKENIZER_DIR"]
    model = os.path.join(folder, PIECE_MODEL)
    aligned = align_tokens(load(spark, base_dir, "documents"), os.path.join(folder, BYTE_LEVEL), model)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    stored = shared_dir(spark, "token_alignment", f"run={new_run_id()}")
    aligned.select(*[digest if c == "groups" else c for c in aligned.columns]).write.parquet(stored)
    size = sentencepiece.SentencePieceProcessor(model_file=model).get_piece_size()
    rated = rate_links(spark.read.parquet(stored), size)
    return rated.select(F.col("key").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
