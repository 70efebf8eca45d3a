"""Token counts of byte-level BPE vocabularies, without encoding.

A piece of text starts as one symbol per byte.  A heap yields the adjacent pair of
lowest rank, a linked list joins it, and every merge lowers the count by one, so the
number of tokens is the number of bytes minus the merges.  Counts of recent words
are remembered in each Python worker.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.llm.text import packed, unpacked
from lakeprep.session import load, prepare

TOKENIZER = "byte_bpe_50k.json"
CONTEXT = 512

# The split of byte-level BPE: English contractions, then letters, digits or other
# signs with the space before them, then white space.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
REMEMBERED = 1 << 19
# Marks a part whose white space belongs together with its neighbour's.
_TANGLED = 1 << 50
# Symbols take this many bits; the last one marks the right half of a merged pair.
_BITS = 24
_GONE = (1 << _BITS) - 1


def byte_signs() -> dict[str, int]:
    """The printable sign that vocabulary files write for each byte.

    Bytes that print in Latin-1 stand for themselves; the others take the code
    points from 256 on, in order.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenCounter:
    """Counts the tokens of texts under one vocabulary file."""

    def __init__(self, definition: str) -> None:
        found = json.loads(definition)
        splitter, model = found["pre_tokenizer"] or {}, found["model"]
        plain = splitter.get("type") == "ByteLevel" and splitter.get("use_regex") and not splitter.get("add_prefix_space")
        if model["type"] != "BPE" or not plain or found["normalizer"]:
            raise ValueError("only byte-level BPE vocabularies without a normalizer are supported")
        special = [t["content"] for t in found["added_tokens"]]
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in found["added_tokens"]):
            raise ValueError("added tokens that take in their surroundings are not supported")
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        signs = byte_signs()
        symbols: dict[str, int] = dict(signs)
        # Rank of each pair of symbols, and the symbol that each rank makes.
        self.ranks: dict[int, int] = {}
        self.made: list[int] = []
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.made.append(symbols.setdefault(left + right, 256 + rank))
            self.ranks.setdefault(symbols[left] << _BITS | symbols[right], rank)
        self.pieces: dict[str, int] = {}
        self.parts: dict[str, int] = {}

    def piece(self, text: str) -> int:
        """Tokens of one piece of the split."""
        symbols = list(text.encode())
        end, rank_of, made = len(symbols), self.ranks.get, self.made
        # Heap items order by rank, then by place; a place is the left symbol's index.
        heap = [rank << 32 | i for i in range(end - 1) if (rank := rank_of(symbols[i] << _BITS | symbols[i + 1])) is not None]
        if not heap:
            return end
        heapify(heap)
        after, before = list(range(1, end + 1)), list(range(-1, end))
        count = end
        while heap:
            item = heappop(heap)
            at, rank = item & 0xFFFFFFFF, item >> 32
            right = after[at]
            # Either symbol may have been merged since this pair was pushed.
            if right >= end or rank_of(symbols[at] << _BITS | symbols[right]) != rank:
                continue
            joined = symbols[at] = made[rank]
            symbols[right] = _GONE
            count -= 1
            follower, previous = after[right], before[at]
            after[at] = follower
            before[follower] = at
            if follower < end and (rank := rank_of(joined << _BITS | symbols[follower])) is not None:
                heappush(heap, rank << 32 | at)
            if previous >= 0 and (rank := rank_of(symbols[previous] << _BITS | joined)) is not None:
                heappush(heap, rank << 32 | previous)
        return count

    def split_and_count(self, text: str) -> int:
        """Tokens of a text without special strings, piece by piece."""
        total, known = 0, self.pieces
        for piece in PIECES.findall(text):
            count = known.get(piece)
            if count is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                count = known[piece] = self.piece(piece)
            total += count
        return total

    def part(self, part: str) -> int:
        """Tokens of ``part`` after a space, if the split breaks before that space."""
        if not part or part[0].isspace() or part[-1].isspace():
            return _TANGLED
        if len(self.parts) >= REMEMBERED:
            self.parts.clear()
        count = self.parts[part] = self.split_and_count(" " + part)
        return count

    def plain(self, text: str) -> int:
        """Tokens of a text without special strings."""
        if not text:
            return 0
        # The split always breaks before a single space, so parts between spaces
        # can be counted alone; texts with runs of white space at a space go whole.
        first, *rest = text.split(" ")
        if not first or first[-1].isspace():
            return self.split_and_count(text)
        counts = list(map(self.parts.get, rest))
        if None in counts:
            counts = [self.part(part) if count is None else count for part, count in zip(rest, counts, strict=True)]
        total = sum(counts)
        return self.split_and_count(text) if total >= _TANGLED else total + self.split_and_count(first)

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; each special string in it is one token."""
        if not text:
            return 0
        if self.special is None or not (found := len(self.special.findall(text))):
            return self.plain(text)
        return found + sum(map(self.plain, self.special.split(text)))


def token_count(spark: SparkSession, path: str) -> Column | object:
    """A function of a text column that counts tokens under the file at ``path``.

    The file is read where the job starts and sent to the workers once; it has a
    fixed size of a few MB.
    """
    with open(path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(definition.value)
        for texts in batches:
            yield pd.Series([counter.count(text) for text in texts], dtype="int64")

    return counted


def count_tokens(docs: DataFrame, path: str, limit: int = CONTEXT, text: str = "text") -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit``; null texts have no tokens."""
    value, count = F.col("row")[text], token_count(docs.sparkSession, path)
    counted = packed(docs).withColumns({"n_bytes": F.coalesce(F.octet_length(value), F.lit(0)).cast("long"), "n_tokens": count(value)})
    return unpacked(counted.withColumn("over_limit", F.col("n_tokens") > limit), "n_bytes", "n_tokens", "over_limit")


def document_tokens(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Token counts of every row of ``documents``.

    ``folder`` holds the vocabulary files; it defaults to ``$TOKENIZER_DIR``.
    """
    prepare(spark)
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)
    counted = count_tokens(load(spark, base_dir, "documents").select("doc_id", "text"), path)
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")
