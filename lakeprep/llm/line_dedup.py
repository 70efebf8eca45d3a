"""Removing passages of whole lines that repeat across documents.

Texts are compared in chunks and in runs.  Where a chunk ends depends only on the lines
around its end: a rolling hash over the hashes of neighbouring lines picks the places.
Chunks find short repeats, but may miss a passage or its edges.  Runs are the shortest
stretches of over ``RUN_WORDS`` words from every line on and up to every line, so they
cover every line of any longer passage that repeats, whatever stands around it.  Repeats
are found by hash and confirmed by their bytes; the first one stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.llm.text import bind, packed, unpacked, word_count
from lakeprep.session import cut_lineage, load, prepare

# Mean distance of chosen ends in lines.
SPACING = 3
# A line of so many characters, about fifty words, is a chunk of its own.
LONG_LINE = 240
# Every repeated passage of more words goes.
RUN_WORDS = 50


def line_chunks(text: Column) -> Column:
    """Chunks of a text: ``start`` and ``end`` line (exclusive) and ``chunk``, their text.

    Only chunks of several lines, or of one long line, are listed.
    """

    def chunks(lines: Column) -> Column:
        def ends(marks: Column) -> Column:
            def is_end(mark: Column, i: Column) -> Column:
                after = F.get(marks, i + 1)
                chosen = F.pmod(F.xxhash64(F.get(marks, i - 1)["hash"], mark["hash"]), F.lit(SPACING)) == 0
                return after.isNull() | mark["long"] | after["long"] | chosen

            return F.filter(F.transform(marks, lambda mark, i: F.when(is_end(mark, i), i + 1)), lambda end: end.isNotNull())

        def cut(stops: Column) -> Column:
            spans = F.transform(stops, lambda end, i: F.struct(F.coalesce(F.get(stops, i - 1), F.lit(0)).alias("start"), end.alias("end")))
            texts = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.array_join(F.slice(lines, s["start"] + 1, s["end"] - s["start"]), "\n").alias("chunk")))
            return F.filter(texts, lambda s: ((s["end"] - s["start"] > 1) & (F.trim(s["chunk"]) != "")) | (F.length(s["chunk"]) >= LONG_LINE))

        marks = F.transform(lines, lambda line: F.struct(F.xxhash64(line).alias("hash"), (F.length(line) >= LONG_LINE).alias("long")))
        return bind(bind(marks, ends), cut)

    return bind(F.split(F.coalesce(text, F.lit("")), "\n"), chunks)


def line_runs(text: Column) -> Column:
    """``start`` and ``end`` line (exclusive) of the shortest runs of over ``RUN_WORDS`` words.

    One run begins at every line with words and one ends there, as far as the text reaches.
    """
    lines = F.split(F.coalesce(text, F.lit("")), "\n")

    def runs(owner: Column) -> Column:
        def joined(first: Column, last: Column) -> Column:
            # One number for both lines, as sets of numbers are fast.
            return F.shiftleft(first.cast("long"), 32) + last

        onward = F.transform(owner, lambda line, i: F.when(~line.eqNullSafe(F.get(owner, i - 1)), joined(line, F.get(owner, i + RUN_WORDS))))
        back = F.transform(owner, lambda line, i: F.when(~line.eqNullSafe(F.get(owner, i + 1)), joined(F.get(owner, i - RUN_WORDS), line)))
        return F.transform(F.array_compact(F.array_union(onward, back)), lambda run: F.struct(F.shiftright(run, 32).cast("int").alias("start"), (run.bitwiseAND(F.lit(0xFFFFFFFF)) + 1).cast("int").alias("end")))

    # The line of every word.
    return bind(F.flatten(F.transform(lines, lambda line, i: F.array_repeat(i, word_count(line).cast("int")))), runs)


def passages(text: Column) -> Column:
    """Chunks and runs of a text: ``start`` and ``end`` line (exclusive) and ``hash``."""
    spans = F.concat(F.transform(line_chunks(text), lambda c: F.struct(c["start"].alias("start"), c["end"].alias("end"))), line_runs(text))

    def hashed(lines: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.xxhash64(F.slice(lines, s["start"] + 1, s["end"] - s["start"])).alias("hash")))

    return bind(F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.xxhash64(line)), hashed)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages to remove: ``doc_id``, ``text_key`` and the list ``repeats``.

    Each repeat has ``spans`` of lines and the lines ``source`` of the first occurrence,
    which belong to the lines from ``low`` on.  The occurrence with the smallest
    document id and line is the first.  Rows that are equal in id and text count as one
    document.
    """
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    places = keyed.select("doc_id", "text_key", F.explode(passages(F.col("text"))).alias("at")).select("doc_id", "text_key", "at.*")
    place = F.xxhash64("doc_id", "text_key", "start")
    often = places.groupBy("hash").agg(F.min(place).alias("one"), F.max(place).alias("other")).filter("one != other").select("hash")
    suspects = cut_lineage(places.join(often, "hash"))
    first = suspects.groupBy("hash").agg(F.min(F.struct("doc_id", "text_key", "start", "end")).alias("first"))
    same = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    # Where a passage overlaps its own first occurrence, that one stays whole.
    again = suspects.join(first, "hash").select(
        "doc_id", "text_key", F.col("first.doc_id").alias("first_id"), F.col("first.text_key").alias("first_key"), (F.col("first.start") - F.col("start")).alias("shift"),
        F.when(same, F.greatest("start", "first.end")).otherwise(F.col("start")).alias("start"), "end",
    ).filter("start < end")
    claims = again.groupBy("doc_id", "text_key", "first_id", "first_key", "shift").agg(F.collect_set(F.struct("start", "end")).alias("spans"), F.min("start").alias("low"), F.max("end").alias("high"))
    origin = keyed.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "text")
    sourced = claims.join(origin, F.col("first_id").eqNullSafe(F.col("_id")) & (F.col("first_key") == F.col("_key")))
    source = F.slice(F.split("text", "\n"), F.col("low") + F.col("shift") + 1, F.col("high") - F.col("low"))
    return sourced.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("low", source.alias("source"), "spans")).alias("repeats"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and ``n_lines`` and ``n_removed``.

    A text whose passages all repeat becomes empty; null texts stay null and have no
    lines.  Every row stays.
    """
    value = F.col("row")["text"]
    repeats = repeated_passages(docs.select("doc_id", "text")).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "repeats")
    rows = packed(docs).join(repeats, F.col("row")["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(value) == F.col("_key")), "left")
    lines = F.split(value, "\n")

    def kept(own: Column) -> Column:
        def equal(repeat: Column, s: Column) -> Column:
            length = s["end"] - s["start"]
            return F.slice(own, s["start"] + 1, length) == F.slice(repeat["source"], s["start"] - repeat["low"] + 1, length)

        spans = F.flatten(F.transform("repeats", lambda repeat: F.filter(repeat["spans"], lambda s: equal(repeat, s))))
        gone = F.flatten(F.transform(spans, lambda s: F.sequence(s["start"], s["end"] - 1)))
        return F.transform(F.array_except(F.sequence(F.lit(0), F.size(own) - 1), gone), lambda i: F.get(own, i))

    left = rows.withColumn("left", F.when(F.col("repeats").isNotNull(), bind(lines, kept)))
    n_lines = F.when(value.isNull(), 0).otherwise(F.size(lines))
    cleaned = left.withColumns({
        "text": F.when(F.col("left").isNull(), value).otherwise(F.array_join("left", "\n")),
        "n_lines": n_lines.cast("long"),
        "n_removed": F.when(F.col("left").isNull(), 0).otherwise(n_lines - F.size("left")).cast("long"),
    })
    return unpacked(cleaned, "text", "n_lines", "n_removed")


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row of ``documents`` without the passages that repeat."""
    prepare(spark)
    return remove_repeats(load(spark, base_dir, "documents").select("doc_id", "text")).select("doc_id", "n_lines", "n_removed", "text")
