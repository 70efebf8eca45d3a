"""Benchmark decontamination by winnowing.

Of every window of word k-grams, the smallest hash is kept as a fingerprint.  Two
texts that share enough words in a row share a whole window, and so a fingerprint:
joining fingerprints finds every such span.  Matches are then extended word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.llm.text import bind, gram_hashes, lower_ascii, over_runs, packed, unpacked
from lakeprep.session import cut_lineage, load, prepare

# A shared span counts from this many words, or from a whole shorter item.
SPAN = 13
GRAM = 6
# Documents are compared in blocks of this many words, so long ones spread over tasks.
BLOCK = 2048
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def plain_words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII signs, with A-Z in lower case."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), _BETWEEN_WORDS), "")


def _grams(tokens: Column, gram: int) -> Column:
    return gram_hashes(F.transform(tokens, lambda word: F.xxhash64(word)), gram)


def fingerprints(tokens: Column, gram: int, shared: int) -> Column:
    """Distinct smallest k-gram hashes of all windows that span ``shared`` words."""
    return F.array_distinct(over_runs(_grams(tokens, gram), shared - gram + 1, F.least) if shared > gram else _grams(tokens, gram))


def _around(tokens: Column, at: Column, gram: int) -> list[Column]:
    """The k-gram at ``at`` and up to a span's rest on either side, nearest word first."""
    reach = SPAN - gram
    left = F.least(at, F.lit(reach))
    return [
        F.slice(tokens, at + 1, F.lit(gram)).alias("gram"),
        F.reverse(F.slice(tokens, at - left + 1, left)).alias("before"),
        F.slice(tokens, at + gram + 1, F.lit(reach)).alias("after"),
    ]


def _equal_words(left: Column, right: Column) -> Column:
    """Length of the common start of two word lists."""
    differs = F.array_position(F.zip_with(left, right, lambda a, b: F.coalesce(a == b, F.lit(False))), False)
    return F.when(differs == 0, F.size(left)).otherwise(differs - 1).cast("int")


def _covered(spans: Column) -> Column:
    """Words inside any of the spans."""

    def add(state: Column, span: Column) -> Column:
        more = F.greatest(span["end"] - F.greatest(span["start"], state["end"]), F.lit(0))
        return F.struct((state["words"] + more).alias("words"), F.greatest(state["end"], span["end"]).alias("end"))

    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    return F.aggregate(F.array_sort(spans), start, add, lambda state: state["words"])


def find_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Words of each text that lie in spans shared with ``benchmark``.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``.
    Returns one row per row of ``docs``: ``doc_id``, ``text_key``, ``n_words``,
    ``n_hit`` and ``items``, the matching item ids sorted as text.  Null and blank
    texts have no words and match nothing; equal texts are compared once.
    """
    items = benchmark.select("item_id", plain_words(F.col("text")).alias("tokens")).filter(F.size("tokens") > 0)
    shortest = items.agg(F.min(F.size("tokens"))).first()[0] or SPAN
    shared, gram = min(SPAN, shortest), min(GRAM, shortest)

    texts = docs.select("doc_id", F.xxhash64("text", F.length("text")).alias("text_key"), plain_words(F.col("text")).alias("tokens"))
    marked = cut_lineage(texts.select("doc_id", "text_key", F.size("tokens").cast("long").alias("n_words"), fingerprints(F.col("tokens"), gram, shared).alias("prints")))
    known = items.select(F.explode(fingerprints(F.col("tokens"), gram, shared)).alias("print")).distinct()
    suspects = (
        marked.select("doc_id", "text_key", F.explode("prints").alias("print")).join(known, "print")
        .groupBy("text_key").agg(F.collect_set("print").alias("prints"), F.min("doc_id").alias("_one"))
    )

    # Words around every k-gram of the benchmark; equal surroundings are compared once.
    places = items.select("item_id", F.least(F.size("tokens"), F.lit(SPAN)).alias("needed"), F.explode(bind(F.col("tokens"), lambda t: F.transform(_grams(t, gram), lambda g, i: F.struct(g.alias("print"), *_around(t, i, gram))))).alias("at"))
    contexts = places.select("item_id", "needed", F.col("at.print").alias("print"), F.struct("at.gram", "at.before", "at.after").alias("theirs")).withColumn("context", F.xxhash64("theirs.gram", F.lit("<"), "theirs.before", F.lit(">"), "theirs.after", "needed"))
    seeds = contexts.select("print", "context", "needed", "theirs").dropDuplicates(["context"])

    sources = docs.select("doc_id", F.xxhash64("text", F.length("text")).alias("_key"), "text")
    found = sources.join(suspects, (F.col("_key") == F.col("text_key")) & F.col("doc_id").eqNullSafe(F.col("_one")))
    blocks = found.select("text_key", "prints", plain_words(F.col("text")).alias("tokens")).select(
        "text_key", "prints",
        F.explode(F.transform(F.sequence(F.lit(0), F.size("tokens") - 1, F.lit(BLOCK)), lambda start: F.struct(start.alias("start"), F.slice("tokens", start + 1, F.lit(BLOCK + SPAN - 1)).alias("tokens")))).alias("block"),
    )

    def matches(hashes: Column, wanted: Column) -> Column:
        at = F.filter(F.transform(hashes, lambda g, i: F.struct(g.alias("print"), i.alias("i"))), lambda x: F.array_contains(wanted, x["print"]))
        return F.transform(at, lambda x: F.struct(x["print"].alias("print"), (F.col("block.start") + x["i"]).alias("at"), F.struct(*_around(F.col("block.tokens"), x["i"], gram)).alias("ours")))

    hits = blocks.withColumn("hashes", _grams(F.col("block.tokens"), gram)).select(
        "text_key", F.explode(bind(F.array_intersect("hashes", "prints"), lambda wanted: matches(F.col("hashes"), wanted))).alias("hit")
    )
    left, right = _equal_words(F.col("hit.ours.before"), F.col("theirs.before")), _equal_words(F.col("hit.ours.after"), F.col("theirs.after"))
    spans = (
        hits.withColumn("print", F.col("hit.print")).join(seeds, "print").filter(F.col("hit.ours.gram") == F.col("theirs.gram"))
        .select("text_key", "context", "needed", (F.col("hit.at") - left).alias("start"), (F.col("hit.at") + gram + right).alias("end"))
        .filter(F.col("end") - F.col("start") >= F.col("needed"))
    )
    spans = cut_lineage(spans)
    words_hit = spans.groupBy("text_key").agg(_covered(F.collect_set(F.struct("start", "end"))).cast("long").alias("n_hit"))
    named = (
        spans.select("text_key", "context").distinct().join(contexts.select("context", F.col("item_id").cast("string").alias("item_id")).distinct(), "context")
        .groupBy("text_key").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    )
    overlaps = words_hit.join(named, "text_key", "left")
    return marked.select("doc_id", "text_key", "n_words").join(overlaps, "text_key", "left").select(
        "doc_id", "text_key", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )


def contaminated(n_words: Column, n_hit: Column) -> Column:
    """True if at least a twentieth of the words, and at least one, are shared."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with their columns unchanged."""
    overlaps = find_overlaps(docs.select("doc_id", "text"), benchmark)
    bad = overlaps.filter(contaminated(F.col("n_words"), F.col("n_hit"))).select("text_key").distinct()
    keyed = packed(docs).withColumn("text_key", F.xxhash64(F.col("row")["text"], F.length(F.col("row")["text"])))
    return unpacked(keyed.join(bad, "text_key", "left_anti"))


def contamination_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overlap of every row of ``documents`` with the items of ``benchmark``."""
    prepare(spark)
    overlaps = find_overlaps(load(spark, base_dir, "documents").select("doc_id", "text"), load(spark, base_dir, "benchmark"))
    return overlaps.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"),
    )
