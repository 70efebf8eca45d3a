"""Rule-based document quality: a table of thresholds compiled into one projection.

Measures are ratios of word lengths, symbols, stop words and lines.  All of them
are built-in expressions, so a scan, its measures and the verdict run as one
stage without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.llm.text import bind, gram_hashes, packed, unpacked, words
from lakeprep.session import load, prepare

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "a about all an and are as at be been but by can for from had has have he her his if in into is it its "
    "more no not of on one or she so that the their them there they this to up was we were what when which "
    "who will with would you "
    "au aux avec ce ces cette dans des du elle en est et eux il je la le les leur lui mais ne nous ou par "
    "pas plus pour que qui sa sans se ses son sur un une vous "
    "aber als am auch auf aus bei bis das dass dem den der die ein eine einem einen einer er es hat ich im "
    "ist mit nach nicht noch nur oder sich sie sind und von vor war werden wie wird zu zum zur "
    "al como con de del el ella esta este las lo los muy más o para pero por sin sobre su sus también y ya"
).split()


@dataclass(frozen=True)
class Rule:
    """Limits of one measure for texts of at least ``from_words`` words."""

    measure: str
    at_least: float | None = None
    at_most: float | None = None
    from_words: int = 1


RULES = (
    Rule("mean_word_length", at_least=2.0, at_most=40.0),
    Rule("symbol_ratio", at_most=0.05),
    Rule("stop_word_ratio", at_least=0.04, from_words=25),
    Rule("repeated_line_ratio", at_most=0.5),
)


def _repeated_words(hashes: Column) -> Column:
    """Words inside windows that occur twice or more in the text."""

    def covered(starts: Column) -> Column:
        # Each window adds its words up to the start of the next one.
        steps = F.zip_with(
            starts, F.slice(starts, F.lit(2), F.size(starts)),
            lambda here, after: F.least(F.coalesce(after - here, F.lit(REPEAT_WINDOW)), F.lit(REPEAT_WINDOW)),
        )
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated_starts(ordered: Column) -> Column:
        def same(item: Column, other: Column) -> Column:
            return F.coalesce(F.get(ordered, other)["hash"] == item["hash"], F.lit(False))

        twice = F.filter(ordered, lambda item, i: same(item, i - 1) | same(item, i + 1))
        return F.array_sort(F.transform(twice, lambda item: item["start"]))

    def count(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
        # Most texts repeat no window and need no sorting.
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(
            bind(bind(ordered, repeated_starts), covered)
        )

    return bind(gram_hashes(hashes, REPEAT_WINDOW), count)


def measure(text: Column) -> Column:
    """The struct of counts of a text, with every part of it split once."""
    value = F.coalesce(text, F.lit(""))

    def counts(tokens: Column, lines: Column) -> Column:
        found = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.array_join(tokens, "")),
            "n_symbols": F.length(F.regexp_replace(value, f"[^{SYMBOLS}]+", "")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _repeated_words(F.transform(tokens, lambda word: F.xxhash64(word))),
            "n_stop_words": F.size(F.filter(tokens, lambda word: word.isin(STOP_WORDS))),
            "n_lines": F.size(lines),
        }
        return F.struct(*[count.cast("long").alias(name) for name, count in found.items()])

    lines = F.filter(F.split(value, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return bind(words(value), lambda tokens: bind(lines, lambda filled: counts(tokens, filled)))


def ratios(counts: Column) -> dict[str, Column]:
    """The measures that rules can limit; null where the text has no words."""
    return {
        "mean_word_length": F.try_divide(counts["word_chars"], counts["n_words"]),
        "symbol_ratio": F.try_divide(counts["n_symbols"], counts["word_chars"]),
        "stop_word_ratio": F.try_divide(counts["n_stop_words"], counts["n_words"]),
        "repeated_line_ratio": F.try_divide(counts["n_dup_lines"], counts["n_lines"]),
    }


def broken_rules(counts: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Names of the measures outside their limits, in the order of the table."""
    measured = ratios(counts)

    def broken(rule: Rule) -> Column:
        value, outside = measured[rule.measure], F.lit(False)
        if rule.at_least is not None:
            outside |= value < rule.at_least
        if rule.at_most is not None:
            outside |= value > rule.at_most
        return F.when((counts["n_words"] >= rule.from_words) & outside, F.lit(rule.measure))

    return F.array_compact(F.array(*[broken(rule) for rule in rules]))


def base_failed(counts: Column) -> Column:
    """Texts of under ten words, or with over a fifth of their words in repeated windows."""
    return (counts["n_words"] < 10) | (100 * counts["n_repeat_words"] > 20 * counts["n_words"])


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """Add the counts ``quality``, ``base_failed``, ``broken_rules`` and the verdict ``kept``.

    Every row gets a verdict, repeated rows too; null, empty and very short texts
    are not kept.  Windows are compared by 64-bit hashes.
    """
    q = F.col("quality")
    rows = packed(docs).withColumn("quality", measure(F.col("row")[text]))
    failed = rows.withColumns({"base_failed": base_failed(q), "broken_rules": broken_rules(q, rules)})
    kept = failed.withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
    return unpacked(kept, "quality", "base_failed", "broken_rules", "kept")


def filter_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass every rule, with their columns unchanged."""
    # One bound expression: a filter on separate columns would measure each text anew
    # for every limit.
    keeps = bind(measure(F.col(text)), lambda q: ~base_failed(q) & (F.size(broken_rules(q, rules)) == 0))
    return docs.filter(keeps)


def rate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdict for every row of ``documents``."""
    prepare(spark)
    rated = judge(load(spark, base_dir, "documents").select("doc_id", "text"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return rated.select("doc_id", *[F.col("quality")[n].alias(n) for n in names], "base_failed", "kept", "broken_rules")
