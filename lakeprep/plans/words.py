"""Token statistics over a text corpus.

Texts are split into lines at each newline and lines into tokens at each
single space.  Case, punctuation, tabs and every other character stay inside
tokens, and empty tokens (from repeated, leading or trailing spaces and from
empty lines) are counted as the empty string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeprep.operators.text import distinct_token_estimate, frequent_tokens, to_lines, word_counts
from lakeprep.session import load, prepare, shared_dir
from lakeprep.sources.catalog import publish
from lakeprep.sources.files import read_lines


def corpus_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line of every document (one row per line)."""
    return to_lines(load(prepare(spark), base_dir, "documents").select("text"))


def count_words_in_files(spark: SparkSession, text_path: str, out_root: str) -> DataFrame:
    """Word counts of plain text files read one row per line; the counts are
    published under ``out_root`` and returned."""
    counts = word_counts(read_lines(prepare(spark), text_path))
    path = publish(counts, out_root, "word_count")
    return spark.read.parquet(path)


def word_count(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Occurrences of each token in the documents; the counts are written to a
    new output version and read back."""
    spark = prepare(spark)
    counts = word_counts(corpus_lines(spark, base_dir))
    root = out_root or shared_dir(spark, "word_count")
    path = publish(counts, root, "counts")
    return spark.read.parquet(path)


def approx_top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens holding a notable share of all occurrences."""
    return frequent_tokens(corpus_lines(spark, base_dir))


def approx_distinct_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct tokens."""
    return distinct_token_estimate(corpus_lines(spark, base_dir))


WORD_COUNT_SQL = """
WITH lines AS (SELECT unnest(string_split(text, chr(10))) AS line FROM documents)
SELECT word, COUNT(*) AS count FROM (SELECT unnest(string_split(line, ' ')) AS word FROM lines) t GROUP BY word
"""
