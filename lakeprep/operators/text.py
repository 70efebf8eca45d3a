"""Text operators: lines, tokens, token counts and frequency sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.functions import split_lines, tokens
from lakeprep.operators.sketches import frequent_items


def to_lines(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per line of every text (column ``value``), empty lines kept."""
    return docs.select(F.explode(split_lines(text_col)).alias("value"))


def to_tokens(lines: DataFrame, col: str = "value") -> DataFrame:
    """One row per single-space separated token (column ``word``), empty tokens kept."""
    return lines.select(F.explode(tokens(col)).alias("word"))


def word_counts(lines: DataFrame, col: str = "value") -> DataFrame:
    """Occurrences per distinct token.  Partial counts are combined map-side, so
    a very common token (or the empty token) costs one partial row per task."""
    return to_tokens(lines, col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def frequent_tokens(lines: DataFrame, share: float = 0.00075, error: float = 0.0001, col: str = "value") -> DataFrame:
    """Tokens occurring more than ``share`` of all token occurrences, with counts
    that err by at most ``error`` of them.  The default sits between the 0.05% a
    token must exceed to be listed and the 0.1% above which it must be listed."""
    return frequent_items(to_tokens(lines, col), "word", share, error)


def distinct_token_estimate(lines: DataFrame, lg_k: int = 16, col: str = "value") -> DataFrame:
    """HyperLogLog estimate of the number of distinct tokens (one row); one
    mergeable sketch per task, relative standard error about 0.4% at ``lg_k`` 16."""
    sketch = F.hll_sketch_agg(F.col("word"), lg_k)
    return to_tokens(lines, col).agg(F.hll_sketch_estimate(sketch).alias("distinct_words"))
