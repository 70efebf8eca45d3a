"""Token counts and frequency estimates."""

from __future__ import annotations

from lakeprep.operators.text import distinct_token_estimate, frequent_tokens, to_lines, word_counts
from lakeprep.plans import words
from tests.oracle import assert_matches


def test_tokens_keep_case_and_empty_tokens(spark):
    docs = spark.createDataFrame([("a  A a\n",), ("hello world",)], "text string")
    got = dict(map(tuple, word_counts(to_lines(docs)).collect()))
    assert got == {"a": 2, "A": 1, "": 2, "hello": 1, "world": 1}


def test_word_count_matches_reference_sql(spark, tables, scratch):
    assert_matches(words.word_count(spark, tables, out_root=scratch), words.WORD_COUNT_SQL, tables)


def test_estimates_hold_their_bounds(spark, tables):
    lines = words.corpus_lines(spark, tables)
    exact = dict(map(tuple, word_counts(lines).collect()))
    n = sum(exact.values())
    top = dict(map(tuple, frequent_tokens(lines).collect()))
    for w, c in exact.items():
        if c > 0.001 * n:
            assert w in top
        if c <= 0.0005 * n:
            assert w not in top
    assert all(abs(top[w] - exact[w]) <= 0.0001 * n for w in top)
    est = distinct_token_estimate(lines).first()[0]
    assert abs(est - len(exact)) <= 0.02 * len(exact)


def test_text_files_one_row_per_line(spark, scratch):
    path = f"{scratch}/in.txt"
    with open(path, "w", encoding="utf-8") as f:
        f.write("x y\n\nx\n")
    got = dict(map(tuple, words.count_words_in_files(spark, path, f"{scratch}/out").collect()))
    assert got == {"x": 2, "y": 1, "": 1}
