"""Quality rules against a plain count of the same measures."""

import random
import re
from collections import Counter

from lakeprep.llm import quality_rules

SCHEMA = "doc_id long, text string, quality string, `row` int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    found = WORD.findall(text or "")
    windows = [tuple(found[i : i + 5]) for i in range(len(found) - 4)]
    times, inside = Counter(windows), set()
    for i, window in enumerate(windows):
        if times[window] > 1:
            inside.update(range(i, i + 5))
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))


def texts():
    rng = random.Random(5)
    made = [None, "", " \t\n\x0b\f\r ", "one", "a b c d e", "a a a a a a", "x y   z", "é # * ü\n\n é # * ü", "l\nl\nl\n"]
    made += [" ".join(rng.choice("abc") for _ in range(rng.randint(1, 60))) for _ in range(60)]
    made += ["word " * 20_000, "the cat of the house " + " ".join(f"w{i}" for i in range(9_000))]
    return made


def test_measures_equal_a_plain_count(spark):
    rows = [(i, text, "own", 1) for i, text in enumerate(texts())]
    judged = quality_rules.judge(spark.createDataFrame(rows + rows[:3], SCHEMA)).collect()
    assert len(judged) == len(rows) + 3
    for row in judged:
        q = row["quality"]
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == plain(row["text"])
        assert row["base_failed"] == (q.n_words < 10 or 100 * q.n_repeat_words > 20 * q.n_words)


def test_rules_reject_symbols_and_missing_stop_words_and_keep_prose(spark):
    prose = "The river runs past the old mill and into a lake that the farmers use for their cattle in summer."
    cases = {
        prose: [],
        " ".join(w + "###" for w in prose.split()): ["symbol_ratio", "stop_word_ratio"],
        " ".join(f"token{i}" for i in range(40)): ["stop_word_ratio"],
    }
    rows = [(i, text, None, 0) for i, text in enumerate(cases)]
    judged = {r["text"]: r for r in quality_rules.judge(spark.createDataFrame(rows, SCHEMA)).collect()}
    for text, broken in cases.items():
        assert set(judged[text]["broken_rules"]) <= set(broken) and judged[text]["kept"] == (not broken)


def test_filter_keeps_columns_and_accepts_empty_tables(spark):
    docs = spark.createDataFrame([(1, None, "q", 7)], SCHEMA)
    assert quality_rules.filter_documents(docs).columns == docs.columns
    assert quality_rules.filter_documents(docs.limit(0)).count() == 0
