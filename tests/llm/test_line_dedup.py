"""Repeated passages against a plain walk over the documents' chunks and runs of lines."""

import random

from pyspark.sql import functions as F

from lakeprep.llm import line_dedup

SCHEMA = "doc_id long, text string, spans string"


def runs(text):
    """Every shortest run of over 50 words, from each line on and up to each line."""
    lines = text.split("\n")
    sizes = [len(line.split()) for line in lines]
    for i in range(len(lines)):
        if sizes[i]:
            onward = next((j for j in range(i + 1, len(lines) + 1) if sum(sizes[i:j]) > 50), None)
            back = next((j for j in range(i, -1, -1) if sum(sizes[j : i + 1]) > 50), None)
            yield from [(i, onward)] * (onward is not None) + [(back, i + 1)] * (back is not None)


def test_first_passage_stays_and_later_ones_go(spark):
    rng = random.Random(8)

    def line(words=6):
        return " ".join(f"w{rng.randint(0, 9999)}" for _ in range(words))

    shared, long = [line() for _ in range(30)], line(60)
    rows = [(i, "\n".join([line() for _ in range(i % 4)] + shared + [line(), long, line()]), "own") for i in range(20)]
    rows += [(50, None, None), (51, "", None), (52, "\n\n\n", None), (53, "short\nshort", None), (None, long, None), (54, long, None), (54, long, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    chunks = docs.select("doc_id", "text", line_dedup.line_chunks(F.col("text")).alias("c")).collect()
    places = sorted({((r["doc_id"] is not None, r["doc_id"] or 0), r["text"] or "", c["start"], c["end"], c["chunk"]) for r in chunks for c in r["c"]} | {((r[0] is not None, r[0] or 0), r[1], a, b, "\n".join(r[1].split("\n")[a:b])) for r in rows if r[1] for a, b in runs(r[1])})
    seen, gone = set(), {}
    for doc_id, text, start, end, chunk in places:
        if chunk in seen:
            gone.setdefault((doc_id, text), set()).update(range(start, end))
        seen.add(chunk)
    found = line_dedup.remove_repeats(docs).collect()
    assert len(found) == len(rows)
    texts = {(row[0], "" if row[1] is None else row[1]): row[1] for row in rows}
    got = {(r["doc_id"], r["text"], r["n_removed"]) for r in found}
    for (doc_id, key), text in texts.items():
        drop = gone.get(((doc_id is not None, doc_id or 0), key), set())
        left = None if text is None else "\n".join(x for i, x in enumerate(text.split("\n")) if i not in drop)
        assert (doc_id, left, len(drop)) in got
    by_id = {r["doc_id"]: r for r in found}
    # The whole shared passage is gone wherever it starts, and the long line.
    assert all(by_id[i]["n_removed"] == 31 and long not in by_id[i]["text"] for i in range(1, 20))


def test_short_passages_go_whole_in_any_surroundings(spark):
    rng = random.Random(3)

    def line(words):
        return " ".join(f"w{rng.randint(0, 99999)}" for _ in range(words))

    # Four even lines, and a long line with a short one on either side.
    for sizes in ([13] * 4, [4, 55, 4]):
        passage = [line(n) for n in sizes]
        own = [([line(9) for _ in range(i % 5)], [line(9) for _ in range(i % 3)]) for i in range(30)]
        docs = spark.createDataFrame([(i, "\n".join(before + passage + after), None) for i, (before, after) in enumerate(own)], SCHEMA)
        found = {r["doc_id"]: r for r in line_dedup.remove_repeats(docs).collect()}
        assert found[0]["n_removed"] == 0
        assert all(found[i]["text"] == "\n".join(before + after) for i, (before, after) in enumerate(own) if i)


def test_first_of_overlapping_repeats_stays(spark):
    text = "\n".join(["one two three four five six", "seven eight nine ten"] * 20)
    found = line_dedup.remove_repeats(spark.createDataFrame([(1, text, None)], SCHEMA)).first()
    assert found["text"] and sum(len(x.split()) for x in found["text"].split("\n")) < 120


def test_empty_table(spark):
    assert line_dedup.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
