"""Winnowing against a comparison of every window."""

import hashlib
import random
import re

import pytest

from lakeprep.llm import decontamination

DOCS, ITEMS = "doc_id long, text string, text_key string", "item_id long, text string"


def tokens(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute(text, items):
    found, hit, names = tokens(text), set(), set()
    for item_id, item in items:
        theirs = tokens(item)
        n = min(13, len(theirs))
        windows = {tuple(theirs[i : i + n]) for i in range(len(theirs) - n + 1)} if n else set()
        for i in range(len(found) - n + 1):
            if n and tuple(found[i : i + n]) in windows:
                hit.update(range(i, i + n))
                names.add(str(item_id))
    return len(found), len(hit), sorted(names)


@pytest.mark.parametrize(("seed", "shortest"), [(1, 13), (2, 9), (3, 2)])
def test_overlaps_equal_brute_force(spark, seed, shortest):
    rng = random.Random(seed)
    vocabulary = [*"abcdefgh", "É", "é", "ß1", "中", "The", "the"]
    def line(n):
        return " ".join(rng.choices(vocabulary, k=n))

    items = [(i, line(rng.randint(shortest, 40))) for i in range(12)] + [(90, items_ := line(30)), (91, items_), (92, None), (93, " .,! "), (94, "a " * 60)]
    docs = [(i, "-".join([line(rng.randint(0, 30)), rng.choice(items)[1] or "", line(rng.randint(0, 9)), (rng.choice(items)[1] or "")[: rng.randint(0, 60)]]), None) for i in range(60)]
    docs += [(100, None, None), (101, "", None), (102, items_ * 3, "own"), (102, items_ * 3, "own"), (None, items_.upper(), None), (103, "a " * 5_000 + items_, None)]
    got = decontamination.find_overlaps(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()
    expected = sorted((str(doc_id), *brute(text, items)) for doc_id, text, _ in docs)
    assert sorted((str(r["doc_id"]), r["n_words"], r["n_hit"], r["items"]) for r in got) == expected
    kept = decontamination.drop_contaminated(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS))
    assert kept.columns == ["doc_id", "text", "text_key"]
    assert kept.count() == sum(not (hit and 20 * hit >= n) for _, n, hit, _ in expected)


def test_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "a b c", None)], DOCS), spark.createDataFrame([], ITEMS)
    assert decontamination.drop_contaminated(docs, none).count() == 1
    assert decontamination.drop_contaminated(docs.limit(0), none).count() == 0


def test_report_on_odd_rows(spark, odd_tables):
    rows = decontamination.contamination_report(spark, odd_tables).collect()
    assert len(rows) == spark.read.parquet(f"{odd_tables}/documents.parquet").count()
    assert all(r["items_sha256"] == hashlib.sha256(b"").hexdigest() for r in rows if not r["n_items"])
