"""Groups of near duplicates against a comparison of every pair."""

import random

import pyarrow as pa

from lakeprep.llm import near_duplicates
from lakeprep.llm.components import connected

SCHEMA = "doc_id long, text string, node string, `group` int"


def shingles(text):
    found = (text or "").encode().lower().split()
    return {tuple(found[i : i + 5]) for i in range(len(found) - 4)} or ({tuple(found)} if found else set())


def brute(rows):
    sets = [shingles(row[1]) for row in rows]
    parent = list(range(len(rows)))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                parent[find(i)] = find(j)
    least = {}
    for i, row in enumerate(rows):
        if row[0] is not None:
            least[find(i)] = min(least.get(find(i), row[0]), row[0])
    return [(row[0], len(sets[i]), least.get(find(i))) for i, row in enumerate(rows)], len({find(i) for i in range(len(rows))})


def made(seed):
    rng = random.Random(seed)
    def word():
        return f"w{rng.randint(0, 5000)}"

    texts = []
    for _ in range(12):
        base = [word() for _ in range(rng.randint(30, 200))]
        for _ in range(rng.choice([1, 2, 20])):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
            base = copy if rng.random() < 0.5 else base  # chains drift away from the first text
    texts += [None, "", " \n", "one", "ONE", "a b", "a b", "É x", "é x", "the same line\n" * 30, "the same line " * 31, " ".join(word() for _ in range(30_000))]
    rng.shuffle(texts)
    rows = [(i, text, None, 1) for i, text in enumerate(texts)]
    return rows + [rows[0], (rows[5][0], rows[6][1], None, 2), (None, rows[1][1], None, None)]


def test_groups_equal_brute_force(spark):
    rows = made(4)
    docs = spark.createDataFrame(rows, SCHEMA)
    expected, groups = brute(rows)
    got = near_duplicates.group_documents(docs).collect()
    assert sorted(map(str, ((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got))) == sorted(map(str, expected))
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == groups


def test_no_duplicates_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c", None, 1), (2, None, None, 1)], SCHEMA)
    assert near_duplicates.drop_near_duplicates(docs).count() == 2
    assert near_duplicates.drop_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (501, 500), (7, 7)], "x long, y long")
    found = {r["node"]: r["component"] for r in connected(links, "x", "y").collect()}
    assert found == {i: 0 for i in range(201)} | {500: 500, 501: 500}


def test_sequential_limits_keep_similar_pairs():
    limits = near_duplicates.least_matches(0.85, 1e-6, 16, 144)
    assert limits == sorted(limits) and 0 < limits[-1] < 0.85 * 144


def test_long_words_and_texts_are_hashed_alike():
    long = "x" * 3_000_000
    grams, bounds = near_duplicates.shingle_hashes(pa.array([long, f"a {long} b", None, f" A  {long}\tB ", "xX" * 1_500_000]))
    one = [grams[a:b].tolist() for a, b in zip(bounds, bounds[1:], strict=False)]
    assert one[0] == one[4] != one[1] == one[3] and one[2] == []
