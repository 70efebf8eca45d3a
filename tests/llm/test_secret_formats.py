"""Secret scans against plain patterns, and learned formats on held-out strings.

All credentials here are made up from random signs for these tests.
"""

import hashlib
import random
import re
import string

import pytest

from lakeprep.llm import secret_formats

PLAIN = {
    "assign": r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]+",
}
LONG_ENOUGH = {"assign": lambda m: len(m[2]) >= 6, "access": lambda m: len(m[0]) >= 20, "hex": lambda m: len(m[0]) >= 24}


def plain_spans(text):
    found = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, pattern) in enumerate(PLAIN.items()) for m in re.finditer(pattern, text or "") if LONG_ENOUGH[kind](m)]
    return [name for *_, name in sorted(found)]


def signs(rng, alphabet, length):
    return "".join(rng.choices(alphabet, k=length))


def made(seed):
    rng = random.Random(seed)
    syllables = ["ber", "tion", "Ver", "keit", "lich", "un", "ge", "an", "wer", "sto", "ñ", "ü"]
    parts = [
        lambda: "password=" + signs(rng, "0123456789abcdef", 18), lambda: 'Token = "' + signs(rng, "0123456789abcdef", 40) + '"', lambda: "AKIA" + signs(rng, string.ascii_uppercase + "234567", 16),
        lambda: "".join(rng.choices(syllables, k=rng.randint(1, 9))), lambda: "secret=token=abc", lambda: "secret=token: abcdefgh", lambda: "API_KEY:'x.y'", lambda: "apikey: abc",
        lambda: "AKIAAKIA" + signs(rng, "AB1", 9), lambda: "paſſword=abcdef1", lambda: "toKen:abcdefg", lambda: "🙂é", lambda: signs(rng, "abcdef0", 23), lambda: "https://site.example/some/long-path.html.",
    ]
    odds = [1, 1, 1, 30, 1, 1, 1, 1, 1, 1, 1, 2, 1, 1]
    return [rng.choice([" ", "\n"]).join(part() for part in rng.choices(parts, odds, k=rng.randint(1, 60))) for _ in range(400)]


def test_fixed_patterns(spark, tmp_path):
    texts = [*made(1), None, "", " ", "token" * 20_000 + "=abcdefg " + "f" * 50_000]
    rows = [(i if i else None, text, "x") for i, text in enumerate(texts)] + [(5, texts[5], "x")]
    spark.createDataFrame(rows, "doc_id long, text string, spans string").write.parquet(str(tmp_path / "documents.parquet"))
    got = secret_formats.secret_report(spark, str(tmp_path))
    assert got.columns == ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
    found = got.collect()
    assert len(found) == len(rows)
    for row in found:
        wanted = plain_spans(texts[row["doc_id"] or 0])
        assert row["base_sha256"] == hashlib.sha256(",".join(wanted).encode()).hexdigest()
        assert [row["n_assign"], row["n_access"], row["n_hex"]] == [sum(name.startswith(kind) for name in wanted) for kind in PLAIN]
        spans = row["spans"].split(",") if row["spans"] else []
        assert [name for name in spans if not name.startswith("learned")] == wanted
        assert spans == sorted(spans, key=lambda name: (int(name.split(":")[1]), secret_formats.KINDS.index(name.split(":")[0])))


@pytest.fixture(scope="module")
def formats():
    examples = {}
    for text in made(2):
        for *_, kind, value in secret_formats.candidates(text):
            examples.setdefault(kind, set()).add(value)
    return secret_formats.Formats({kind: sorted(values) for kind, values in examples.items()})


def test_held_out_strings(formats):
    """Unlabelled strings of a credential's format are found, other ones are left alone."""
    rng = random.Random(3)

    def found(text):
        return formats.score(text) >= max(secret_formats.MARGIN, secret_formats.MARGIN_PER_SIGN * len(text))

    secrets = [signs(rng, "0123456789abcdef", 20) for _ in range(200)]
    words = ["".join(rng.choices(["ber", "tion", "Ver", "keit", "lich", "an", "sto"], k=6)) for _ in range(200)]
    assert sum(map(found, secrets)) >= 190
    assert not any(map(found, [*words, "https://site.example/some/other-path.html", "2024-01-01T10:00:00"]))


def test_automaton_keeps_a_fixed_start():
    rng = random.Random(4)
    automaton = secret_formats.Automaton("KEY-" + signs(rng, "0123456789", 12) for _ in range(500))
    assert len(automaton.next) <= 8
    assert automaton.log_likelihood("KEY-123456789012") > automaton.log_likelihood("YEK-123456789012") + 10


def test_learned_spans_in_documents(spark):
    bare = signs(random.Random(6), "0123456789abcdef", 20)
    docs = spark.createDataFrame([*enumerate(made(5)), (-1, f"é then {bare}.")], "doc_id long, text string")
    spans = secret_formats.find_secrets(docs).filter("doc_id = -1").first()["spans"]
    assert [(s["start"], s["end"], s["kind"]) for s in spans] == [(7, 27, "learned")]


def test_no_documents_and_no_examples(spark):
    docs = spark.createDataFrame([(1, "only a few words"), (2, "averyveryverylongword")], "doc_id long, text string")
    assert secret_formats.find_secrets(docs.limit(0)).count() == 0
    assert [row["spans"] for row in secret_formats.find_secrets(docs).collect()] == [[], []]
