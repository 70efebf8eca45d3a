"""Token alignment against plain loops over both libraries' tokens."""

import hashlib
import json
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from lakeprep.llm import token_alignment
from lakeprep.llm.token_counts import byte_signs

FOLDER = os.environ.get("TOKENIZER_DIR", "")


@pytest.fixture(scope="module")
def tokenized():
    """Ids and bytes of a text's tokens on both sides, straight from the libraries."""
    path = os.path.join(FOLDER, token_alignment.BYTE_LEVEL)
    left = Tokenizer.from_file(path)
    left.encode_special_tokens = True
    with open(path, encoding="utf-8") as file:
        entries = {number: entry for entry, number in json.load(file)["model"]["vocab"].items()}
    signs = byte_signs()
    right = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, token_alignment.PIECE_MODEL))

    def piece(number):
        text = right.id_to_piece(number)
        return bytes([int(text[3:5], 16)]) if right.is_byte(number) else text.replace("▁", " ").encode()

    def both(text):
        a = [(i, bytes(signs[s] for s in entries[i])) for i in left.encode(" " + text, add_special_tokens=False).ids]
        return a, [(i, piece(i)) for i in right.encode(text)]

    return both


def groups_of(a, b):
    """Tokens of either side between common ends."""
    ends = [{int(end): rank for rank, end in enumerate(np.cumsum([len(token) for _, token in side]), 1)} for side in (a, b)]
    at = [0, 0]
    for end in sorted(ends[0].keys() & ends[1].keys()):
        stop = [ends[0][end], ends[1][end]]
        yield [i for i, _ in a[at[0] : stop[0]]], [i for i, _ in b[at[1] : stop[1]]]
        at = stop


def brute(texts, tokenized):
    found = []
    for text in texts:
        a, b = tokenized(text) if text else ([], [])
        if any(b"".join(token for _, token in side) != f" {text}".encode() for side in (a, b)):
            a, b = [], []
        found.append((len(a), len(b), list(groups_of(a, b))))
    links = [Counter((i, j) for left, right in groups for i in left for j in right) for _, _, groups in found]
    counts = Counter(pair for pairs in links for pair in pairs)
    highest = {}
    for (i, _), count in counts.items():
        highest[i] = max(highest.get(i, 0), count)
    for (n_a, n_b, groups), pairs in zip(found, links, strict=True):
        text = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in groups)
        yield (
            n_a, n_b, len(groups), pairs.total(), sum(n for pair, n in pairs.items() if counts[pair] == highest[pair[0]]),
            sum(n * counts[pair] for pair, n in pairs.items()), hashlib.sha256(text.encode()).hexdigest() if text else "",
        )


def made(seed):
    rng = random.Random(seed)
    signs = ["the ", "and ", "Tokens", "ing", " ", "  ", "\n", "\t", "é", "ß", "中文", "🙂", "12", "3.5", "==", "-", "'ll", "<s>", "<|endoftext|>", "<0x41>", "\x00", "a", "b"]
    texts = ["".join(rng.choices(signs, k=rng.randint(1, 60))) for _ in range(150)]
    texts += [None, "", " ", "\n", "has a ▁ sign", "same text", "same text", "=" * 3_001 + " x", "-" * 700 + "=" * 900, "a word " * 4_000]
    return texts


def test_whole_job(spark, tmp_path, tokenized):
    texts = made(1)
    rows = [(i if i % 50 else None, text, "x") for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, n_a string").repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    got = token_alignment.document_alignments(spark, str(tmp_path))
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert Counter(map(tuple, got.collect())) == Counter((row[0], *figures) for row, figures in zip(rows, brute(texts, tokenized), strict=True))


def test_many_blocks(spark, monkeypatch, tmp_path, tokenized):
    monkeypatch.setattr(token_alignment, "BLOCK_PAIRS", 50)
    monkeypatch.setattr(token_alignment, "TOGETHER", 100)
    monkeypatch.setattr(token_alignment, "WIDE", 3)
    texts = made(2)
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {row[0]: tuple(row)[1:] for row in token_alignment.document_alignments(spark, str(tmp_path)).collect()}
    assert got == dict(enumerate(brute(texts, tokenized)))


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert token_alignment.document_alignments(spark, str(tmp_path)).count() == 0


def test_gallop_finds_first_end_not_below():
    rng = np.random.default_rng(5)
    ends = np.unique(rng.integers(1, 5_000, 900))
    targets = np.sort(rng.integers(0, ends[-1] + 1, 400))
    found = token_alignment.gallop(targets, ends, rng.integers(0, len(ends), 400))
    assert found.tolist() == np.searchsorted(ends, targets).tolist()


def test_long_texts_take_the_slow_encoder():
    with open(os.path.join(FOLDER, token_alignment.BYTE_LEVEL), encoding="utf-8") as file, open(os.path.join(FOLDER, token_alignment.PIECE_MODEL), "rb") as model:
        aligner = token_alignment.Aligner(file.read(), model.read())
    text = "x" + " " * 1_200_000 + "end"
    left, right = aligner.encode([text])
    assert left.ends[-1] == right.ends[-1] == len(text) + 1
