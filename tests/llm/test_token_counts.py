"""Token counts against the library that the vocabulary file is made for."""

import os
import random

import pytest
from tokenizers import Tokenizer

from lakeprep.llm import token_counts

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), token_counts.TOKENIZER)
SIGNS = list("abcdefz  \n\n\t'sS.,!?0127éüß中文🙂_-") + ["the ", " and", "'re", "'ll ", "<|endoftext|>", " ", " ", "\r\n", "\x1c", "\x85", "é", "٣", "²"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def test_random_texts(library):
    rng = random.Random(3)
    with open(PATH, encoding="utf-8") as file:
        counter = token_counts.TokenCounter(file.read())
    texts = ["".join(rng.choices(SIGNS, k=rng.randint(0, 40))) for _ in range(4_000)] + ["a" * 3_000, " " * 500, "ab" * 2_000 + " x"]
    for text in texts:
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids), repr(text)


def test_documents(spark, odd_tables, library):
    rows = token_counts.document_tokens(spark, odd_tables).join(spark.read.parquet(f"{odd_tables}/documents.parquet").select("doc_id", "text").distinct(), "doc_id")
    for row in rows.collect():
        text = row["text"] or ""
        assert row["n_tokens"] == len(library.encode(text, add_special_tokens=False).ids)
        assert row["n_bytes"] == len(text.encode()) and row["over_limit"] == (row["n_tokens"] > 512)
