"""Token counts against the tokenizers library."""

from __future__ import annotations

import os
import random
import time

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tallyho.llm import token_counts


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def counter(definition):
    return token_counts.Counter(definition)


@pytest.fixture(scope="module")
def library(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda texts: [len(t) for t in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def test_every_code_point(counter, library):
    texts = [f"a{chr(c)}b {chr(c)}'s" for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    assert [t for t, a, b in zip(texts, counter.count(texts), library(texts)) if a != b] == []


def test_random_texts_in_small_chunks(counter, library):
    draw = random.Random(6)
    parts = ["the", "THE", " ", "\n", "\t", "'s", "'LL", "é", "é", "ΑΣ", "12", "###", "<|endoftext|>", "<|ENDOFTEXT|>",
             "😀", "İ", "x" * 40, "ntion", "\x1c", "字", "́"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(25))) for _ in range(4000)]
    want = library(texts)
    assert counter.count(texts) == want
    assert [ends[-1] for ends in counter.offsets(texts, size=7)] == want


def test_offsets_of_chunks_that_end_at_breaks(counter, library):
    text = "one two three four five "
    ends = [text[:i] for i in range(8, len(text) + 1, 8)]
    assert counter.offsets([text], size=8)[0][0] == library(ends)[0]


def test_long_texts_without_a_break(counter, library):
    draw = random.Random(8)
    for text in ("ab" * 150_000, "".join(draw.choices("abcdefgh", k=300_000)), "x y" + "é1" * 100_000):
        start = time.perf_counter()
        assert counter.count([text]) == library([text])
        assert time.perf_counter() - start < 20  # some seconds at most; a recount per chunk took minutes


def test_forgetting_changes_nothing(definition, library, monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED", 20)
    draw = random.Random(7)
    texts = [" ".join("".join(draw.choices("abcdeth", k=draw.randrange(1, 12))) for _ in range(40)) for _ in range(50)]
    counter = token_counts.Counter(definition)
    assert [counter.count([t])[0] for t in texts] == library(texts)


def test_documents(spark, data_dir, library):
    texts = {r["doc_id"]: r["text"] or "" for r in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()}
    want = {(doc, len(t.encode()), n, n > 2048) for (doc, t), n in zip(texts.items(), library(list(texts.values())))}
    assert {tuple(r) for r in token_counts.document_token_counts(spark, data_dir).select(
        "doc_id", "n_bytes", "n_tokens", "over_limit").collect()} == want
