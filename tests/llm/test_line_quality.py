"""Quality rules against plain-Python counts, exhaustive decoding and labelled documents."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyho.llm import line_quality


def brute(text: str) -> tuple:
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered), len(words) < 10 or 100 * len(covered) > 20 * len(words))


@pytest.mark.parametrize("text", ["", " \n\t", "a " * 40, "a b c d e f g h i j\n" * 3, "é x ###|a\n\x1c\n\x1c\n" * 4,
                                  " ".join(map(str, range(200))) + " 5 6 7 8 9 5 6 7 8 9 10"])
def test_counts(text):
    assert line_quality.judge(text, line_quality.LineModel.fit([]))[:6] == brute(text)


def test_random_counts():
    draw = random.Random(4)
    for _ in range(300):
        text = "".join(draw.choices(["a", "b", " ", " ", "\n", "<"], k=draw.randrange(120)))
        assert line_quality.judge(text, line_quality.LineModel.fit([]))[:6] == brute(text)


def test_decoding_finds_the_best_labelling():
    draw = np.random.default_rng(1)
    for _ in range(50):
        model = line_quality.LineModel(draw.normal(size=(8, 2)), draw.normal(size=(2, 2)))
        rows = draw.normal(size=(6, 8))

        def score(labels):
            return (sum(rows[i] @ model.emit[:, k] for i, k in enumerate(labels))
                    + sum(model.follow[a, b] for a, b in zip(labels, labels[1:])))
        best = max(itertools.product((0, 1), repeat=6), key=score)
        assert model.decode(rows).tolist() == [bool(k) for k in best]


def test_keeps_clean_documents_and_rejects_junk(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = {r["doc_id"]: r["quality"] for r in pq.read_table(f"{folder}/labels.parquet").to_pylist()}
    texts = {r["doc_id"]: r["text"] for r in pq.read_table(f"{folder}/documents.parquet").to_pylist()}
    rows = line_quality.document_line_quality(spark, folder).collect()
    assert len(rows) == len(texts)
    clean = [r.kept for r in rows if labels.get(r.doc_id) == 1 and not r.base_failed]
    junk = [r.kept for r in rows if labels.get(r.doc_id) == 0]
    assert np.mean(clean) > 0.99 and np.mean(junk) < 0.05
    assert all(tuple(r)[1:7] == brute(texts[r.doc_id]) for r in rows if len(texts[r.doc_id]) < 3000)


def test_nulls_clashing_columns_and_no_labels(spark):
    df = spark.createDataFrame([(1, None, "a"), (1, "", "b"), (1, "w " * 30, "c")], "doc_id long, text string, kept string")
    model = line_quality.fit_line_model(df, spark.createDataFrame([(1, None)], "doc_id long, quality int"))
    out = line_quality.apply_rules(df, "text", model, keep=["doc_id"]).collect()
    assert [(r.n_words, r.kept) for r in out] == [(0, False), (0, False), (30, False)]
    assert line_quality.apply_rules(df.limit(0), "text", model, keep=["doc_id"]).count() == 0
