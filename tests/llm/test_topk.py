"""Exact search against a brute-force ranking."""

from __future__ import annotations

import math
import random
import tracemalloc

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyho.llm import topk


def brute(queries: dict, rows: dict, k: int) -> list[tuple]:
    out = []
    for q, a in queries.items():
        scored = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in rows.items() if i != q)
        out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scored[:k])]
    return sorted(out)


def test_small_blocks_ties_nulls_and_repeats(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_ROWS", 7)
    monkeypatch.setattr(topk, "QUERY_ROWS", 3)
    draw = random.Random(2)
    rows = {i: [draw.randrange(-2, 3) for _ in range(4)] for i in range(60)}
    odd = [(60, None), (61, [1, None, 2, 3]), (5, rows[5]), (5, rows[5]), (9, [9, 9, 9, 9]), (10, [9, 9])]
    df = spark.createDataFrame([(i, v, "x") for i, v in [*rows.items(), *odd]], "id long, vector array<long>, score string")
    got = sorted(tuple(r) for r in topk.top_k(df.where("id % 9 = 0"), df, 4).collect())
    assert got == brute({i: v for i, v in rows.items() if i % 9 == 0}, rows, 4)
    assert topk.top_k(df.limit(0), df, 4).count() == 0
    assert topk.top_k(df.where("id = 1"), df.where("id < 2"), 4).count() == 1


@pytest.mark.parametrize("share", [0, 0.05, 0.4, 0.99])
def test_scores_need_little_room_beside_them(share):
    draw = np.random.default_rng(3)
    queries, rows = (draw.integers(-200, 200, (n, width)) * (draw.random((n, width)) < share) * 1.0
                     for n, width in ((300, 9), (2000, 12)))
    tracemalloc.start()
    scores = topk.inner_products(queries, rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (scores == queries @ rows[:, :9].T).all()
    assert peak < 1.5 * scores.nbytes


def test_nearest_embeddings(spark, data_dir):
    rows = {r["vec_id"]: [math.floor(256 * x) for x in r["embedding"]]
            for r in pq.read_table(f"{data_dir}/embeddings.parquet").to_pylist()
            if r["embedding"] is not None and all(x is not None and math.isfinite(x) for x in r["embedding"])}
    got = sorted(tuple(r) for r in topk.nearest_embeddings(spark, data_dir).collect())
    assert got == brute({i: v for i, v in rows.items() if i % 50 == 0}, rows, 5)
