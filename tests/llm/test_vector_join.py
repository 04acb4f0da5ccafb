"""Near-duplicate vectors against a comparison of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyho.llm import vector_join


def brute(rows: list[tuple], threshold: float) -> list[tuple]:
    """Rows of (id, label, vector) with unique ids."""
    width = max((len(v) for _, _, v in rows if v), default=0)
    units = {}
    for i, label, v in rows:
        if label is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v):
            x = np.pad(np.array(v, float), (0, width - len(v)))
            units[i] = (label, x / np.linalg.norm(x))
    ids = list(units)
    x = np.array([units[i][1] for i in ids]).reshape(len(ids), -1)
    labels = [units[i][0] for i in ids]
    linked = (x @ x.T >= threshold) & np.array([[a == b for b in labels] for a in labels], bool).reshape(len(ids), len(ids))
    root = {i: i for i, _, _ in rows}
    for _ in ids:
        before = dict(root)
        for a, row in zip(ids, linked):
            root[a] = min(root[ids[j]] for j in np.flatnonzero(row))
        if root == before:
            break
    links = {i: int(row.sum()) - 1 for i, row in zip(ids, linked)}
    return sorted((i, links.get(i, 0), root[i], root[i] == i) for i, _, _ in rows)


def test_embeddings(spark, data_dir):
    rows = [(r["vec_id"], r["label"], r["embedding"]) for r in pq.read_table(f"{data_dir}/embeddings.parquet").to_pylist()]
    got = vector_join.near_duplicate_embeddings(spark, data_dir).collect()
    assert sorted(map(tuple, got)) == brute(rows, 0.93)


@pytest.mark.parametrize("kind", ["float", "double"])
def test_small_blocks_chains_copies_and_odd_rows(spark, monkeypatch, kind):
    for name, size in (("BLOCK_ROWS", 6), ("LEAF_ROWS", 3), ("FAN_OUT", 2)):
        monkeypatch.setattr(vector_join, name, size)
    draw = np.random.default_rng(3)
    chain = [(i, 1, [math.cos(i / 9), math.sin(i / 9)]) for i in range(40)]
    cloud = [(i, int(draw.integers(1, 3)), [float(np.float32(x)) for x in draw.standard_normal(3)]) for i in range(40, 160)]
    copies = [(200 + i, 2, [0.5, -0.0, 0.25]) for i in range(30)] + [(240, 2, [0.5, 0.0, 0.25]), (241, 2, [1.0, 0.0, 0.5])]
    odd = [(300, None, [1.0]), (301, 1, None), (302, 1, [None, 1.0]), (303, 1, [math.nan]), (304, 1, [0.0, 0.0]), (305, 1, []),
           (306, 1, [math.inf]), (307, 1, [1e30]), (308, 1, [3.0, 0.0, 0.0])]
    rows = [(i, label, v and [None if x is None else float(np.float32(x)) for x in v]) for i, label, v in chain + cloud + copies + odd]
    df = spark.createDataFrame([(*r, "x") for r in rows], f"id long, label int, vector array<{kind}>, node string")
    assert sorted(map(tuple, vector_join.near_vector_groups(df, 0.97).collect())) == brute(rows, 0.97)


def test_repeated_and_missing_ids_and_no_rows(spark):
    df = spark.createDataFrame([(5, "a", [1.0]), (5, "a", [1.0]), (None, "a", [2.0]), (None, "b", [1.0])], "id long, label string, vector array<double>")
    got = vector_join.near_vector_groups(df, 0.9).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, [(5, 2, 5, True), (5, 2, 5, False), (None, 2, 5, False), (None, 0, None, True)]))
    assert vector_join.near_vector_groups(df.limit(0), 0.9).count() == 0
