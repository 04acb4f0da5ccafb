"""Whitened components against a plain eigendecomposition."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyho.llm import whitening


@pytest.mark.parametrize("spectrum", [[5, 3, 2, 1, 1e-9], [2, 2, 2, 1], [1, 1, 1], [4, 4 - 1e-7, 0, 0, 0, -1], [7]])
def test_components_of_known_spectra(spectrum):
    rotation = np.linalg.qr(np.random.default_rng(1).standard_normal((len(spectrum), len(spectrum))))[0]
    a = rotation @ np.diag(spectrum) @ rotation.T
    values, vectors = whitening.components((a + a.T) / 2, 4)
    assert np.allclose(values, sorted(spectrum, reverse=True)[:4], atol=1e-13)
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-13)
    assert np.allclose(a @ vectors.T, vectors.T * values, atol=1e-13)


def brute(rows: dict[int, list[int]]) -> dict:
    fit = np.array(sorted({tuple(v) for v in rows.values()}), float)
    mean = fit.mean(axis=0)
    values, vectors = np.linalg.eigh((fit - mean).T @ (fit - mean) / len(fit))
    sums, n = [int(s) for s in fit.sum(axis=0)], len(fit)
    top = np.argsort(-values)[:4]
    return {(i, k + 1): (n, sum((n * x - s) ** 2 for x, s in zip(v, sums)), (np.array(v) - mean) @ vectors[:, t] / math.sqrt(values[t]),
                         values[t] / values.sum()) for i, v in rows.items() for k, t in enumerate(top)}


def test_whitened_embeddings(spark, data_dir):
    rows = {r["vec_id"]: [math.floor(256 * x) for x in r["embedding"]]
            for r in pq.read_table(f"{data_dir}/embeddings.parquet").to_pylist()
            if r["embedding"] is not None and all(x is not None and math.isfinite(x) for x in r["embedding"])}
    want = brute(rows)
    got = whitening.whitened_embeddings(spark, data_dir).collect()
    assert {(r.vec_id, r.component) for r in got} == set(want)
    signs = {k: np.sign(sum(r.whitened * want[r.vec_id, k][2] for r in got if r.component == k)) for k in range(1, 5)}
    for r in got:
        n, deviation, white, explained = want[r.vec_id, r.component]
        assert (r.n, r.deviation) == (n, deviation)
        assert r.whitened == pytest.approx(signs[r.component] * white, abs=1e-9)
        assert r.explained == pytest.approx(explained) and r.identity_error < 1e-10


def test_odd_vectors(spark):
    rows = [(1, [1, 2]), (1, [1, 2]), (2, [3]), (3, None), (4, [1, None]), (5, []), (None, [-4, 2])]
    df = spark.createDataFrame([(i, v, 0) for i, v in rows], "id long, vector array<long>, component int")
    got = whitening.whiten(df).collect()
    assert sorted((r.id or 0, r.component) for r in got) == [(0, 1), (0, 2), *[(1, 1)] * 2, *[(1, 2)] * 2, (2, 1), (2, 2), (5, 1), (5, 2)]
    assert {r.n for r in got} == {4} and sum(r.explained for r in got if r.id == 2) == pytest.approx(1)
    assert whitening.whiten(df.limit(0)).count() == whitening.whiten(df.where("id = 1")).count() == 0


def test_great_numbers_stay_exact(spark):
    rows = {1: [1 << 40, 3], 2: [-(1 << 40), 5], 3: [7, -(1 << 30)]}
    df = spark.createDataFrame(list(rows.items()), "id long, vector array<long>")
    want = {i: v[1] for (i, _), v in brute(rows).items()}
    assert {r.id: int(r.deviation) for r in whitening.whiten(df).collect()} == want
