"""Quality classifier: held-out accuracy, additivity and odd inputs."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq

from tallyho.llm import quality_model as quality


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = {r["doc_id"]: r["quality"] for r in pq.read_table(f"{folder}/labels.parquet").to_pylist()}
    rows = [r for r in quality.document_quality_scores(spark, folder).collect() if r.held_out and r.doc_id in labels]
    assert len(rows) > 500
    assert np.mean([r.predicted == labels[r.doc_id] for r in rows]) > 0.98
    assert all(0 <= r.score <= 1 for r in rows)


def test_a_pair_of_features_is_learnt():
    draw = np.random.default_rng(0)
    x = draw.random((4000, len(quality.FEATURES)))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)  # neither feature tells anything by itself
    model = quality.AdditiveModel.fit(x, y)
    assert (0, 1) in model.pairs
    assert ((model.score(x) > 0.5) == y).mean() > 0.9


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (2, ""), (3, "\n\n")], "doc_id long, text string")
    no_labels = spark.createDataFrame([], "doc_id long, quality int")
    scored = quality.score_quality(df, "text", quality.fit_quality_model(df, no_labels))
    assert [r.score for r in scored.collect()] == [0.5] * 4
    assert scored.limit(0).count() == 0
