"""The corpus pipeline on small tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_keep_columns_and_drop_junk(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, data_dir)
        assert out.schema.simpleString() == docs.schema.simpleString(), name
        docs = spark.createDataFrame(out.toArrow())
        assert before * 0.5 < docs.count() <= before
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_texts_in_other_languages_are_dropped(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").where("doc_id < 4000")
    unlabelled = docs.withColumn("lang", F.expr("nullif(lang, 'es')"))  # so Spanish is not learnt
    kept = corpus_pipeline.language_id(spark, unlabelled, data_root).select("doc_id")
    share = {r.lang: r.share for r in docs.join(kept.withColumn("kept", F.lit(1)), "doc_id", "left").groupBy("lang").agg(
        F.avg(F.coalesce("kept", F.lit(0))).alias("share")).collect()}
    assert share.pop("es") < 0.2
    assert min(share.values()) > 0.99


def test_empty_and_extra_columns(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").selectExpr("*", "1 as kept", "2 as lang_pred", "3 as key")
    for rows in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            stage(spark, rows, f"{data_root}/sf0.001").count()
