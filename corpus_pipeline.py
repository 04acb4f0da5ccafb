"""The corpus pipeline: from raw documents to packed training sequences.

Every stage takes (spark, docs, data_dir) and returns a DataFrame. Its result is written as Parquet and
read again as the next stage's `docs`. All stages but the last return the columns of documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm import language, line_quality, near_duplicates, packing, personal_data
from tallyho.session import materialize


def _kept(docs: DataFrame, judge: Callable[[DataFrame, str, list[str]], DataFrame], condition: str) -> DataFrame:
    """The rows of `docs` whose verdict meets `condition`; other columns may bear the verdict's names."""
    names = [f"kept_{i}" for i in range(len(docs.columns))]
    judged = judge(docs.toDF(*names), names[docs.columns.index("text")], names)
    return judged.where(condition).select(*names).toDF(*docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents with enough words, little repetition and mostly content lines."""
    model = line_quality.fit_line_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return _kept(docs, lambda df, text, keep: line_quality.apply_rules(df, text, model, keep), "kept")


def language_id(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that are in one of the languages the corpus is labelled with."""
    model = language.fit_language_model(docs, calibrated=True)
    return _kept(docs, lambda df, text, keep: language.identify(df, text, model, keep),
                 f"lang_pred <> '{language.UNDETERMINED}'")


def near_duplicate_join(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares most five-word shingles."""
    return near_duplicates.without_near_duplicates(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts and bring the lengths up to date."""
    clean = personal_data.redact(docs, "text", personal_data.fit_trees(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def best_fit_packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and place them in sequences of at most 4096 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("language id", language_id),
    ("near duplicates", near_duplicate_join),
    ("personal data", redact_personal_data),
    ("packing", best_fit_packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
