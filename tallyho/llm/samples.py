"""Bounded, repeatable samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def training_fold():
    """Condition on `doc_id`: true for the four fifths of documents that models may learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 != 0


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Columns text and label of at most `rows` labelled documents, chosen by a hash of their id.

    `labels` has doc_id and the column `label`; null labels are left out. Only ids are sorted, and
    only the chosen ones, at most `rows`, are sent to the tasks that read the texts.
    """
    chosen = (labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
