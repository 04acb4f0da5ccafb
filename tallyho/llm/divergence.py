"""How far the sources of a language diverge in their use of words.

Each source's word counts are a column over the vocabulary of its language. The vocabulary is put in
an order that brings words with equal counts together, so every column becomes a few runs of equal
counts. Two columns are compared run by run: where their runs overlap, one value times the length of
the overlap stands for all words there. Blocks of the vocabulary are compared in separate tasks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyho.session import materialize

#: Distinct words that a task holds before it hands them on.
HELD_WORDS = 1 << 19

#: Shares of words are whole billionths.
SCALE = 10**9

#: ASCII letters and everything outside ASCII, on UTF-8 bytes in lower case.
WORD = rb"[a-z\x80-\xff]+"


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words_of = re.compile(WORD).findall
    counts: dict[tuple[str, str], Counter] = {}
    documents: dict[tuple[str, str], Counter] = {}

    def made() -> Iterator[pa.RecordBatch]:
        for (lang, source), group in counts.items():
            words = list(group)
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * len(words), pa.string()), pa.array([source] * len(words), pa.string()),
                pa.array([w.decode() for w in words], pa.string()), pa.array(group.values(), pa.int64()),
                pa.array([documents[lang, source][w] for w in words], pa.int64())],
                names=["lang", "source", "word", "n", "documents"])
        counts.clear()
        documents.clear()

    held = 0
    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
            found = Counter(words_of(text.encode().lower()))  # bytes.lower() changes A-Z alone
            group = counts.setdefault((lang, source), Counter())
            held -= len(group)
            group.update(found)
            documents.setdefault((lang, source), Counter()).update(found.keys())
            held += len(group)
            if held > HELD_WORDS:
                yield from made()
                held = 0
    yield from made()


def word_counts(documents: DataFrame, least: int) -> DataFrame:
    """Per language and word in at least `least` of its documents: lang, word, counts by source."""
    parts = documents.select("lang", "source", "text").mapInArrow(
        _count_words, "lang string, source string, word string, n long, documents long")
    per_source = parts.groupBy("lang", "source", "word").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    return (per_source.groupBy("lang", "word").agg(F.sum("documents").alias("documents"),
                                                   F.sort_array(F.collect_list(F.struct("source", "n"))).alias("counts"))
            .where(F.col("documents") >= least).select("lang", "word", "counts"))


def run_lengths(words: DataFrame) -> DataFrame:
    """The columns of all sources as runs: lang, block, size, source, lengths, counts.

    A block is one Arrow batch of neighbours in the order of counts, so it fits a task at any size of
    the vocabulary. Sources without any word of a block have no row there.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for at, batch in enumerate(batches):
            for lang, part in batch.groupby("lang", sort=False):
                columns: dict[str, np.ndarray] = {}
                for i, counts in enumerate(part["counts"]):
                    for c in counts:
                        columns.setdefault(c["source"], np.zeros(len(part), np.int64))[i] = c["n"]
                rows = []
                for source, column in columns.items():
                    starts = np.flatnonzero(np.diff(column, prepend=-1))
                    rows.append((lang, f"{part['part'].iloc[0]}/{at}", len(part), source,
                                 np.diff(starts, append=len(column)), column[starts]))
                yield pd.DataFrame(rows, columns=["lang", "block", "size", "source", "lengths", "counts"])

    ordered = words.repartitionByRange("lang", "counts", "word").sortWithinPartitions("lang", "counts")
    return ordered.select("lang", "counts", F.spark_partition_id().alias("part")).mapInPandas(
        encode, "lang string, block string, size long, source string, lengths array<long>, counts array<long>")


def _share(count: int, total: int) -> int:
    return 1 + SCALE * (count + 1) // total


def compare_block(block: pd.DataFrame) -> pd.DataFrame:
    """What one block adds to the divergence of every source from every other.

    `block` has a row per source of the language: lang, source, total, size, lengths, counts; the
    last two are null for a source without any word of the block.
    """
    size = int(block["size"].iloc[0])
    stops, shares = [], []
    for total, lengths, counts in zip(block["total"], block["lengths"], block["counts"]):
        if lengths is None:
            lengths, counts = [size], [0]
        stops.append(np.cumsum(lengths))
        shares.append(np.array([_share(int(c), int(total)) for c in counts], np.int64))
    values = []
    for a in range(len(block)):
        for b in range(len(block)):
            if a != b:
                cuts = np.union1d(stops[a], stops[b])
                p, q = (shares[i][np.searchsorted(stops[i], cuts)] for i in (a, b))
                values.append((a, b, int(((p - q) ** 2 // q * np.diff(cuts, prepend=0)).sum())))
    a, b, value = (list(v) for v in zip(*values)) if values else ([], [], [])
    return pd.DataFrame({"lang": block["lang"].iloc[0], "source": block["source"].iloc[a].to_numpy(),
                         "item": block["source"].iloc[b].to_numpy(), "value": np.array(value, np.int64)})


def source_divergence(documents: DataFrame, least: int = 3, top: int = 200) -> DataFrame:
    """Sources of one language ranked by how differently they use its words, and the words that stand out.

    `documents` has text, lang and source, where null counts as empty; other columns are ignored.
    Returns lang, source, part, item, value, rank. In part `pair` the item is another source of the
    language, in part `term` one of the `top` words that the source uses more than the language does.
    A word's share is p = 1 + floor(10^9 * (count + 1) / (words + vocabulary)) over words in at least
    `least` documents of the language; values are floor((p - q)^2 / q), summed over all words for pairs.
    Ties go to the smaller item. Repeated documents all count; a language with a single source, or
    without such words, has no words that stand out, and its sources are at distance 0.
    """
    documents = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    words = materialize(word_counts(documents, least), "word_counts")
    size = words.groupBy("lang").agg(F.count("*").alias("vocabulary"))
    used = words.select("lang", "word", F.explode("counts").alias("c")).select("lang", "word", "c.*")
    occurring = documents.select("lang", "source").distinct()
    groups = materialize(
        occurring.join(used.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left")
        .join(size, "lang", "left").fillna(0, ["n", "vocabulary"])
        .select("lang", "source", "n", "vocabulary", (F.col("n") + F.col("vocabulary")).alias("total")), "word_groups")

    columns = materialize(run_lengths(words), "run_lengths")
    blocks = columns.select("lang", "block", "size").distinct()
    filled = groups.join(blocks, "lang").join(columns.drop("size"), ["lang", "block", "source"], "left")
    parts = filled.select("lang", "block", "source", "total", "size", "lengths", "counts").groupBy("lang", "block").applyInPandas(
        compare_block, "lang string, source string, item string, value long")
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    sums = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.join(sums, ["lang", "source", "item"], "left").fillna(0, ["value"]).withColumn("part", F.lit("pair"))

    share = "1 + cast({0} + 1 as decimal(19,0)) * {1} div {2}".format
    language = groups.groupBy("lang").agg((F.sum("n") + F.first("vocabulary")).alias("all_total"))
    everywhere = F.aggregate("counts", F.lit(0).cast("long"), lambda a, c: a + c["n"]).alias("all_n")
    terms = (words.select("lang", "word", everywhere, F.explode("counts").alias("c")).select("lang", "word", "all_n", "c.*")
             .join(groups.select("lang", "source", "total"), ["lang", "source"]).join(language, "lang")
             .select("lang", "source", F.lit("term").alias("part"), F.col("word").alias("item"),
                     F.expr(share("n", SCALE, "total")).alias("p"), F.expr(share("all_n", SCALE, "all_total")).alias("q"))
             .where("p > q").withColumn("value", F.expr("(p - q) * (p - q) div q")))

    columns_out = ["lang", "source", "part", "item", "value"]
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = [df.select(columns_out).withColumn("rank", F.row_number().over(order)) for df in (pairs, terms)]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence of the sources of all documents, language by language."""
    return source_divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))
