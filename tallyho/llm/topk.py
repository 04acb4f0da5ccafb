"""Exact top-k search by inner product, term at a time.

Candidates lie in blocks; each block holds, per dimension, a posting list of the rows with a weight
there. A query's non-zero weights scatter the weighted postings into a dense array of scores, one
per row of the block. The k best of each block are found by partition selection and merged.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Rows of one candidate block and of one query block; they bound a task's memory, not the search.
BLOCK_ROWS = 8192
QUERY_ROWS = 512
#: Queries whose scores grow together; few enough for these to stay in a processor's cache.
TOGETHER = 32


def _blocks(vectors: DataFrame, rows: int, total: int) -> DataFrame:
    """One packed row per block: its number, ids and weights. Repeated ids count once."""
    width = max(1, math.ceil(total / rows))

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        again = part["id"].duplicated(keep=False)
        first = part[again].assign(key=part["vector"][again].map(tuple)).sort_values(["id", "key"]).drop_duplicates("id")
        part = pd.concat([part[~again], first])
        sizes = part["vector"].map(len).to_numpy(np.int64)
        return pd.DataFrame({"block": part["block"].iloc[:1], "ids": [part["id"].to_numpy(np.int64).tobytes()],
                             "sizes": [sizes.tobytes()],
                             "weights": [np.concatenate(part["vector"].to_list()).astype(np.float64).tobytes()]})

    numbered = vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(width)).cast("int"))
    return numbered.groupBy("block").applyInPandas(pack, "block int, ids binary, sizes binary, weights binary")


def _dense(sizes: bytes, weights: bytes) -> np.ndarray:
    """Matrix with a row per vector; shorter vectors end in zeros. The weights of a term lie together."""
    n = np.frombuffer(sizes, np.int64)
    out = np.zeros((len(n), n.max(initial=0)), order="F")
    out[np.arange(out.shape[1]) < n[:, None]] = np.frombuffer(weights)
    return out


def inner_products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Scores of all rows for every query, added up term by term."""
    scores = np.zeros((len(queries), len(rows)))
    for at in range(0, len(queries), TOGETHER):
        some, sums = queries[at:at + TOGETHER], scores[at:at + TOGETHER]
        for term in range(min(queries.shape[1], rows.shape[1])):
            asking, posting = np.flatnonzero(some[:, term]), np.flatnonzero(rows[:, term])
            if 16 * len(asking) * len(posting) < sums.size:
                sums[np.ix_(asking, posting)] += np.multiply.outer(some[asking, term], rows[posting, term])
            else:  # adding zeros too is faster than picking the places
                sums += np.multiply.outer(some[:, term], rows[:, term])
    return scores


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> pd.DataFrame:
    """The k best rows of one block for every query, ties to the smaller id; a query never finds itself."""
    scores = inner_products(queries, rows)
    scores[query_ids[:, None] == ids] = -np.inf
    if k < len(ids):
        edge = np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k]
        who, which = np.nonzero((scores >= edge[:, None]) & np.isfinite(scores))  # all ties at the edge
    else:
        who, which = np.nonzero(np.isfinite(scores))
    found = pd.DataFrame({"query_id": query_ids[who], "vec_id": ids[which], "score": scores[who, which].astype(np.int64)})
    found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return found.groupby("query_id", sort=False).head(k)


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """For each query the k candidates with the highest inner product: query_id, rank, vec_id, score.

    Both sides have `id` (long) and `vector` (array of whole numbers below 2**26, so that sums stay
    exact); other columns are ignored. Vectors that are null or hold a null take no part, vectors of
    different length are compared as if padded with zeros. Rows that repeat an id count once, by the
    smallest vector. A candidate with the query's own id is left out.
    """
    whole = "vector is not null and not exists(vector, x -> x is null)"
    queries, candidates = (df.select("id", "vector").where(whole) for df in (queries, candidates))
    n_queries, n_candidates = queries.count(), candidates.count()
    groups = max(1, math.ceil(n_queries / QUERY_ROWS))
    asked = _blocks(queries, QUERY_ROWS, n_queries).select(
        F.col("block").alias("group"), *(F.col(c).alias(f"q_{c}") for c in ("ids", "sizes", "weights")))
    # Every candidate block meets every query block: the stated query set runs over all rows.
    pairs = (_blocks(candidates, BLOCK_ROWS, n_candidates)
             .withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
             .join(asked, "group").repartition("group", "block"))

    def search(parts):
        for part in parts:
            for row in part.itertuples():
                yield search_block(np.frombuffer(row.q_ids, np.int64), _dense(row.q_sizes, row.q_weights),
                                   np.frombuffer(row.ids, np.int64), _dense(row.sizes, row.weights), k)

    found = pairs.mapInPandas(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest other vectors, by quantised inner product, of every fiftieth embedding."""
    vectors = (spark.read.parquet(f"{data_dir}/embeddings.parquet")
               .where("embedding is not null and not exists(embedding, x -> x is null or isnan(x) or "
                      "abs(x) = double('infinity'))")
               .select(F.col("vec_id").alias("id"),
                       F.expr("transform(embedding, x -> floor(256 * double(x)))").alias("vector")))
    return top_k(vectors.where("id % 50 = 0"), vectors, 5)
