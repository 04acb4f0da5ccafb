"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.session import materialize


def components(links: DataFrame) -> DataFrame:
    """For every linked node but the smallest of its component: `node` and `root`, that smallest one.

    `links` has the columns a and b. Nodes are hung on ever smaller neighbours until every component
    is a star. A node's smallest neighbour is a partial aggregate and the joins are plain ones, so a
    node with very many links is no group of its own in any task.
    """
    stars, before = materialize(_downward(links.select("a", "b")), "links"), None
    while (now := stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).head()) != before:
        before = now
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        hung = _downward(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        hung = materialize(hung, "links")
        root = hung.groupBy("a").agg(F.min("b").alias("root"))
        hung = hung.join(root, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(
            root.select("a", F.col("root").alias("b")))
        stars = materialize(_downward(hung), "links")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller node."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
