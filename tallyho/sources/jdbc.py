"""Relational stores over JDBC, read in parallel and read-only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Keys looked at per range when ranges are chosen.
SAMPLED_KEYS = 256


def key_ranges(keys: DataFrame, column: str, count: int) -> list[str]:
    """``count`` conditions on a text key, for about equally many rows each, that cover every row once.

    The cuts are quantiles of a sample of the store's own keys, spread by a hash. A row belongs to the first cut
    that its key is below, as the store compares texts, so its collation makes no row fall out or
    come twice. Rows without a key come with the last range.
    """
    spread = (keys.select(column).where(F.col(column).isNotNull()).orderBy(F.xxhash64(column), column)
              .limit(SAMPLED_KEYS * count))
    sample = sorted(r[0] for r in spread.collect())
    cuts = sorted({sample[len(sample) * i // count] for i in range(1, count)}) if sample else []
    texts = ["'" + cut.replace("'", "''") + "'" for cut in cuts]
    ranges = [" AND ".join([*(f'"{column}" >= {t}' for t in texts[:i]), *(f'"{column}" < {t}' for t in texts[i:i + 1])])
              for i in range(len(texts) + 1)]
    return [*ranges[:-1], f'({ranges[-1]}) OR "{column}" IS NULL'] if texts else ["1 = 1"]


def read_jdbc(spark: SparkSession, url: str, table: str, *,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None,
              predicates: list[str] | None = None, fetch_size: int = 10_000,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Read a table from a JDBC store.

    With a numeric ``partition_column`` and bounds the read is split into
    ``num_partitions`` range queries that run on the executors in parallel. For a text
    ``partition_column`` leave the bounds out: the ranges are then chosen from the store's keys, which are
    read once for that (see :func:`key_ranges`). With ``predicates`` there is one query per condition (ranges of a text key,
    for example), which together must cover every row once; without either the
    whole table comes through one connection. ``fetch_size`` rows are held at a
    time. Filters and
    column selections on the result are pushed into the SQL sent to the store.
    Nothing is written back.
    """
    if partition_column is not None and num_partitions and lower_bound is None and upper_bound is None:
        keys = read_jdbc(spark, url, table, fetch_size=fetch_size, properties=properties)
        predicates = key_ranges(keys, partition_column, num_partitions)
    properties = {"fetchsize": str(fetch_size), **(properties or {})}
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=properties)
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("partitioned reads need lower_bound, upper_bound and num_partitions")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, *, mode: str = "append",
               properties: dict[str, str] | None = None) -> None:
    """Append (or otherwise write) named columns to a JDBC table, one transaction per task."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
