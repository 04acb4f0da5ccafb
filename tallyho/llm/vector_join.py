"""Groups of nearly parallel vectors, found by an epsilon grid order join.

Unit vectors whose cosine is at least t lie within sqrt(2 - 2t) of each other. They are turned so that
their leading principal dimensions come first, and sorted by the cells of a grid over these. Any
interval of this sequence has a box around it; two intervals whose boxes are further apart than that
distance hold no link. The join halves intervals and goes on only where boxes are close: first over
blocks of the sequence, as joins of their boxes, then inside the tasks that compare two blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyho.llm.components import components
from tallyho.llm.whitening import dense, moments
from tallyho.session import materialize

#: Vectors in a block, and intervals so short that all their vectors are compared.
BLOCK_ROWS = 4096
LEAF_ROWS = 512

#: Leading dimensions that boxes and cells cover, and children of an interval in the join of boxes.
BOX_DIMENSIONS = 12
FAN_OUT = 16


def _unit(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision; the first step keeps squares in range."""
    x = x.astype(float)
    x = x / np.abs(x).max(axis=1, keepdims=True, initial=np.finfo(float).tiny)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _digests(vectors: DataFrame) -> DataFrame:
    """Columns id, label and vector plus `node`, equal for equal vectors of a label; null for those that link with nothing."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = []
            for label, vector in zip(batch.column("label"), batch.column("vector")):
                node = None
                if label.is_valid and vector.is_valid and not vector.values.null_count:
                    x = np.trim_zeros(vector.values.to_numpy(zero_copy_only=False), "b") + 0.0  # -0.0 becomes 0.0
                    if len(x) and np.isfinite(x).all():
                        node = blake2b(x.tobytes() + str(label).encode(), digest_size=16).hexdigest()
                nodes.append(node)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nodes, pa.string())], names=[*batch.schema.names, "node"])

    types = ", ".join(f"{c} {vectors.schema[c].dataType.simpleString()}" for c in ("id", "label", "vector"))
    return vectors.select("id", "label", "vector").mapInArrow(add, types + ", node string")


def _rotation(nodes: DataFrame) -> np.ndarray:
    """The leading principal directions of the unit vectors, as columns.

    Any orthonormal directions give right results, so they are fitted on rounded vectors.
    """
    def rounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.rint(1024 * _unit(dense(batch.column(0)))).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(list(x), pa.list_(pa.int64()))], names=["vector"])

    fit = moments(nodes.select("vector").mapInArrow(rounded, "vector array<long>"))
    return np.linalg.eigh(fit.covariance())[1][:, ::-1][:, :BOX_DIMENSIONS]


def _project(x: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    return _unit(x) @ rotation[:x.shape[1]]


def _blocks(nodes: DataFrame, rotation: np.ndarray, distance: float) -> DataFrame:
    """Vectors in grid order, packed in blocks: label, block, low and high (the box), nodes, copies, width, data."""
    kind = np.float32 if nodes.schema["vector"].dataType.elementType.simpleString() == "float" else np.float64

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grid = np.floor(_project(dense(batch.column("vector")), rotation) / distance).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(grid), pa.list_(pa.int32()))],
                                             names=[*batch.schema.names, "cell"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for at, batch in enumerate(batches):
            x = dense(batch.column("vector")).astype(kind)
            place = _project(x, rotation)
            labels = batch.column("label").to_pylist()
            edges = [0, *(i for i in range(1, len(labels)) if labels[i] != labels[i - 1]), len(labels)]
            rows = []
            for first, last in zip(edges, edges[1:]):
                for start in range(first, last, BLOCK_ROWS):
                    part = slice(start, min(last, start + BLOCK_ROWS))
                    rows.append({
                        "label": labels[start], "block": f"{batch.column('part')[0].as_py():05}/{at:06}/{start:06}",
                        "low": place[part].min(axis=0), "high": place[part].max(axis=0),
                        "nodes": batch.column("node")[part].to_pylist(),
                        "copies": batch.column("copies")[part].to_pylist(), "width": x.shape[1], "data": x[part].tobytes()})
            yield pa.RecordBatch.from_pylist(rows, schema=packed)

    label = nodes.schema["label"].dataType.simpleString()
    packed = pa.schema([
        ("label", nodes.limit(0).select("label").toArrow().schema.field(0).type), ("block", pa.string()),
        ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64())), ("nodes", pa.list_(pa.string())),
        ("copies", pa.list_(pa.int64())), ("width", pa.int32()), ("data", pa.binary())])
    columns = ", ".join(f"{c} {nodes.schema[c].dataType.simpleString()}" for c in nodes.columns)
    ordered = (nodes.mapInArrow(cells, columns + ", cell array<int>").repartitionByRange("label", "cell", "node")
               .sortWithinPartitions("label", "cell", "node").withColumn("part", F.spark_partition_id()))
    return ordered.mapInArrow(pack, f"label {label}, block string, low array<double>, high array<double>, "
                                    "nodes array<string>, copies array<long>, width int, data binary")


def _gap(low_a: Column, high_a: Column, low_b: Column, high_b: Column, dimensions: int) -> Column:
    """Squared distance of two boxes."""
    zero = F.lit(0.0)
    return sum((F.pow(F.greatest(zero, low_a[i] - high_b[i], low_b[i] - high_a[i]), 2) for i in range(dimensions)), zero)


def _near_blocks(blocks: DataFrame, distance: float, dimensions: int) -> DataFrame:
    """Pairs of blocks (a, b) of one label, a <= b, whose boxes are within `distance`.

    Starts with each label's whole sequence joined with itself and replaces every pair of close
    intervals by the pairs of their parts, until the parts are single blocks.
    """
    sequence = Window.partitionBy("label").orderBy("block")
    boxes = materialize(blocks.select("label", "block", "low", "high").withColumn("at", F.row_number().over(sequence) - 1), "boxes")
    longest = boxes.agg(F.max("at")).head()[0] or 0
    pairs = boxes.select("label", F.lit(0).alias("a"), F.lit(0).alias("b")).distinct()
    for level in reversed(range(math.ceil(math.log(longest + 1, FAN_OUT)) + 1)):
        width = FAN_OUT**level
        parts = boxes.groupBy("label", F.floor(F.col("at") / width).cast("int").alias("part")).agg(
            F.array(*[F.min(F.col("low")[i]) for i in range(dimensions)]).alias("low"),
            F.array(*[F.max(F.col("high")[i]) for i in range(dimensions)]).alias("high"), F.min("block").alias("block"))
        sides = [parts.select("label", F.floor(F.col("part") / FAN_OUT).cast("int").alias(s), F.col("part").alias(f"{s}_part"),
                              *(F.col(c).alias(f"{s}_{c}") for c in ("low", "high", "block"))) for s in "ab"]
        close = _gap(*(F.col(f"{s}_{c}") for s in "ab" for c in ("low", "high")), dimensions) <= distance**2 * (1 + 1e-9)
        pairs = pairs.select("label", "a", "b").join(sides[0], ["label", "a"]).join(sides[1], ["label", "b"])
        pairs = pairs.where("a_part <= b_part").where(close).select(
            "label", F.col("a_part").alias("a"), F.col("b_part").alias("b"), "a_block", "b_block")
    return pairs.select(F.col("a_block").alias("a"), F.col("b_block").alias("b"))


def _hang(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """`root`, the smallest member of each row's group, after the links a-b joined groups."""
    while True:
        before = root
        root = before.copy()
        low = np.minimum(before[a], before[b])
        for end in (before[a], before[b]):
            np.minimum.at(root, end, low)
        while (up := root[root]).tolist() != root.tolist():
            root = up
        root = np.minimum(root, root[before])
        if np.array_equal(root, before):
            return root


def join_blocks(x: np.ndarray, place: np.ndarray, copies: np.ndarray, border: int, threshold: float,
                distance: float) -> tuple[np.ndarray, np.ndarray]:
    """Links between rows before and from `border` on, or among all rows if it is 0: their number per row and the groups they make.

    A link counts as often as the other row has copies. Groups are given by their smallest row.
    """
    links, root = np.zeros(len(x), np.int64), np.arange(len(x))
    waiting = [((0, border), (border, len(x)))] if border else [((0, len(x)), (0, len(x)))]
    while waiting:
        a, b = waiting.pop()
        (a0, a1), (b0, b1) = a, b
        if a0 == a1 or b0 == b1:
            continue
        near, far = place[a0:a1], place[b0:b1]
        gap = np.maximum(0, np.maximum(near.min(axis=0) - far.max(axis=0), far.min(axis=0) - near.max(axis=0)))
        if (gap**2).sum() > distance**2 * (1 + 1e-9):
            continue
        if max(a1 - a0, b1 - b0) > LEAF_ROWS:
            halves = [[(lo, (lo + hi) // 2), ((lo + hi) // 2, hi)] if hi - lo > LEAF_ROWS else [(lo, hi)] for lo, hi in (a, b)]
            waiting += [(p, q) for p in halves[0] for q in halves[1] if a != b or p <= q]
            continue
        linked = x[a0:a1] @ x[b0:b1].T >= threshold
        if a == b:
            linked = np.triu(linked, 1)
        links[a0:a1] += linked @ copies[b0:b1]
        links[b0:b1] += copies[a0:a1] @ linked
        i, j = np.nonzero(linked)
        if len(i):
            root = _hang(root, i + a0, j + b0)
    return links, root


def _compare(rotation: np.ndarray, threshold: float, distance: float, kind: type):
    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        pair = pair.sort_values("block")
        width = int(pair["width"].max())
        parts = [np.frombuffer(d, kind).reshape(-1, w) for d, w in zip(pair["data"], pair["width"])]
        x = _unit(np.vstack([np.pad(p, ((0, 0), (0, width - p.shape[1]))) for p in parts]))
        links, root = join_blocks(x, x @ rotation[:width], np.concatenate(list(pair["copies"])).astype(np.int64),
                                  len(parts[0]) if len(parts) > 1 else 0, threshold, distance)
        nodes = np.concatenate(list(pair["nodes"]))
        found = np.flatnonzero(links)
        return pd.DataFrame({"node": nodes[found], "links": links[found], "other": nodes[root[found]]})
    return compare


def near_vector_groups(vectors: DataFrame, threshold: float) -> DataFrame:
    """Links vectors of one label whose cosine is at least `threshold` and groups what is linked, also through others.

    `vectors` has id (long), label and vector (array of float or double); other columns are ignored.
    Returns one row for every row: id, n_links (other rows linked with it directly), component_id (the
    smallest id of its group) and kept (true for one row of each group, one with that id).

    Rows with a null label, or whose vector is null, zero, empty or holds a null or non-finite entry, link
    with nothing and are kept. Shorter vectors count as if they ended in zeros. Rows that repeat an id
    are rows of their own; a null id counts as greater than all others.
    Equal vectors are compared once, as one vector with copies. Tasks hand on the number of links and
    one link per vector that holds its group together, not all pairs.
    """
    distance = math.sqrt(max(0.0, 2 - 2 * threshold))
    marked = _digests(vectors)
    rows = materialize(marked.select("id", "node", F.monotonically_increasing_id().alias("row")), "vector_rows")
    nodes = materialize(marked.where("node is not null").groupBy("node").agg(
        F.first("label").alias("label"), F.first("vector").alias("vector"), F.count("*").alias("copies")), "vectors")
    rotation = _rotation(nodes)
    kind = np.float32 if nodes.schema["vector"].dataType.elementType.simpleString() == "float" else np.float64
    blocks = materialize(_blocks(nodes, rotation, distance), "vector_blocks")
    pairs = _near_blocks(blocks, distance, rotation.shape[1])
    sides = pairs.select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("block"))
    found = materialize(
        sides.join(blocks.select("block", "nodes", "copies", "width", "data"), "block").groupBy("a", "b").applyInPandas(
            _compare(rotation, threshold, distance, kind), "node string, links long, other string"), "vector_links")

    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    grouped = nodes.select("node", "copies").join(counts, "node", "left").join(roots, "node", "left").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "node").alias("root"))
    placed = materialize(rows.join(grouped, "node", "left").select(
        "id", "row", F.coalesce("n_links", F.lit(0)).alias("n_links"), "root"), "vector_groups")
    first = placed.where("root is not null").groupBy("root").agg(
        F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "row")).alias("first"))
    return placed.join(first, "root", "left").select(
        "id", "n_links", F.when(F.col("root").isNull(), F.col("id")).otherwise(F.col("first.id")).alias("component_id"),
        (F.col("root").isNull() | (F.col("row") == F.col("first.row"))).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.93 or more, and which of each to keep."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), "label", F.col("embedding").alias("vector"))
    return near_vector_groups(vectors, 0.93).withColumnRenamed("id", "vec_id")
