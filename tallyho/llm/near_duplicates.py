"""N-gram Jaccard join: groups of documents whose sets of word shingles nearly agree.

Documents with equal sets form a class, and one of each class goes on. Its shingles are hashed into a
wide bit sketch by exclusive or, one bit each, so two sketches differ in no more bits than the sets in
shingles. Sets of a given size and similarity differ in at most D shingles; of more than D blocks of the
sketch, some agree therefore. Sharing a block makes a candidate, which the sets verify.

A set whose partners must all agree with it in more than one block can do without that many less one. It
leaves out those that most documents share. Where every document counts blocks alike, two similar ones
still meet in a block that both keep. A second pass looks only at documents that met another. Shingles
that no other of them has differ from every partner's: they use up part of D, so more blocks must agree,
and more can be left out.

Each document is then compared with one document per block that it shares, the one with the fewest
shingles of its own; documents that this leaves in different groups are compared with each other. No link
between groups is lost, and a large group of near copies needs no comparison of all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyho.llm.batches import compute
from tallyho.llm.components import components
from tallyho.session import materialize

#: Rows that Python gets at once; texts and sets can be long.
BATCH_ROWS = 1000


def shingles(text: str, words: int) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles of `words` words, ASCII letters in lower case.

    Words are separated by ASCII white space. A shorter text is one shingle, a text without words none.
    """
    found = text.encode().lower().split()
    if len(found) < words:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(found), len(found))][:len(found)], np.uint64)
    codes = np.array(list(map(xxhash.xxh3_64_intdigest, found)), np.uint64)
    mixed = codes[:len(codes) - words + 1]
    for k in range(1, words):
        mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + codes[k:len(codes) - words + 1 + k]
    return np.unique(mixed * np.uint64(0xBF58476D1CE4E5B9) ^ mixed >> np.uint64(32))


class Bands:
    """Ranges of set sizes; sets that can be similar lie in the same band or in neighbouring ones."""

    def __init__(self, percent: int):
        self.percent = percent
        self.starts = [1, 1 + 100 // percent]

    def largest(self, band: int) -> int:
        """The size of the largest sets in the band."""
        while len(self.starts) < band + 2:
            self.starts.append(self.starts[-1] * 100 // self.percent + 1)
        return self.starts[band + 1] - 1

    def differing(self, sizes: int) -> int:
        """In how many shingles similar sets can differ that have so many together."""
        return (100 - self.percent) * sizes // (100 + self.percent)

    def of(self, size: int) -> int:
        while self.starts[-1] <= size:
            self.largest(len(self.starts) - 1)
        return int(np.searchsorted(self.starts, size, "right")) - 1

    def keys(self, codes: np.ndarray, lonely: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the sketch blocks, for the set's own band and for the one before it, with a tag each.

        `lonely` is the number of shingles that no other set has; `codes` are without them. A tag is twice
        the number of blocks that may be left out, plus 1 for odd bands. A block's bits are kept as the
        exclusive or of the codes that stand for them.
        """
        size = len(codes) + lonely
        own, out, tags = self.of(size), [np.zeros(0, np.uint64)], [np.zeros(0, np.int32)]
        folded = np.concatenate([np.zeros(1, np.uint64), np.bitwise_xor.accumulate(codes)])
        for band in range(max(0, own - 1), own + 1):
            most = self.differing(self.largest(band) + self.largest(band + 1))
            partner = min(self.largest(band + 1), size * 100 // self.percent)
            apart = self.differing(size + partner) - lonely
            if not most or apart < 0:
                continue  # no other set can be similar; equal ones are one class already
            blocks = most + 3 + most // 4
            ends = np.searchsorted((codes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32), np.arange(blocks + 1))
            place = np.arange(blocks, dtype=np.uint64) + np.uint64(band << 40)
            mixed = (folded[ends[1:]] ^ folded[ends[:-1]]) * np.uint64(0x94D049BB133111EB) + place
            out.append((mixed ^ mixed >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9))
            tags.append(np.full(blocks, 2 * (blocks - 1 - apart) + band % 2, np.int32))
        return np.concatenate(out), np.concatenate(tags)


def sketch(codes: np.ndarray) -> bytes:
    """Bit sketch of a set, two to four bits wide per shingle; each shingle flips one bit."""
    width = max(64, 1 << (2 * len(codes) - 1).bit_length())
    flipped = np.bincount((codes & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(flipped.astype(np.uint8), bitorder="little").tobytes()


def narrow_sketch(codes: np.ndarray) -> list[int]:
    """Bit sketch of a set in four whole numbers, which joins can compare as they look for pairs."""
    flipped = np.bincount((codes & np.uint64(255)).astype(np.int64), minlength=256) & 1
    return np.packbits(flipped.astype(np.uint8)).view(np.int64).tolist()


def distance(left: bytes, right: bytes) -> int:
    """Bits in which two sketches differ, the wider one folded to the other's width: at most the shingles
    that only one of the sets has."""
    short, long = sorted((left, right), key=len)
    folded, width = int.from_bytes(long, "little"), 8 * len(long)
    while width > 8 * len(short):
        width //= 2
        folded = (folded >> width) ^ (folded & ((1 << width) - 1))
    return (folded ^ int.from_bytes(short, "little")).bit_count()


def _unfold(df: DataFrame, columns: str) -> DataFrame:
    """One row per number in the binary columns that follow `row`, under the given names and types."""
    names = [c.split()[0] for c in columns.split(", ")]
    kinds = [{"long": np.int64, "int": np.int32}[c.split()[1]] for c in columns.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, 1000) for at in range(0, batch.num_rows, 1000)):
                held = [c.to_pylist() for c in part.columns[1:]]
                lengths = [len(v) // np.dtype(kinds[0]).itemsize for v in held[0]]
                ids = part.column(0).take(pa.array(np.repeat(np.arange(len(lengths)), lengths)))
                values = [pa.array(np.frombuffer(b"".join(v), kind)) for v, kind in zip(held, kinds)]
                yield pa.RecordBatch.from_arrays([ids, *values], ["row", *names])

    return df.mapInArrow(run, f"row long, {columns}")


def _text_blocks(texts: DataFrame, words: int, bands: Bands) -> DataFrame:
    """One row per sketch block of every text: row, key and tag. `texts` has row and text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in (batch.slice(at, 250) for at in range(0, batch.num_rows, 250)):
                made = [bands.keys(shingles(t or "", words)) for t in some.column(1).to_pylist()]
                keys, tags = (np.concatenate(v) for v in zip(*made))
                at = np.repeat(np.arange(len(made)), [len(keys) for keys, _ in made])
                yield pa.RecordBatch.from_arrays([some.column(0).take(pa.array(at)), pa.array(keys.view(np.int64)),
                                                  pa.array(tags)], ["row", "key", "tag"])

    return texts.select("row", "text").mapInArrow(run, "row long, key long, tag int")


def _shared_blocks(blocks: DataFrame, label: str) -> DataFrame:
    """key and row of the blocks that at least two documents share and keep; `blocks` has row, key and tag.

    Most blocks have one holder. One exchange by key counts the holders and drops those blocks. A document has
    many blocks and holds each of them once, so even one that all documents share is a small part of the rows.
    """
    holders = F.count("*").over(Window.partitionBy("key"))
    shared = materialize(blocks.withColumn("holders", holders).where("holders > 1"), f"{label}-shared", BATCH_ROWS)
    rank = F.row_number().over(Window.partitionBy("row", "tag").orderBy(F.desc("holders"), "key"))
    kept = materialize(shared.withColumn("rank", rank).where("rank > tag div 2").select("key", "row"), label)
    return kept.join(kept.groupBy("key").agg(F.count("*").alias("holders")).where("holders > 1").select("key"), "key")


def _lonely(sets: DataFrame) -> DataFrame:
    """row and the codes that no other row of `sets` has."""
    codes = _unfold(sets.select("row", "codes"), "code long")
    once = codes.groupBy("code").agg(F.count("*").alias("holders"), F.min("row").alias("row")).where("holders = 1")
    return once.groupBy("row").agg(F.collect_list("code").alias("lonely"))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar; the sketches spare most others the comparison of sets."""
    def both(pairs: DataFrame, *columns: str) -> DataFrame:
        for side in "ab":
            pairs = pairs.join(sets.select(F.col("row").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in columns)), side)
        return pairs

    def near():
        def close(left, right, sizes_left, sizes_right):
            for x, y, n, m in zip(left, right, sizes_left, sizes_right):
                yield ((100 + percent) * distance(x, y) <= (100 - percent) * (n + m),)
        return close

    def equal():
        def similar(left, right):
            for x, y in zip(left, right):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                yield (100 * shared >= percent * (len(x) + len(y) - shared),)
        return similar

    close = compute(both(pairs, "sketch", "size"), ["sketch_a", "sketch_b", "size_a", "size_b"], "close boolean", near)
    return compute(both(close.where("close").select("a", "b"), "codes"), ["codes_a", "codes_b"], "similar boolean",
                   equal).where("similar").select("a", "b")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int, group: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The links that `pairs` hold, and the blocks whose documents they leave apart, with their roots."""
    stars = components(_verified(pairs, sets, percent))
    named = group.join(stars.withColumnRenamed("node", "row"), "row", "left").withColumn(
        "root", F.coalesce("root", "row"))
    apart = named.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    return (stars.select(F.col("node").alias("a"), F.col("root").alias("b")),
            materialize(named.join(apart.select("key"), "key"), "open-blocks"))


def near_duplicate_groups(documents: DataFrame, text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id that similar pairs lead to.

    Two documents are similar if the Jaccard index of their shingle sets is `percent` / 100 or more.
    A null text, or one without words, has no shingles and is similar to nothing. Every row is a document
    of its own, also where `doc_id` is null or repeated; a group has a null component_id only if all its
    doc_ids are null. Other columns are ignored.
    """
    rows = _numbered(documents.select("doc_id", F.col(text).alias("text")))
    return _grouped(rows, words, percent).select("doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"))


def without_near_duplicates(documents: DataFrame, text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of similar documents, one with the smallest doc_id; null ones come last."""
    names = [f"kept_{i}" for i in range(len(documents.columns))]  # other columns may bear any name
    rows = _numbered(documents.toDF(*names))
    doc_id, text = (F.col(names[documents.columns.index(c)]) for c in ("doc_id", text))
    groups = _grouped(rows.select("row", doc_id.alias("doc_id"), text.alias("text")), words, percent)
    copies = groups.where("row <> first.row").select("row")
    return rows.join(copies, "row", "left_anti").select(*names).toDF(*documents.columns)


def _numbered(documents: DataFrame) -> DataFrame:
    """The documents with a unique number `row`, written once so that every later read finds the same."""
    return materialize(documents.withColumn("row", F.monotonically_increasing_id()), "numbered-documents")


def _grouped(rows: DataFrame, words: int, percent: int) -> DataFrame:
    """row, doc_id, n_shingles and `first`, the group's row with the smallest doc_id, as a struct of both."""
    bands = Bands(percent)

    def classify():
        def classified(texts):
            for t in texts:
                codes = shingles(t or "", words)
                yield len(codes), xxhash.xxh3_128_digest(codes.tobytes()) if len(codes) else None
        return classified

    signed = materialize(compute(rows, ["text"], "n_shingles long, class binary", classify), "signatures", BATCH_ROWS)
    classes = signed.where("class is not null").groupBy("class").agg(
        F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row")).alias("first"))
    copies = materialize(signed.join(classes, "class").where("row <> first.row").select("row"), "copies")

    # Block keys take about as much room as the texts, so they are made again where they are needed, not written.
    texts = rows.select("row", "text").join(copies, "row", "left_anti")
    met = _shared_blocks(_text_blocks(texts, words, bands), "first-blocks").select("row").distinct()

    def describe():
        def described(texts):
            for t in texts:
                codes = shingles(t or "", words)
                yield codes.tobytes(), sketch(codes), len(codes)
        return described

    sets = materialize(compute(rows.select("row", "text").join(met, "row"), ["text"],
                               "codes binary, sketch binary, size long", describe),
                       "shingle-sets", BATCH_ROWS)

    def sign_again():
        def signed(codes, lonely):
            for x, alone in zip(codes, lonely):
                x = np.frombuffer(x, np.uint64)
                rest = np.setdiff1d(x, np.array(alone or [], np.int64).view(np.uint64), assume_unique=True)
                keys, tags = bands.keys(rest, len(x) - len(rest))
                yield keys.tobytes(), tags.tobytes(), len(x) - len(rest), narrow_sketch(x)
        return signed

    again = materialize(compute(sets.select("row", "size", "codes").join(_lonely(sets), "row", "left"),
                                ["codes", "lonely"], "keys binary, tags binary, lonely long, bits array<long>", sign_again),
                        "signatures", BATCH_ROWS)

    blocks_again = _unfold(again.select("row", "keys", "tags"), "key long, tag int")
    group = materialize(_shared_blocks(blocks_again, "second-blocks").join(again.drop("keys", "tags"), "row"), "shared-blocks")

    def possible(left: str, right: str) -> str:
        """The sets share at most what neither has to itself, and differ in as much as their sketches at least."""
        apart = " + ".join(f"bit_count({left}bits[{i}] ^ {right}bits[{i}])" for i in range(4))
        return (f"{100 + percent} * least({left}size - {left}lonely, {right}size - {right}lonely)"
                f" >= {percent} * ({left}size + {right}size)"
                f" and {100 + percent} * ({apart}) <= {100 - percent} * ({left}size + {right}size)")

    centres = group.groupBy("key").agg(F.min(F.struct("lonely", "row", "size", "bits")).alias("centre"))
    star = group.join(centres, "key").where("row <> centre.row").where(possible("", "centre.")).select(
        F.col("row").alias("a"), F.col("centre.row").alias("b"))
    links, group = _linked(star.distinct(), sets, percent, group)
    left, right = (group.toDF(*(c if c == "key" else f"{i}_{c}" for c in group.columns)) for i in "ab")
    across = left.join(right, "key").where("a_row > b_row and a_root <> b_root").where(possible("a_", "b_")).select(
        F.col("a_row").alias("a"), F.col("b_row").alias("b")).distinct()
    roots = components(links.unionByName(_verified(across, sets, percent)))

    named = classes.select("class", "first.unnamed", "first.doc_id", F.col("first.row").alias("node")).join(
        roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    firsts = named.groupBy("root").agg(F.min(F.struct("unnamed", "doc_id", F.col("node").alias("row"))).alias("first"))
    found = named.join(firsts, "root").select("class", F.struct("first.doc_id", "first.row").alias("first"))
    return signed.join(found, "class", "left").select(
        "row", "doc_id", "n_shingles", F.coalesce("first", F.struct("doc_id", "row")).alias("first"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), words=3, percent=90)
