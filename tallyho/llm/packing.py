"""Best-fit packing: fill sequences of a fixed length with whole tokenized documents.

Which lengths share a sequence depends only on how many pieces there are of each length. So the plan
is made from that histogram, which has at most one row per token of capacity however many documents
there are, and the pieces then take the plan's places by their rank among pieces of equal length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from struct import pack as pack_ids

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyho.llm.batches import Remembered
from tallyho.llm.token_counts import TOKENIZER_FILE, groups
from tallyho.session import materialize

CAPACITY = 4096
END_ID = 1
#: Runs of text whose ids a worker remembers before it starts anew; no effect on results. With over
#: 699,050 entries a dict takes twice the room.
REMEMBERED = 699_000
#: Rows that Python gets at once; texts can be long.
BATCH_ROWS = 1000
MARKS = ".,;:!?#$%&*|"
NUMBER = "_task int, _nth long"


class RunTokenizer:
    """Encodes texts run by run; a run lies between spaces or line feeds, which no token crosses."""

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        self.runs = Remembered(self._run, REMEMBERED)
        self.words = Remembered(self._ids, REMEMBERED)

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers, without special tokens added."""
        return b"".join(map(self.runs.__getitem__, text.replace("\n", " ").split(" ")))

    def _run(self, run: str) -> bytes:
        word = run.rstrip(MARKS)
        # Letters and the marks after them are never in one token; a few letters end in an accent once in lower case.
        if word.isalpha() and (word.isascii() or word.lower().isalpha()):
            return self.words[word.lower() if word.isascii() else word] + self.words[run[len(word):]]
        return self._ids(run)

    def _ids(self, text: str) -> bytes:
        return pack_ids("<%dI" % len(ids := self.library.encode(text, add_special_tokens=False).ids), *ids)


@lru_cache(maxsize=1)
def run_tokenizer(definition: str) -> RunTokenizer:
    """The worker's tokenizer, kept from task to task for the runs that it remembers."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    return RunTokenizer(definition)


def numbered(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Add `_task`, the task that makes the pieces, and `_nth`, their number there among those of equal length.

    `length` is the place of that column. The numbers are given in the same Python process that makes the
    pieces: a second one for each task would come to hold a tokenizer and what it remembers as well.
    """
    task, seen = TaskContext.get().partitionId(), np.zeros(1, np.int64)
    for batch in batches:
        lengths = batch.column(length).to_numpy()
        order = np.argsort(lengths, kind="stable")
        kinds, first, copies = np.unique(lengths[order], return_index=True, return_counts=True)
        if len(kinds) and kinds[-1] >= len(seen):
            seen = np.pad(seen, (0, int(kinds[-1]) + 1 - len(seen)))
        nth = np.empty(len(lengths), np.int64)
        nth[order] = np.arange(len(lengths)) - np.repeat(first - seen[kinds], copies)
        seen[kinds] += copies
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(lengths), task, np.int32)), pa.array(nth)],
                                         names=[*batch.schema.names, "_task", "_nth"])


def cut_documents(df: DataFrame, text: str, definition: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Tokenize whole texts, end each with `end_id`, and cut those longer than `capacity`.

    Returns doc_id, piece, start, length and ids (binary, 4 bytes per id) with one row per piece, and its
    number as `numbered` gives it. A null text is an empty one and yields the end id alone.
    """
    kind = df.schema["doc_id"].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()
    schema = pa.schema([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = run_tokenizer(definition).encode
        for batch in batches:
            at = 0
            for texts in groups(batch.column(1).to_pylist()):
                rows, source = [], []
                for i, text in enumerate(texts, at):
                    ids = encode(text) + end
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[start:start + 4 * capacity]
                        rows.append((piece, start // 4, len(part) // 4, part))
                        source.append(i)
                at += len(texts)
                columns = [pa.array(v, f.type) for v, f in zip(zip(*rows), schema)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(source)), *columns],
                                                 names=["doc_id", *schema.names])

    return df.select("doc_id", text).mapInArrow(
        lambda batches: numbered(run(batches), 3),
        f"doc_id {kind}, piece int, start long, length long, ids binary, {NUMBER}")


class Plan:
    """Places for pieces by length: `counts[n]` pieces of length n go into sequences of `capacity`.

    A sequence begins with the longest piece left. A gap that one, two or three lengths at hand fill
    exactly is closed that way; otherwise the longest piece that fits goes in. The same filling is
    used as often as its pieces last, so there are no more fillings than lengths.
    """

    def __init__(self, counts: np.ndarray, capacity: int):
        self.left = counts.astype(np.int64).copy()
        self.sums: dict[tuple[int, int], tuple[int, ...] | None] = {}
        self.sequences = 0
        used = np.zeros_like(self.left)  # ranks given out, by length
        places = []
        for longest in range(capacity, 0, -1):
            while self.left[longest]:
                filling = self._fill(longest, capacity)
                times = min(int(self.left[n]) // copies for n, copies in filling.items())
                offset = 0
                for n, copies in filling.items():
                    places.append((n, used[n], self.sequences, copies, offset))
                    used[n] += times * copies
                    self.left[n] -= times * copies
                    offset += n * copies
                self.sequences += times
        table = np.array(sorted(places), np.int64).reshape(-1, 5)
        self.keys = table[:, 0] << 40 | table[:, 1]
        self.first_rank, self.first_sequence, self.copies, self.offset = table[:, 1:].T

    def _fill(self, longest: int, capacity: int) -> dict[int, int]:
        filling: dict[int, int] = {}

        def take(n: int, copies: int) -> None:
            filling[n] = filling.get(n, 0) + copies
            self.left[n] -= copies

        take(longest, 1)
        gap = capacity - longest
        while gap:
            exact = next((found for size in (1, 2, 3) if (found := self._exact(gap, size))), None)
            if exact:
                for n in exact:
                    take(n, 1)
                break
            fitting = np.flatnonzero(self.left[:gap + 1])
            if not fitting.size:
                break
            n = int(fitting[-1])
            take(n, 1)
            gap -= n
        for n, copies in filling.items():  # the caller takes them, for all uses at once
            self.left[n] += copies
        return filling

    def _exact(self, total: int, size: int) -> tuple[int, ...] | None:
        """Lengths at hand, `size` of them, that add up to `total`; remembered while they last."""
        if size == 1:
            return (total,) if self.left[total] else None
        known = self.sums.get((total, size), ())
        if known is None or known and all(self.left[n] >= known.count(n) for n in known):
            return known
        found = None
        if size == 2:
            half = np.flatnonzero(self.left[:total // 2 + 1])
            half = half[self.left[total - half] > (2 * half == total)]
            found = (int(half[0]), total - int(half[0])) if half.size else None
        else:
            for n in np.flatnonzero(self.left[:total]).tolist()[::-1]:
                self.left[n] -= 1
                rest = self._exact(total - n, 2)
                self.left[n] += 1
                if rest:
                    found = (n, *rest)
                    break
                beside = total - 2 * n
                if beside > 0 and self.left[beside] > (beside == n):
                    del self.sums[total - n, 2]  # a pair with the piece set aside here still fills that gap
        self.sums[total, size] = found
        return found

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces, given each one's rank among those of its length."""
        at = np.searchsorted(self.keys, length << 40 | rank, "right") - 1
        nth = rank - self.first_rank[at]
        return (self.first_sequence[at] + nth // self.copies[at], self.offset[at] + nth % self.copies[at] * length)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to pieces with `length` (1 to `capacity`); other columns stay as they are.

    Sequences are gapless from offset 0. Pieces are numbered by task and length as they are written; what
    earlier tasks wrote of a length is added to get a piece's rank. That table has one row per task and
    length, so while it is small enough to broadcast no piece moves. Only the histogram of lengths reaches
    the driver. Rows that repeat a piece are packed as pieces of their own.
    """
    if "_nth" not in pieces.columns:
        length = pieces.columns.index("length")
        pieces = pieces.mapInArrow(lambda batches: numbered(batches, length), pieces.withColumns(
            {"_task": F.lit(0), "_nth": F.lit(0).cast("long")}).schema)
    written = materialize(pieces, "pieces", BATCH_ROWS)
    sizes = materialize(written.groupBy("length", "_task").agg(F.count("*").alias("_n")), "piece-counts")
    counts = np.zeros(capacity + 1, np.int64)
    for row in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect():
        counts[row.length] = row.n
    plan = Plan(counts, capacity)
    before = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = materialize(sizes.select("length", "_task", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")),
                         "piece-starts")
    ranked = written.join(starts, ["length", "_task"])

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("sequence_id", "offset"), plan.place(length.to_numpy(), rank.to_numpy()))))

    # Only lengths and ranks go to Python here, not the ids.
    return ranked.withColumn("_place", place("length", F.col("_nth") + F.col("_start"))).select(
        *pieces.drop("_task", "_nth").columns, "_place.sequence_id", "_place.offset")


def with_checksum(pieces: DataFrame) -> DataFrame:
    """Replace `ids` by their CRC-32."""
    return pieces.select(*(F.crc32("ids").alias("ids_crc32") if c == "ids" else c for c in pieces.columns))


def pack_documents(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Tokenize, cut and pack all documents; one row per piece with its ids and its place.

    `tokenizer_file` defaults to `word_bpe_49k.json` in the folder TOKENIZER_DIR.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        definition = file.read()
    return pack(cut_documents(documents, "text", definition))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens, with a checksum of each piece's ids."""
    return with_checksum(pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet")))
