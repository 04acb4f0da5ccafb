"""Run Python over the Arrow batches of a DataFrame, one batch in memory at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


#: Rows whose values are Python objects at one time.
ROWS = 1000


def compute(df: DataFrame, inputs: list[str], outputs: str, start: Callable[[], Callable[..., Iterable[tuple]]],
            keep: list[str] | None = None) -> DataFrame:
    """The columns `keep` (default: all but `inputs`) and the columns `outputs`, computed in Python.

    `outputs` is a DDL string. `start` runs once per task and returns a function that gets one list
    of values per input column, for at most `ROWS` rows, and returns one tuple of output values per row.
    """
    keep = [c for c in df.columns if c not in inputs] if keep is None else keep
    made = T.StructType.fromDDL(outputs)
    schema = T.StructType([df.schema[c] for c in keep] + made.fields)
    types = [f.type for f in to_arrow_schema(made)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = start()
        for batch in (some.slice(at, ROWS) for some in batches for at in range(0, some.num_rows, ROWS)):
            rows = list(step(*(batch.column(len(keep) + i).to_pylist() for i in range(len(inputs)))))
            columns = list(zip(*rows)) or [()] * len(types)
            arrays = [pa.array(values, type=kind) for values, kind in zip(columns, types)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], *arrays], names=schema.names)

    positions = [df[c].alias(f"kept_{i}") for i, c in enumerate(keep)]
    positions += [df[c].alias(f"input_{i}") for i, c in enumerate(inputs)]
    return df.select(*positions).mapInArrow(run, schema)


def stream_groups(df: DataFrame, keys: list[str], order: list[str], outputs: str,
                  handle: Callable[[tuple, Iterator[tuple]], Iterator[tuple]]) -> DataFrame:
    """Pass each group's rows, in order, through `handle(key, rows)` as a stream.

    The sort spills to disk and Python sees one batch at a time, so a group of any size needs no
    more memory than `handle` keeps. `rows` yields tuples of all columns in `df`'s order.
    """
    schema = T.StructType.fromDDL(outputs)
    arrow = to_arrow_schema(schema)
    at = [df.columns.index(k) for k in keys]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        made: list[tuple[Any, ...]] = []
        held = 0
        for key, group in groupby(rows, key=lambda row: tuple(row[i] for i in at)):
            for out in handle(key, group):
                made.append(out)
                held += sum(len(v) for v in out if isinstance(v, (str, bytes)))
                if len(made) >= 4096 or held > 1 << 23:
                    yield _batch(made, arrow)
                    made, held = [], 0
        if made:
            yield _batch(made, arrow)

    return df.repartition(*keys).sortWithinPartitions(*keys, *order).mapInArrow(run, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v, type=f.type) for v, f in zip(zip(*rows), schema)], schema=schema)


class Remembered(dict):
    """Values of `make` by key. Keys of over 64 characters are not kept; a full memory starts anew."""

    def __init__(self, make: Callable[[str], Any], size: int):
        super().__init__()
        self.make, self.size = make, size

    def __missing__(self, key: str) -> Any:
        made = self.make(key)
        if len(key) <= 64:
            if len(self) >= self.size:
                self.clear()
            self[key] = made
        return made
