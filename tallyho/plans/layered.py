"""Keyed tables that take small batches of changes without being written anew.

Readers see one view. Behind it lie the rows as of the last fold, bucketed by key, and the changes that
came since, as named loads. An upsert only writes its batch; reading joins each key's winning change to
its row, and only changes are shuffled for that. Changes are merged among themselves when they lie
in many loads, and folded into new rows when they amount to a good share of the table, so the bytes
written for a change stay a small multiple of its size. Every switch is one catalog step.

One writer per table at a time is assumed. Folders that are no longer used are left to the storage's
retention rules.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyho.operators.upsert import TIMESTAMP_COLUMNS, without_null_keys
from tallyho.plans.loads import LOAD_COLUMN, LoadTable
from tallyho.plans.warehouse import KEY_PROPERTY, Warehouse, quoted
from tallyho.session import run_token

log = logging.getLogger(__name__)

#: Ordering value of the change that last wrote a row.
SEQ_COLUMN = "last_change_seq"
LOADED_COLUMN = "_loaded_at"

ROWS_PROPERTY = "tallyho.rows"
CHANGES_PROPERTY = "tallyho.changes"


@dataclass
class LayeredTable:
    """View ``name`` over rows and later changes.

    ``order_col`` orders the changes of a key, whatever order they arrive in. ``batch_col`` names the
    delivery batch of a change, so that whole batches can be taken back until they are folded in. An
    upsert first merges earlier changes that lie in ``merge_loads`` loads, and folds them in if they
    take more than ``fold_share`` of the bytes that the rows take.
    """

    wh: Warehouse
    name: str
    keys: Sequence[str]
    order_col: str
    batch_col: str
    merge_loads: int = 16
    fold_share: float = 0.25

    # -- layers ------------------------------------------------------------
    def _folder(self) -> str:
        return f"{self.wh.root}/{self.name}"

    def table(self) -> DataFrame:
        return self.wh.table(self.name)

    def exists(self) -> bool:
        return self.wh.exists(self.name) and ROWS_PROPERTY in self.wh.properties(self.name)

    def rows(self) -> DataFrame:
        """The rows as of the last fold."""
        return self.wh.table(self.wh.properties(self.name)[ROWS_PROPERTY])

    def changes(self) -> DataFrame:
        """Changes since the last fold, one per load, delivery batch and key."""
        return self.wh.table(self.wh.properties(self.name)[CHANGES_PROPERTY])

    def _loads(self) -> LoadTable:
        name = self.wh.properties(self.name)[CHANGES_PROPERTY]
        return LoadTable(self.wh, name, self.wh.location(name))

    def _values(self, rows: DataFrame) -> list[str]:
        return [c for c in rows.columns if c not in (*self.keys, *TIMESTAMP_COLUMNS, SEQ_COLUMN)]

    def _change_layer(self, rows: DataFrame, folder: str) -> LoadTable:
        schema = rows.select(*self.keys, *self._values(rows)).withColumns({
            self.order_col: F.lit(0).cast("bigint"), self.batch_col: F.lit(0).cast("bigint"),
            LOADED_COLUMN: F.lit(None).cast("timestamp")}).schema
        token = folder.rsplit("/", 1)[-1].replace("-", "_").lower()
        return LoadTable(self.wh, f"{self.name.split('.')[-1]}__{token}", folder).create(schema)

    def _switch(self, rows_table: str, changes_table: str) -> None:
        """Show these two layers to readers, in one step."""
        rows = self.wh.table(rows_table)
        match = " AND ".join(f"r.`{k}` = c.`{k}`" for k in self.keys)
        key = f"`{self.keys[0]}`"
        newer = f"c.{key} IS NOT NULL AND (r.`{SEQ_COLUMN}` IS NULL OR c.w.`{self.order_col}` > r.`{SEQ_COLUMN}`)"
        columns = []
        for c in rows.columns:
            if c in self.keys:
                value = f"coalesce(r.`{c}`, c.`{c}`)"
            elif c in TIMESTAMP_COLUMNS:
                value = f"if(r.{key} IS NOT NULL, r.`{c}`, c.loaded)"
            else:
                value = f"if({newer}, c.w.`{self.order_col if c == SEQ_COLUMN else c}`, r.`{c}`)"
            columns.append(f"{value} AS `{c}`")
        fields = ", ".join(f"`{c}`" for c in (self.order_col, *self._values(rows)))
        keys = ", ".join(f"`{k}`" for k in self.keys)
        winners = (f"SELECT {keys}, max(struct({fields})) AS w, min(`{LOADED_COLUMN}`) AS loaded "
                   f"FROM {quoted(self.wh.qualified(changes_table))} GROUP BY {keys}")
        properties = {KEY_PROPERTY: ",".join(self.keys), ROWS_PROPERTY: rows_table, CHANGES_PROPERTY: changes_table}
        self.wh.spark.sql(
            f"CREATE OR REPLACE VIEW {quoted(self.wh.qualified(self.name))} TBLPROPERTIES ("
            + ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
            + f") AS SELECT {', '.join(columns)} FROM {quoted(self.wh.qualified(rows_table))} r FULL JOIN ({winners}) c ON {match}")

    # -- whole table -------------------------------------------------------
    def create(self, rows: DataFrame, buckets: int | None = None) -> DataFrame:
        """Start the table, or start it anew, from ``rows``; see :meth:`fold` for their layout."""
        if self.wh.exists(self.name) and not self.exists():
            raise ValueError(f"{self.name} is a table of another kind")
        if SEQ_COLUMN not in rows.columns:
            rows = rows.withColumn(SEQ_COLUMN, F.lit(None).cast("bigint"))
        buckets = buckets or self.wh.default_buckets()
        token = run_token()
        # The bucket count is part of the folder's name, for a process that finds only the folder.
        rows_table = f"{self.name.split('.')[-1]}__rows_{token.replace('-', '_').lower()}"
        location = f"{self._folder()}/rows-{token}-{buckets}"
        (rows.repartition(buckets, *self.keys).write.bucketBy(buckets, *self.keys).format("parquet")
         .option("path", location).saveAsTable(self.wh.qualified(rows_table)))
        changes = self._change_layer(rows, f"{self._folder()}/changes-{token}")
        self._switch(rows_table, changes.name)
        return self.table()

    def resume(self) -> bool:
        """Bring the table back as its folders show it; false if they hold none.

        The session's catalog may have ended with an earlier process.
        """
        found = self.wh.complete_folders(f"{self._folder()}/rows-*")
        if not found:
            return False
        stamp, buckets = found[-1].rsplit("/rows-", 1)[-1].rsplit("-", 1)
        rows_table = f"{self.name.split('.')[-1]}__rows_{stamp.replace('-', '_').lower()}"
        if not self.wh.exists(rows_table):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.wh.spark.read.parquet(found[-1]).schema)
            self.wh.spark.sql(
                f"CREATE TABLE {quoted(self.wh.qualified(rows_table))} ({columns}) USING parquet CLUSTERED BY "
                f"({', '.join(f'`{k}`' for k in self.keys)}) INTO {buckets} BUCKETS LOCATION '{found[-1]}'")
        # Changes merged or taken back since then lie in a later folder, which counts once its first load is complete.
        loads = {c.split(f"/{LOAD_COLUMN}=")[0] for c in self.wh.complete_folders(f"{self._folder()}/changes-*/{LOAD_COLUMN}=*/*")}
        folder = max([c for c in loads if c.rsplit("/changes-", 1)[-1] >= stamp], default=f"{self._folder()}/changes-{stamp}")
        self._switch(rows_table, self._change_layer(self.wh.table(rows_table), folder).name)
        return True

    def fold(self) -> DataFrame:
        """Write the table as readers see it now as its new rows, bucketed by key, and start without changes."""
        folded = self.create(self.table(), self.wh.bucket_count(self.wh.properties(self.name)[ROWS_PROPERTY]))
        log.info("folded the changes of %s into its rows", self.name)
        return folded

    # -- changes -----------------------------------------------------------
    def upsert(self, changes: DataFrame, load: str | None = None, load_time: Column | None = None) -> DataFrame:
        """Apply a batch: the change with the greatest ``order_col`` wins, also over earlier batches.

        ``changes`` has the keys, all value columns of the table, ``order_col`` and ``batch_col``. Rows with
        a NULL key are left out. New keys get the load time in both timestamps, existing ones keep theirs.
        A batch repeated under the same ``load`` name, or with the same rows, changes nothing.
        """
        time = load_time if load_time is not None else F.lit(datetime.now(timezone.utc))
        self._tidy()
        values = [F.col(self.order_col).cast("bigint").alias(self.order_col), *self._values(self.rows())]
        batch = F.col(self.batch_col).cast("bigint").alias(self.batch_col)
        won = without_null_keys(changes, self.keys).groupBy(*self.keys, batch).agg(F.max(F.struct(*values)).alias("w"))
        self._loads().add(won.select(*self.keys, self.batch_col, "w.*", time.cast("timestamp").alias(LOADED_COLUMN)), load)
        return self.table()

    def _tidy(self) -> None:
        """Fold or merge the changes so far, if they have become too much or too many for readers."""
        changes = self._loads()
        rows = self.wh.location(self.wh.properties(self.name)[ROWS_PROPERTY])
        if self.wh.size(changes.folder) > self.fold_share * self.wh.size(rows):
            self.fold()
        elif len(changes.loads()) >= self.merge_loads:
            self.rewrite_changes(self.changes())

    def rewrite_changes(self, changes: DataFrame) -> DataFrame:
        """Replace all changes since the last fold by ``changes``, a part of them, in one load and one step."""
        rows_table = self.wh.properties(self.name)[ROWS_PROPERTY]
        layer = self._change_layer(self.rows(), f"{self._folder()}/changes-{run_token()}")
        layer.add(changes)
        self._switch(rows_table, layer.name)
        return self.table()

    def take_back(self, batches: Column) -> DataFrame:
        """Undo all changes of the delivery batches that ``batches``, a condition, selects.

        The table is left as if they had never been applied; only changes are read and written. Batches
        that were folded in stay.
        """
        return self.rewrite_changes(self.changes().where(~F.coalesce(batches, F.lit(False))))
