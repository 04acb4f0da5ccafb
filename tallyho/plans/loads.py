"""Tables that grow by named loads, each visible as a whole and added at most once.

A load is written to a folder of its own. Only when the write has committed does it become a partition
of the table, in one catalog step. So a failed load is never seen, and a load that is delivered again
under its name adds nothing. Existing rows are never read or written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyho.plans.warehouse import Warehouse, quoted
from tallyho.session import run_token

LOAD_COLUMN = "load"


class LoadTable:
    """Parquet table ``name`` with a partition per load under ``folder``."""

    def __init__(self, wh: Warehouse, name: str, folder: str):
        self.wh, self.name, self.folder = wh, name, folder.rstrip("/")

    def create(self, schema: StructType, comment: str | None = None) -> LoadTable:
        """Create the table if it is absent and show every complete load of its folder.

        A new process may have an empty catalog; the folder then brings back all that was committed.
        """
        spark, name = self.wh.spark, quoted(self.wh.qualified(self.name))
        if not self.wh.exists(self.name):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            spark.sql(f"CREATE TABLE {name} ({columns}, {LOAD_COLUMN} string) USING parquet "
                      f"PARTITIONED BY ({LOAD_COLUMN}) LOCATION '{self.folder}'"
                      + (f" COMMENT '{comment}'" if comment else ""))
        known = self.loads()
        for load, location in self.committed().items():
            if load not in known:
                self._show(load, location)
        return self

    def committed(self) -> dict[str, str]:
        """Folder of every load whose write has committed; the first, if it was written twice."""
        found: dict[str, str] = {}
        for location in self.wh.complete_folders(f"{self.folder}/{LOAD_COLUMN}=*/*"):
            found.setdefault(location.rsplit("/", 2)[-2].removeprefix(f"{LOAD_COLUMN}="), location)
        return found

    def loads(self) -> set[str]:
        """Names of the loads that readers see."""
        rows = self.wh.spark.sql(f"SHOW PARTITIONS {quoted(self.wh.qualified(self.name))}").collect()
        return {r[0].removeprefix(f"{LOAD_COLUMN}=") for r in rows}

    def _show(self, load: str, location: str) -> None:
        name = quoted(self.wh.qualified(self.name))
        self.wh.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION ({LOAD_COLUMN} = '{load}') LOCATION '{location}'")

    def add(self, rows: DataFrame, load: str | None = None) -> bool:
        """Add ``rows`` as ``load`` (default: a new name); false if the table has that load already.

        Names may hold letters, digits, dots, dashes and underscores.
        """
        load = load or run_token()
        if load in self.loads():
            return False
        location = f"{self.folder}/{LOAD_COLUMN}={load}/{run_token()}"
        columns = [c for c in self.wh.table(self.name).columns if c != LOAD_COLUMN]
        rows.select(*columns).write.parquet(location)
        self._show(load, location)
        return True
