"""Published tables: versioned folders behind catalog tables.

Plain Parquet tables cannot be overwritten while they are read, and have no
MERGE or DELETE. Every write therefore goes to a new folder
``<root>/<table>/v-<time>-<id>``; only when the write has fully committed is
the catalog table repointed with ``ALTER TABLE ... SET LOCATION``. Readers see
the old version or the new one, never a partial one, and a failed job leaves
the previous version in place. This assumes one writer per table at a time.

Old versions are kept; expiring them is left to the storage's retention rules.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyho.session import database, run_token, warehouse_root

log = logging.getLogger(__name__)

KEY_PROPERTY = "tallyho.primary_key"
BUCKETS_CONF = "tallyho.keyed.buckets"


def _columns(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


class Warehouse:
    """Catalog tables whose data lives in versioned folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str | None = None, db: str | None = None):
        self.spark = spark
        self.root = (root or warehouse_root(spark)).rstrip("/")
        self.db = db or database(spark)
        if self.db != "default":
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.db}`")

    # -- names and folders -------------------------------------------------
    def qualified(self, name: str) -> str:
        return name if "." in name else f"{self.db}.{name}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def new_location(self, name: str) -> str:
        return f"{self.root}/{name.split('.')[-1]}/v-{run_token()}"

    def location(self, name: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {quoted(self.qualified(name))}").collect()
        for r in rows:
            if r[0] == "Location":
                return r[1]
        raise ValueError(f"table {name} has no location")

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def bucket_count(self, name: str) -> int | None:
        """Number of buckets of a bucketed table, else None."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {quoted(self.qualified(name))}").collect()
        for r in rows:
            if r[0] == "Num Buckets":
                return int(r[1])
        return None

    def properties(self, name: str) -> dict[str, str]:
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {quoted(self.qualified(name))}").collect()
        return {r[0]: r[1] for r in rows}

    # -- writes ------------------------------------------------------------
    def _point(self, name: str, location: str, schema: StructType,
               properties: dict[str, str] | None, comment: str | None) -> None:
        q = quoted(self.qualified(name))
        if self.exists(name) and _columns(self.table(name).schema) == _columns(schema):
            self.spark.sql(f"ALTER TABLE {q} SET LOCATION '{location}'")
            self.spark.sql(f"REFRESH TABLE {q}")
            return
        if self.exists(name):
            known = _columns(self.table(name).schema)
            if _columns(schema)[:len(known)] == known and not self.bucket_count(name):
                # Readers meanwhile find the old rows, with NULL in the new columns.
                added = ", ".join(f"`{c}` {t}" for c, t in _columns(schema)[len(known):])
                self.spark.sql(f"ALTER TABLE {q} ADD COLUMNS ({added})")
                self.spark.sql(f"ALTER TABLE {q} SET LOCATION '{location}'")
                self.spark.sql(f"REFRESH TABLE {q}")
                return
            # Columns were dropped or changed: the catalog entry has to be recreated.
            self.spark.sql(f"DROP TABLE {q}")
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        props = dict(properties or {})
        ddl = f"CREATE TABLE {q} ({cols}) USING parquet LOCATION '{location}'"
        if comment:
            ddl += " COMMENT '" + comment.replace("'", "\\'") + "'"
        if props:
            ddl += " TBLPROPERTIES (" + ", ".join(
                f"'{k}' = '{v}'" for k, v in props.items()) + ")"
        self.spark.sql(ddl)

    def complete_versions(self, name: str) -> list[str]:
        """Folders of ``name`` under ``root`` whose write has committed, oldest first."""
        return self.complete_folders(f"{self.root}/{name.split('.')[-1]}/v-*")

    def complete_folders(self, pattern: str) -> list[str]:
        """Folders matching a glob ``pattern`` whose write has committed, in the order of their names."""
        done = self.spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
        files = done.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf())
        return sorted(f.getPath().getParent().toString() for f in files.globStatus(done) or ())

    def size(self, folder: str) -> int:
        """Bytes of all files under ``folder``; 0 if it is absent."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        files = path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf())
        return files.getContentSummary(path).getLength() if files.exists(path) else 0

    def resume_table(self, name: str) -> bool:
        """Point ``name`` at its newest complete version; false if there is none.

        The catalog entry may be missing (a session catalog ends with its process) or
        may show a version of another run.
        """
        versions = self.complete_versions(name)
        if not versions:
            return False
        if self.exists(name):
            q = quoted(self.qualified(name))
            self.spark.sql(f"ALTER TABLE {q} SET LOCATION '{versions[-1]}'")
            self.spark.sql(f"REFRESH TABLE {q}")
        else:
            self._point(name, versions[-1], self.spark.read.parquet(versions[-1]).schema, None, None)
        return True

    def stage(self, df: DataFrame, name: str) -> str:
        """Write ``df`` to a fresh version folder of ``name`` without publishing it."""
        location = self.new_location(name)
        df.write.mode("errorifexists").parquet(location)
        return location

    def publish(self, name: str, location: str, schema: StructType, *,
                comment: str | None = None, properties: dict[str, str] | None = None) -> DataFrame:
        """Point table ``name`` at an already written version folder."""
        if self.exists(name) and not properties:
            properties = {k: v for k, v in self.properties(name).items() if k.startswith("tallyho.")}
        self._point(name, location, schema, properties, comment)
        log.info("published %s at %s", name, location)
        return self.table(name)

    def replace_table(self, df: DataFrame, name: str, *, comment: str | None = None,
                      properties: dict[str, str] | None = None) -> DataFrame:
        """Full refresh: write ``df`` as a new version and repoint ``name`` to it in one step.

        A bucketed table keeps its bucketing: the version is written through a
        staging table with the same definition, one file per bucket, so the next
        join on the bucket key reads it without a shuffle.
        """
        if (self.exists(name) and _columns(self.table(name).schema) == _columns(df.schema)
                and self.bucket_count(name)):
            return self._replace_bucketed(df, name)
        location = self.stage(df, name)
        return self.publish(name, location, df.schema, comment=comment, properties=properties)

    def _replace_bucketed(self, df: DataFrame, name: str) -> DataFrame:
        q = quoted(self.qualified(name))
        location = self.new_location(name)
        staging = self.qualified(f"{name.split('.')[-1]}__staging_{run_token().replace('-', '_')}")
        self.spark.sql(f"CREATE TABLE {quoted(staging)} LIKE {q} LOCATION '{location}'")
        try:
            df.select(*self.table(name).columns).write.insertInto(staging)
            self.spark.sql(f"ALTER TABLE {q} SET LOCATION '{location}'")
            self.spark.sql(f"REFRESH TABLE {q}")
        finally:
            # The staging entry is external: dropping it keeps the written files.
            self.spark.sql(f"DROP TABLE IF EXISTS {quoted(staging)}")
        log.info("published %s at %s", name, location)
        return self.table(name)

    def append(self, df: DataFrame, name: str) -> None:
        """Append rows to an existing table; existing rows are never touched.

        The write commits atomically per job (Spark's file commit protocol),
        so a failed append adds nothing.
        """
        target = self.table(name)
        df.select(*target.columns).write.insertInto(self.qualified(name))

    def append_or_create(self, df: DataFrame, name: str) -> None:
        """Append rows to a table, which the first append creates."""
        if self.exists(name):
            self.append(df, name)
        else:
            self.replace_table(df, name)

    def publish_view(self, name: str, query: str, comment: str | None = None) -> DataFrame:
        """Create or replace a view: no rows are stored, each read re-runs ``query``."""
        q = quoted(self.qualified(name))
        ddl = f"CREATE OR REPLACE VIEW {q}"
        if comment:
            ddl += " COMMENT '" + comment.replace("'", "\\'") + "'"
        self.spark.sql(ddl + f" AS {query}")
        return self.table(name)

    # -- keyed tables ------------------------------------------------------
    def default_buckets(self) -> int:
        return int(self.spark.conf.get(BUCKETS_CONF, None) or self.spark.conf.get("spark.sql.shuffle.partitions"))

    def create_keyed_table(self, name: str, columns: Sequence[tuple[str, str]],
                           keys: Sequence[str], recreate: bool = False, *,
                           extra_columns: Sequence[tuple[str, str]] = (),
                           buckets: int | None = None) -> DataFrame:
        """Create a keyed table if absent, or drop and recreate it empty.

        The table has ``columns`` in order, then ``inserted_at`` and
        ``updated_at`` (timestamp, defaulting to the load time; a plain SQL
        insert evaluates the two defaults separately, so they can differ by
        milliseconds, while :func:`upsert` stamps both from one value), then any
        ``extra_columns``. The key is recorded as a table property and enforced
        by the upsert. The table is bucketed by its key into ``buckets``
        buckets (default: ``tallyho.keyed.buckets``, else the shuffle partition
        count), so upserts join on the key without shuffling the table; size it
        so one bucket file holds a few hundred MB.
        An empty column list is rejected before anything changes.
        """
        columns = list(columns)
        if not columns:
            raise ValueError("a keyed table needs at least one column")
        names = [c for c, _ in columns]
        missing = [k for k in keys if k not in names]
        if not keys or missing:
            raise ValueError(f"key columns must be among the table's columns: {missing or keys}")
        if self.exists(name) and not recreate:
            return self.table(name)
        if self.exists(name):
            self.spark.sql(f"DROP TABLE {quoted(self.qualified(name))}")
        if buckets is None:
            buckets = self.default_buckets()
        location = self.new_location(name)
        ddl_cols = ", ".join(f"`{c}` {t}" for c, t in columns)
        ddl_cols += (", inserted_at timestamp DEFAULT current_timestamp()"
                     ", updated_at timestamp DEFAULT current_timestamp()")
        ddl_cols += "".join(f", `{c}` {t}" for c, t in extra_columns)
        key_list = ", ".join(f"`{k}`" for k in keys)
        self.spark.sql(
            f"CREATE TABLE {quoted(self.qualified(name))} ({ddl_cols}) USING parquet "
            f"CLUSTERED BY ({key_list}) INTO {buckets} BUCKETS "
            f"LOCATION '{location}' TBLPROPERTIES ('{KEY_PROPERTY}' = '{','.join(keys)}')")
        return self.table(name)

    def keys(self, name: str) -> list[str]:
        value = self.properties(name).get(KEY_PROPERTY)
        if not value:
            raise ValueError(f"table {name} has no recorded key")
        return value.split(",")

    def clear_table(self, name: str) -> DataFrame:
        """Remove every row but keep the table, its columns and its key."""
        current = self.table(name)
        empty = self.spark.createDataFrame([], current.schema)
        return self.replace_table(empty, name)
