"""Writing documents as individual named files, byte for byte.

Spark's text writer adds a line separator after every record and writes a
folder of part files. State files must hold exactly the document text under
a fixed name, so they are written from an executor through PyArrow's
filesystem layer (local paths, HDFS, S3, GCS). A retried task rewrites the
same files, so the write is idempotent.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Row

from tallyho.session import run_token


def _arrow_uri(folder: str) -> str:
    """A folder URI PyArrow understands (Spark's ``file:/x`` and ``s3a://`` forms mapped)."""
    if folder.startswith("file:") and not folder.startswith("file://"):
        return "file://" + folder[len("file:"):]
    if folder.startswith("s3a://") or folder.startswith("s3n://"):
        return "s3://" + folder.split("://", 1)[1]
    if folder.startswith("/"):
        return "file://" + folder
    return folder


def _named_file_writer(folder_uri: str):
    """Build the per-partition writer; a closure so executors need only pyarrow and pandas."""

    def write(batches):
        from pyarrow import fs as pafs

        filesystem, base = pafs.FileSystem.from_uri(folder_uri)
        filesystem.create_dir(base, recursive=True)
        for pdf in batches:
            names, sizes = [], []
            for name, content in zip(pdf["file_name"], pdf["content"]):
                data = content.encode("utf-8")
                with filesystem.open_output_stream(f"{base}/{name}") as out:
                    out.write(data)
                names.append(name)
                sizes.append(len(data))
            yield pd.DataFrame({"file_name": names, "bytes": sizes})

    return write


def write_named_files(docs: DataFrame, folder: str) -> DataFrame:
    """Write each ``(file_name, content)`` row to ``folder/file_name``, overwriting.

    The file body is the content's UTF-8 bytes alone: no header, quoting or
    line separator. Returns ``file_name, bytes`` for the files written (the
    write runs when the result is computed).
    """
    return docs.select("file_name", "content").mapInPandas(
        _named_file_writer(_arrow_uri(folder.rstrip("/"))), "file_name string, bytes bigint")


def replace_files(docs: DataFrame, folder: str) -> list[Row]:
    """Make the ``(file_name, content)`` rows the files of ``folder``, all together.

    They are written to a new folder, which then takes the place of the old one by its name. So a
    reader never finds files of two sets. The old folder is kept beside it as ``<folder>.before-<time>``;
    a job that dies during the switch leaves both sets whole. Returns ``file_name, bytes`` per file.
    """
    spark = docs.sparkSession
    hadoop = spark._jvm.org.apache.hadoop.fs
    target = hadoop.Path(folder)
    files = target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    target, token = files.makeQualified(target), run_token()
    fresh, before = (hadoop.Path(f"{target.toString()}.{kind}-{token}") for kind in ("new", "before"))
    written = write_named_files(docs, fresh.toString()).collect()
    replaced = files.exists(target)
    if replaced and not files.rename(target, before):
        raise OSError(f"cannot replace {folder}; the new files are in {fresh.toString()}")
    if not files.rename(fresh, target):
        if replaced:
            files.rename(before, target)
        raise OSError(f"cannot publish {folder}; the new files are in {fresh.toString()}")
    return written
