"""Readers for the tables and documents the jobs consume."""

from tallyho.sources.declared import (
    TRIP_COLUMNS, MESSAGE_COLUMNS, ARCHIVE_COLUMNS, table_path, read_table,
    read_declared, conform, schema_differences,
)
from tallyho.sources.documents import read_documents
from tallyho.sources.jdbc import read_jdbc, write_jdbc

__all__ = [
    "TRIP_COLUMNS", "MESSAGE_COLUMNS", "ARCHIVE_COLUMNS", "table_path", "read_table",
    "read_declared", "conform", "schema_differences",
    "read_documents", "read_jdbc", "write_jdbc",
]
