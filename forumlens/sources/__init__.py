"""Sources and sinks: raw exports, the document store and stored tables."""

from forumlens.sources.document_store import read_collection, read_forum_collections
from forumlens.sources.raw import (
    SchemaMismatch,
    read_csv_export,
    read_raw,
    read_with_schema,
    table_path,
)
from forumlens.sources.tables import read_catalog_table, save_bucketed, store_table

__all__ = [
    "SchemaMismatch",
    "read_catalog_table",
    "read_collection",
    "read_csv_export",
    "read_forum_collections",
    "read_raw",
    "read_with_schema",
    "save_bucketed",
    "store_table",
    "table_path",
]
