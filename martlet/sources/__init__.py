"""Reading source tables and storing marts."""

from martlet.sources.store import MartStore, ensure_checkpointing, merge_by_key, shared_folder
from martlet.sources.tables import (
    NAMESPACES,
    SOURCE_SCHEMAS,
    SchemaMismatch,
    Sources,
    UnknownTable,
    check_schema,
    scan_qualified_table,
    scan_table,
    table_path,
)

__all__ = [
    "MartStore", "NAMESPACES", "SOURCE_SCHEMAS", "SchemaMismatch", "Sources", "UnknownTable",
    "check_schema", "ensure_checkpointing", "merge_by_key", "scan_qualified_table",
    "scan_table", "shared_folder", "table_path",
]
