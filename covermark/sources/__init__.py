"""Table sources and sinks."""

from covermark.sources.store import (
    VersionedTable,
    append_rows,
    backup_table,
    cast_to_schema,
    create_table,
    reload_table,
    scratch_path,
    work_dir,
)
from covermark.sources.tables import TABLES, Tables, read_table, table_path

__all__ = [
    "TABLES",
    "Tables",
    "VersionedTable",
    "append_rows",
    "backup_table",
    "cast_to_schema",
    "create_table",
    "read_table",
    "reload_table",
    "scratch_path",
    "table_path",
    "work_dir",
]
