"""Typed readers for the landed tables and writers for result tables."""

from ledgerlens.sources.tables import facts_or_raw, read_table, table_path
from ledgerlens.sources.sinks import (
    export_csv,
    overwrite_partitions,
    replace_snapshot,
    write_partitioned,
)

__all__ = [
    "facts_or_raw",
    "read_table",
    "table_path",
    "export_csv",
    "overwrite_partitions",
    "replace_snapshot",
    "write_partitioned",
]
