"""Sources and sinks: Parquet tables, CSV text and versioned snapshots."""

from matchday.sources.tables import read_table, read_tables, table_path

__all__ = ["read_table", "read_tables", "table_path"]
