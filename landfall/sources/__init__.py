"""Readers: landed Parquet tables, CSV exports, code lookups and the staged fact."""

from landfall.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
