"""Readers and writers: Parquet tables and delivered workbooks."""

from clientela.sources.tables import load_table, table_path

__all__ = ["load_table", "table_path"]
