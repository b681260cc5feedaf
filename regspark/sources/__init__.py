"""Readers for the delivered inputs and the stored tables."""

from regspark.sources.tables import read_table, scan_table, table_path
from regspark.sources.encoded import read_delimited_files

__all__ = ["read_table", "scan_table", "table_path", "read_delimited_files"]
