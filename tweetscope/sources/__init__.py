"""Readers for the capture tables and for raw newline-delimited JSON files."""

from tweetscope.sources.tables import read_table, scan_lines, table_path

__all__ = ["read_table", "scan_lines", "table_path"]
