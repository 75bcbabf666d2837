"""Readers for the raw tables, the CSV text delivery, and the result sinks."""

from tripwise.sources.tables import read_table, stream_table
from tripwise.sources.workspace import work_folder

__all__ = ["read_table", "stream_table", "work_folder"]
