"""Sources and sinks: stored tables, delivered landing files and written outputs."""

from tollcast.sources.tables import read_table
from tollcast.sources.writers import write_lines, write_table

__all__ = ["read_table", "write_lines", "write_table"]
