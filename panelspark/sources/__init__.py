"""Declared schemas, table scans and file I/O."""

from panelspark.sources.schemas import SCHEMAS
from panelspark.sources.tables import read_table, scan_table, table_file

__all__ = ["SCHEMAS", "read_table", "scan_table", "table_file"]
