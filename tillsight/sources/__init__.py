"""Raw-table readers with declared schemas, and table sinks."""

from tillsight.sources.bronze import BRONZE_TABLES, read_bronze, read_bronze_tables
from tillsight.sources.sinks import append_table, overwrite_table, read_table, replace_view

__all__ = ["BRONZE_TABLES", "read_bronze", "read_bronze_tables", "append_table",
           "overwrite_table", "read_table", "replace_view"]
