"""Reading the landed tables and writing bronze, JSON Lines and the product registry."""

from pricelake.sources.tables import read_table, read_tables
from pricelake.sources.bronze import bronze_records, append_bronze, write_bronze_jsonl, read_bronze_jsonl
from pricelake.sources.registry import replace_tracked_products

__all__ = [
    "read_table",
    "read_tables",
    "bronze_records",
    "append_bronze",
    "write_bronze_jsonl",
    "read_bronze_jsonl",
    "replace_tracked_products",
]
