"""Reading raw tables and delimited text; writing reports."""

from starmart.sources.tables import (
    ARRIVAL_ORDER,
    RAW_SCHEMAS,
    RAW_TABLES,
    read_table,
    read_tables,
)

__all__ = [
    "ARRIVAL_ORDER",
    "RAW_SCHEMAS",
    "RAW_TABLES",
    "read_table",
    "read_tables",
]
