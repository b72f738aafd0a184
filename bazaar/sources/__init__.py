"""Typed sources and sinks for the shop tables and raw inputs."""

from bazaar.sources.schemas import ALL_TABLES, KEYS, RAW_INPUTS, SHOP_TABLES
from bazaar.sources.tables import ShopTables, read_jdbc, read_table, table_path

__all__ = [
    "ALL_TABLES",
    "KEYS",
    "RAW_INPUTS",
    "SHOP_TABLES",
    "ShopTables",
    "read_jdbc",
    "read_table",
    "table_path",
]
