"""Input tables: Parquet readers and schema checks."""

from demandcast.sources.tables import (
    PRODUCTS,
    STORES,
    TRANSACTIONS,
    SalesTables,
    SchemaError,
    read_sales_tables,
    read_table,
    require_usable_schema,
    schema_report,
)

__all__ = [
    "PRODUCTS",
    "STORES",
    "TRANSACTIONS",
    "SalesTables",
    "SchemaError",
    "read_sales_tables",
    "read_table",
    "require_usable_schema",
    "schema_report",
]
