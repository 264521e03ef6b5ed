"""Reading the three input tables and checking their schemas before any work."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRANSACTIONS = "pos_transactions"
STORES = "stores"
PRODUCTS = "products"
FOLLOWING_SALES = "january_sales"

# Columns of the sale-line table, in stored order.
TRANSACTION_COLUMNS = (
    "internal_store_id",
    "internal_product_id",
    "distributor_id",
    "transaction_date",
    "reference_date",
    "quantity",
    "gross_value",
    "net_value",
    "gross_profit",
    "discount",
    "taxes",
)
STORE_COLUMNS = ("premise", "categoria_pdv", "zipcode")
PRODUCT_COLUMNS = ("categoria", "descricao", "tipos", "label", "subcategoria", "marca", "fabricante")

# The columns the jobs need, with the kind of type each must have.
REQUIRED_COLUMNS = (
    (TRANSACTIONS, "internal_store_id", "key"),
    (TRANSACTIONS, "internal_product_id", "key"),
    (TRANSACTIONS, "transaction_date", "time"),
    (TRANSACTIONS, "quantity", "number"),
    (TRANSACTIONS, "net_value", "number"),
    (STORES, "pdv", "key"),
    (PRODUCTS, "produto", "key"),
)


@dataclass(frozen=True)
class SalesTables:
    """The fact table and its two dimensions as lazy DataFrames."""

    transactions: DataFrame
    stores: DataFrame
    products: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {TRANSACTIONS: self.transactions, STORES: self.stores, PRODUCTS: self.products}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_sales_tables(spark: SparkSession, data_dir: str, check: bool = True) -> SalesTables:
    """Open the three tables under ``data_dir``; optionally fail early on bad schemas."""
    tables = SalesTables(
        transactions=read_table(spark, data_dir, TRANSACTIONS),
        stores=read_table(spark, data_dir, STORES),
        products=read_table(spark, data_dir, PRODUCTS),
    )
    if check:
        require_usable_schema(tables)
    return tables


def following_sales(spark: SparkSession, data_dir: str, tables: SalesTables) -> SalesTables:
    """The sale lines of the forecast weeks, with the same store and product tables."""
    lines = read_table(spark, data_dir, FOLLOWING_SALES).select(*TRANSACTION_COLUMNS)
    return SalesTables(lines, tables.stores, tables.products)


def extended_sales(spark: SparkSession, data_dir: str, tables: SalesTables) -> SalesTables:
    """All sale lines: those before the forecast weeks and those of the forecast weeks."""
    later = following_sales(spark, data_dir, tables).transactions
    lines = tables.transactions.select(*TRANSACTION_COLUMNS).unionByName(later)
    return SalesTables(lines, tables.stores, tables.products)


def _usable(kind: str, dtype: T.DataType | None) -> bool:
    if dtype is None:
        return False
    if kind == "key":
        return isinstance(dtype, (T.StringType, T.IntegralType))
    if kind == "time":
        return isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType))
    return isinstance(dtype, T.NumericType)


def schema_report(tables: SalesTables) -> list[tuple[str, str, bool, str | None, bool]]:
    """One entry per required column: table, column, present, type name, usable."""
    frames = tables.by_name()
    rows = []
    for table, column, kind in REQUIRED_COLUMNS:
        fields = {f.name: f.dataType for f in frames[table].schema.fields}
        dtype = fields.get(column)
        rows.append((table, column, dtype is not None, dtype.simpleString() if dtype is not None else None, _usable(kind, dtype)))
    return rows


class SchemaError(ValueError):
    """An input table lacks a required column or carries an unusable type."""


def require_usable_schema(tables: SalesTables) -> None:
    bad = [
        f"{table}.{column} ({'missing' if not present else found})"
        for table, column, present, found, usable in schema_report(tables)
        if not usable
    ]
    if bad:
        raise SchemaError("unusable input columns: " + ", ".join(bad))


SCHEMA_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table", T.StringType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("present", T.BooleanType(), False),
        T.StructField("found_type", T.StringType(), True),
        T.StructField("usable", T.BooleanType(), False),
    ]
)
