"""Enrich sale lines with store and product attributes and keep the forecast columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast
from demandcast.sources.tables import PRODUCT_COLUMNS, STORE_COLUMNS, TRANSACTION_COLUMNS, SalesTables

# The five columns the forecast needs, as named on the raw sale lines.
REQUIRED_LINE_COLUMNS = ("transaction_date", "internal_store_id", "internal_product_id", "quantity", "net_value")


def enrich_sales(tables: SalesTables, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Left-join every sale line to its store and product rows.

    Keys match as exact text and a null key matches nothing.  A key stored
    twice in a dimension doubles its lines, as a plain left join does.
    """
    stores = tables.stores.select(F.col("pdv").alias("_pdv"), *STORE_COLUMNS)
    products = tables.products.select(F.col("produto").alias("_produto"), *PRODUCT_COLUMNS)
    joined = tables.transactions.select(*TRANSACTION_COLUMNS).join(
        bounded_broadcast(stores, broadcast_rows),
        F.col("internal_store_id") == F.col("_pdv"),
        "left",
    )
    joined = joined.join(
        bounded_broadcast(products, broadcast_rows),
        F.col("internal_product_id") == F.col("_produto"),
        "left",
    )
    return joined.select(*TRANSACTION_COLUMNS, *STORE_COLUMNS, *PRODUCT_COLUMNS)


def not_null_rule(columns=REQUIRED_LINE_COLUMNS):
    """True when none of ``columns`` is null; NaN counts as a value."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def clean_lines(enriched: DataFrame) -> DataFrame:
    """Five forecast columns of enriched lines, dropping rows with a null among them."""
    return enriched.where(not_null_rule()).select(
        F.col("transaction_date").cast("timestamp_ntz").alias("transaction_ts"),
        F.col("internal_store_id").alias("store_id"),
        F.col("internal_product_id").alias("product_id"),
        F.col("quantity").cast("double").alias("quantity"),
        F.col("net_value").cast("double").alias("net_value"),
    )


def clean_transactions(tables: SalesTables, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Cleaned sale lines, one per enriched row, without reading dimension attributes.

    A line becomes as many enriched rows as there are store rows times
    product rows storing its keys.  Only keys stored more than once change
    that count, so the lines are joined to those repeated keys alone (a
    small table that broadcasts however large the dimensions grow) and
    replicated with an explode.
    """
    lines = tables.transactions.where(not_null_rule())
    stores = bounded_broadcast(repeated_keys(tables.stores, "pdv", "_store"), broadcast_rows)
    products = bounded_broadcast(repeated_keys(tables.products, "produto", "_product"), broadcast_rows)
    lines = lines.join(stores, F.col("internal_store_id") == F.col("_store"), "left").join(
        products, F.col("internal_product_id") == F.col("_product"), "left"
    )
    copies = fanout_factor().cast("long")
    one = F.lit(1).cast("long")
    replicated = lines.withColumn("_copy", F.explode(F.when(copies > 1, F.sequence(one, copies)).otherwise(F.array(one))))
    return clean_lines(replicated)


def fanout_factor():
    """Enriched rows per sale line, from the joined repeated-key copy counts (1 when absent)."""
    return F.coalesce(F.col("_store_copies"), F.lit(1)) * F.coalesce(F.col("_product_copies"), F.lit(1))


def repeated_keys(dim: DataFrame, key: str, alias: str) -> DataFrame:
    """Dimension keys stored more than once, with their number of rows."""
    return key_copies(dim, key, alias).where(F.col(alias + "_copies") > 1)


def key_copies(dim: DataFrame, key: str, alias: str) -> DataFrame:
    """Distinct dimension keys with the number of rows storing each."""
    return dim.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(alias)).agg(F.count(F.lit(1)).alias(alias + "_copies"))
