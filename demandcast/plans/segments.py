"""Weekly sales by segment: store premise and type, product category.

The forecast itself never reads the dimension attributes; this report shows
demand by the segments a planner works with.  Sale lines are rolled up per
week, store and product first; only the much smaller weekly rows meet the
dimension tables.  Each stored dimension row contributes, as in the
enrichment (a key stored twice with two categories reports its sales under
both), and segment text is compared trimmed and in lower case, since the
tables vary in case and spacing.  Lines whose store or product is unknown
report under a null segment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.functions.calendar import week_start
from demandcast.operators.enrich import not_null_rule
from demandcast.operators.joins import bounded_broadcast
from demandcast.plans.inputs import open_tables
from demandcast.plans.panel import PANEL_CTES


def _norm(c: str):
    return F.lower(F.trim(F.col(c)))


def segment_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity, net value and enriched lines per week and segment."""
    tables = open_tables(spark, data_dir)
    lines = tables.transactions.where(not_null_rule())
    weekly = lines.groupBy(
        week_start(F.col("transaction_date")).alias("week_start"),
        F.col("internal_store_id").alias("store_id"),
        F.col("internal_product_id").alias("product_id"),
    ).agg(F.sum("quantity").alias("qty"), F.sum("net_value").alias("net_value"), F.count(F.lit(1)).alias("lines"))
    stores = tables.stores.select(
        F.col("pdv").alias("_pdv"), _norm("premise").alias("premise"), _norm("categoria_pdv").alias("store_type")
    )
    products = tables.products.select(F.col("produto").alias("_produto"), _norm("categoria").alias("category"))
    joined = weekly.join(bounded_broadcast(stores, bound=tables.stores), F.col("store_id") == F.col("_pdv"), "left").join(
        bounded_broadcast(products, bound=tables.products), F.col("product_id") == F.col("_produto"), "left"
    )
    return joined.groupBy("week_start", "premise", "store_type", "category").agg(
        F.sum("qty").alias("qty"),
        F.sum("net_value").alias("net_value"),
        F.sum("lines").cast("long").alias("lines"),
        F.countDistinct("store_id", "product_id").cast("long").alias("series"),
    )


SEGMENT_WEEKLY_SALES_SQL = (
    PANEL_CTES
    + """
SELECT CAST(date_trunc('week', transaction_date) AS DATE) AS week_start,
       lower(trim(premise)) AS premise, lower(trim(categoria_pdv)) AS store_type,
       lower(trim(categoria)) AS category,
       SUM(quantity) AS qty, SUM(net_value) AS net_value, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(DISTINCT (internal_store_id, internal_product_id)) AS BIGINT) AS series
FROM enriched
WHERE transaction_date IS NOT NULL AND internal_store_id IS NOT NULL
  AND internal_product_id IS NOT NULL AND quantity IS NOT NULL AND net_value IS NOT NULL
GROUP BY 1, 2, 3, 4
"""
)
