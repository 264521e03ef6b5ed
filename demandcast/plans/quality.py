"""Data-quality and profiling jobs over the raw tables and the weekly panel.

They size and monitor the forecast inputs: schema checks, null-rule audit,
dimension keys that miss or repeat, repeated sale lines, arrival delays,
series counts, the outlier week and how far lags reach back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.operators import enrich
from demandcast.operators import panel as panel_ops
from demandcast.operators.features import series_window
from demandcast.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast
from demandcast.plans.inputs import open_tables, repaired_panel
from demandcast.plans.panel import PANEL_CTES
from demandcast.session import apply_defaults
from demandcast.sources.tables import (
    SCHEMA_REPORT_SCHEMA,
    TRANSACTION_COLUMNS,
    SchemaError,
    read_sales_tables,
    schema_report,
)
from demandcast.spec import DEFAULT_SPEC, KEYS

_S = DEFAULT_SPEC


def raw_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per required input column: present, its type, and whether the type is usable.

    Stops with an error naming every missing or unusable column.
    """
    apply_defaults(spark)
    report = schema_report(read_sales_tables(spark, data_dir, check=False))
    bad = [f"{t}.{c}" for t, c, _, _, usable in report if not usable]
    if bad:
        raise SchemaError("missing or unusable required columns: " + ", ".join(bad))
    return spark.createDataFrame(report, SCHEMA_REPORT_SCHEMA)


def _fanout_weight(tables, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Sale lines with ``weight`` = the number of enriched rows each line becomes."""
    stores = bounded_broadcast(enrich.repeated_keys(tables.stores, "pdv", "_store"), broadcast_rows)
    products = bounded_broadcast(enrich.repeated_keys(tables.products, "produto", "_product"), broadcast_rows)
    lines = tables.transactions.join(stores, F.col("internal_store_id") == F.col("_store"), "left").join(
        products, F.col("internal_product_id") == F.col("_product"), "left"
    )
    return lines.withColumn("weight", enrich.fanout_factor().cast("long"))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, kept and dropped by the null rule, with per-column null counts.

    Counts refer to enriched rows; each sale line is weighted by its
    dimension fan-out instead of being replicated.
    """
    lines = _fanout_weight(open_tables(spark, data_dir))
    kept = enrich.not_null_rule()
    w = F.col("weight")

    def weighted(cond):
        return F.coalesce(F.sum(F.when(cond, w).otherwise(F.lit(0))), F.lit(0)).cast("long")

    nan = F.isnan(F.col("quantity")) | F.isnan(F.col("net_value"))
    return lines.agg(
        weighted(F.lit(True)).alias("rows_in"),
        weighted(kept).alias("rows_kept"),
        weighted(~kept).alias("rows_dropped"),
        weighted(F.col("transaction_date").isNull()).alias("null_transaction_date"),
        weighted(F.col("internal_store_id").isNull()).alias("null_store_id"),
        weighted(F.col("internal_product_id").isNull()).alias("null_product_id"),
        weighted(F.col("quantity").isNull()).alias("null_quantity"),
        weighted(F.col("net_value").isNull()).alias("null_net_value"),
        weighted(kept & F.coalesce(nan, F.lit(False))).alias("nan_kept"),
    )


CLEANING_AUDIT_SQL = (
    PANEL_CTES
    + """
SELECT CAST(COUNT(*) AS BIGINT) AS rows_in,
       CAST(COUNT(*) FILTER (WHERE transaction_date IS NOT NULL AND internal_store_id IS NOT NULL
            AND internal_product_id IS NOT NULL AND quantity IS NOT NULL AND net_value IS NOT NULL) AS BIGINT) AS rows_kept,
       CAST(COUNT(*) FILTER (WHERE transaction_date IS NULL OR internal_store_id IS NULL
            OR internal_product_id IS NULL OR quantity IS NULL OR net_value IS NULL) AS BIGINT) AS rows_dropped,
       CAST(COUNT(*) FILTER (WHERE transaction_date IS NULL) AS BIGINT) AS null_transaction_date,
       CAST(COUNT(*) FILTER (WHERE internal_store_id IS NULL) AS BIGINT) AS null_store_id,
       CAST(COUNT(*) FILTER (WHERE internal_product_id IS NULL) AS BIGINT) AS null_product_id,
       CAST(COUNT(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS null_quantity,
       CAST(COUNT(*) FILTER (WHERE net_value IS NULL) AS BIGINT) AS null_net_value,
       CAST(COUNT(*) FILTER (WHERE transaction_date IS NOT NULL AND internal_store_id IS NOT NULL
            AND internal_product_id IS NOT NULL AND quantity IS NOT NULL AND net_value IS NOT NULL
            AND (isnan(quantity) OR isnan(net_value))) AS BIGINT) AS nan_kept
FROM enriched
"""
)


def _line_counts(transactions: DataFrame, column: str) -> DataFrame:
    """Sale lines per non-null key, aggregated before any join."""
    return transactions.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("key")).agg(
        F.count(F.lit(1)).alias("lines")
    )


def unmatched_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and product keys used by sale lines but absent from their dimension table."""
    tables = open_tables(spark, data_dir)
    out = []
    for name, column, dim, dim_key in (
        ("store", "internal_store_id", tables.stores, "pdv"),
        ("product", "internal_product_id", tables.products, "produto"),
    ):
        known = bounded_broadcast(dim.select(F.col(dim_key).alias("key")).distinct(), bound=dim)
        missing = _line_counts(tables.transactions, column).join(known, "key", "left_anti")
        out.append(missing.select(F.lit(name).alias("dimension"), "key", F.col("lines").cast("long")))
    return out[0].unionByName(out[1])


UNMATCHED_DIMENSION_KEYS_SQL = """
SELECT 'store' AS dimension, internal_store_id AS key, CAST(COUNT(*) AS BIGINT) AS lines
FROM pos_transactions t
WHERE internal_store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stores s WHERE s.pdv = t.internal_store_id)
GROUP BY internal_store_id
UNION ALL
SELECT 'product', internal_product_id, CAST(COUNT(*) AS BIGINT)
FROM pos_transactions t
WHERE internal_product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.produto = t.internal_product_id)
GROUP BY internal_product_id
"""


def dimension_key_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension keys stored more than once, and the extra enriched rows each causes."""
    tables = open_tables(spark, data_dir)
    out = []
    for name, column, dim, dim_key in (
        ("store", "internal_store_id", tables.stores, "pdv"),
        ("product", "internal_product_id", tables.products, "produto"),
    ):
        repeated = (
            dim.groupBy(F.col(dim_key).alias("key"))
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
        )
        joined = _line_counts(tables.transactions, column).join(bounded_broadcast(repeated, bound=dim), "key", "right")
        lines = F.coalesce(F.col("lines"), F.lit(0)).cast("long")
        out.append(
            joined.select(
                F.lit(name).alias("dimension"),
                "key",
                F.col("copies").cast("long").alias("copies"),
                lines.alias("lines"),
                (lines * (F.col("copies") - 1)).cast("long").alias("extra_rows"),
            )
        )
    return out[0].unionByName(out[1])


DIMENSION_KEY_FANOUT_SQL = """
WITH s AS (SELECT pdv AS key, COUNT(*) AS copies FROM stores GROUP BY pdv HAVING COUNT(*) >= 2),
p AS (SELECT produto AS key, COUNT(*) AS copies FROM products GROUP BY produto HAVING COUNT(*) >= 2),
sl AS (SELECT internal_store_id AS key, COUNT(*) AS lines FROM pos_transactions GROUP BY 1),
pl AS (SELECT internal_product_id AS key, COUNT(*) AS lines FROM pos_transactions GROUP BY 1)
SELECT 'store' AS dimension, s.key, CAST(s.copies AS BIGINT) AS copies, CAST(COALESCE(sl.lines, 0) AS BIGINT) AS lines,
       CAST(COALESCE(sl.lines, 0) * (s.copies - 1) AS BIGINT) AS extra_rows
FROM s LEFT JOIN sl ON s.key = sl.key
UNION ALL
SELECT 'product', p.key, CAST(p.copies AS BIGINT), CAST(COALESCE(pl.lines, 0) AS BIGINT),
       CAST(COALESCE(pl.lines, 0) * (p.copies - 1) AS BIGINT)
FROM p LEFT JOIN pl ON p.key = pl.key
"""


def line_digest() -> list[Column]:
    """128 bits that stand for a whole sale line, so that tasks needn't hold its eleven columns.

    Two different lines among a billion share them with a chance below 1e-20.
    Hashes pass over nulls, so the places of the nulls are hashed as well.
    """
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in TRANSACTION_COLUMNS])
    return [F.xxhash64(F.lit(i), nulls, *TRANSACTION_COLUMNS).alias(f"digest_{i}") for i in (0, 1)]


def duplicate_transaction_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many sale lines exactly repeat another line (null equals null, NaN equals NaN).

    Identical lines are counted per task before the shuffle, so even a group
    of copies holding a large share of the table moves as one row per task.
    """
    tables = open_tables(spark, data_dir)
    groups = tables.transactions.groupBy(*line_digest()).agg(F.count(F.lit(1)).alias("copies"))
    return groups.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("rows_total"),
        F.count(F.lit(1)).cast("long").alias("rows_distinct"),
        (F.coalesce(F.sum("copies"), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("duplicate_rows"),
        F.count(F.when(F.col("copies") > 1, 1)).cast("long").alias("repeated_groups"),
        F.coalesce(F.max("copies"), F.lit(1)).cast("long").alias("max_copies"),
    )


_ALL_TX = ", ".join(TRANSACTION_COLUMNS)
DUPLICATE_TRANSACTION_ROWS_SQL = f"""
WITH g AS (SELECT {_ALL_TX}, COUNT(*) AS copies FROM pos_transactions GROUP BY ALL)
SELECT CAST(COALESCE(SUM(copies), 0) AS BIGINT) AS rows_total, CAST(COUNT(*) AS BIGINT) AS rows_distinct,
       CAST(COALESCE(SUM(copies), 0) - COUNT(*) AS BIGINT) AS duplicate_rows,
       CAST(COUNT(*) FILTER (WHERE copies > 1) AS BIGINT) AS repeated_groups,
       CAST(COALESCE(MAX(copies), 1) AS BIGINT) AS max_copies
FROM g
"""


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines by days between sale and arrival, with shares and cumulative shares.

    The table is first reduced to one row per delay (partial aggregation), so
    the running share is computed over a table bounded by the range of delays.
    """
    tables = open_tables(spark, data_dir)
    lines = tables.transactions.where(F.col("transaction_date").isNotNull())
    lag = F.datediff(F.col("reference_date"), F.to_date("transaction_date")).cast("int")
    per_lag = lines.groupBy(lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("lines"))
    total = F.sum("lines").over(Window.partitionBy())
    running = F.sum("lines").over(Window.orderBy("lag_days").rowsBetween(Window.unboundedPreceding, 0))
    return per_lag.select(
        "lag_days",
        F.col("lines").cast("long"),
        (F.col("lines") / total).alias("share"),
        (running / total).alias("cumulative_share"),
    )


LATE_ARRIVAL_PROFILE_SQL = """
WITH l AS (
  SELECT CAST(reference_date - CAST(transaction_date AS DATE) AS INTEGER) AS lag_days, COUNT(*) AS lines
  FROM pos_transactions WHERE transaction_date IS NOT NULL GROUP BY 1
)
SELECT lag_days, CAST(lines AS BIGINT) AS lines, lines / SUM(lines) OVER () AS share,
       SUM(lines) OVER (ORDER BY lag_days ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / SUM(lines) OVER ()
         AS cumulative_share
FROM l
"""


def approx_series_count(spark: SparkSession, data_dir: str, rsd: float = 0.005) -> DataFrame:
    """Estimated number of store-product series in the cleaned lines, and the exact row count.

    A HyperLogLog sketch per task, merged once; relative standard error ``rsd``.
    """
    clean = enrich.clean_transactions(open_tables(spark, data_dir))
    return clean.agg(
        F.approx_count_distinct(F.xxhash64("store_id", "product_id"), rsd).cast("double").alias("series_estimate"),
        F.count(F.lit(1)).cast("long").alias("rows"),
    )


def outlier_week_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: what the repair removes from the outlier week and copies in from the donor week.

    Only the two weeks are rolled up; the sale-time range filter reaches the scan.
    """
    tables = open_tables(spark, data_dir)
    weekly = panel_ops.weekly_sales(tables, weeks=(_S.donor_week, _S.outlier_week))
    weekly = weekly.where(F.col("week_start").isin(_S.donor_week, _S.outlier_week))
    outlier = F.col("week_start") == F.lit(_S.outlier_week)
    donor = F.col("week_start") == F.lit(_S.donor_week)
    audit = weekly.groupBy(*KEYS).agg(
        F.max(F.when(outlier, F.col("qty"))).alias("loaded_qty"),
        F.max(F.when(outlier, F.col("net_value"))).alias("loaded_net_value"),
        F.max(F.when(donor, F.col("qty"))).alias("donor_qty"),
        F.max(F.when(donor, F.col("net_value"))).alias("donor_net_value"),
    )
    ratio = F.when(
        F.col("loaded_qty").isNotNull() & F.col("donor_qty").isNotNull() & (F.col("donor_qty") != 0),
        F.col("loaded_qty") / F.col("donor_qty"),
    )
    return audit.withColumn("ratio", ratio)


OUTLIER_WEEK_AUDIT_SQL = (
    PANEL_CTES
    + f"""
, a AS (
  SELECT store_id, product_id,
         MAX(qty) FILTER (WHERE week_start = DATE '{_S.outlier_week}') AS loaded_qty,
         MAX(net_value) FILTER (WHERE week_start = DATE '{_S.outlier_week}') AS loaded_net_value,
         MAX(qty) FILTER (WHERE week_start = DATE '{_S.donor_week}') AS donor_qty,
         MAX(net_value) FILTER (WHERE week_start = DATE '{_S.donor_week}') AS donor_net_value
  FROM weekly WHERE week_start IN (DATE '{_S.outlier_week}', DATE '{_S.donor_week}')
  GROUP BY store_id, product_id
)
SELECT *, CASE WHEN loaded_qty IS NOT NULL AND donor_qty IS NOT NULL AND donor_qty <> 0
               THEN loaded_qty / donor_qty END AS ratio
FROM a
"""
)


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: observed weeks, first and last week, calendar span, feature and seed rows.

    The per-series aggregate reuses the window's partitioning by series key,
    so it adds no shuffle.
    """
    repaired = repaired_panel(open_tables(spark, data_dir))
    warmup = max(_S.rolling_size, max(_S.lags))
    positioned = repaired.withColumn("_position", F.row_number().over(series_window()))
    seeds = (F.col("_position") > warmup) & (F.col("week_start") > F.lit(_S.seed_after))
    per = positioned.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("weeks"),
        F.min("week_start").alias("first_week"),
        F.max("week_start").alias("last_week"),
        F.count(F.when(seeds, 1)).alias("seed_rows"),
    )
    return per.select(
        *KEYS,
        F.col("weeks").cast("long"),
        "first_week",
        "last_week",
        (F.datediff("last_week", "first_week") / 7 + 1).cast("int").alias("span_weeks"),
        F.greatest(F.col("weeks") - warmup, F.lit(0)).cast("long").alias("feature_rows"),
        F.col("seed_rows").cast("long"),
    )


SERIES_COVERAGE_SQL = (
    PANEL_CTES
    + f"""
, pos AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY store_id, product_id ORDER BY week_start) AS p FROM repaired)
SELECT store_id, product_id, CAST(COUNT(*) AS BIGINT) AS weeks, MIN(week_start) AS first_week,
       MAX(week_start) AS last_week, CAST((MAX(week_start) - MIN(week_start)) / 7 + 1 AS INTEGER) AS span_weeks,
       CAST(greatest(COUNT(*) - 4, 0) AS BIGINT) AS feature_rows,
       CAST(COUNT(*) FILTER (WHERE p > 4 AND week_start > DATE '{_S.seed_after}') AS BIGINT) AS seed_rows
FROM pos GROUP BY store_id, product_id
"""
)


def lag_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each modelling row, how many calendar weeks its lag-1 and lag-4 rows lie back."""
    repaired = repaired_panel(open_tables(spark, data_dir))
    w = series_window()
    warmup = max(_S.rolling_size, max(_S.lags))
    staleness = repaired.select(
        *KEYS,
        "week_start",
        (F.datediff("week_start", F.lag("week_start", 1).over(w)) / 7).cast("int").alias("gap_weeks_1"),
        (F.datediff("week_start", F.lag("week_start", 4).over(w)) / 7).cast("int").alias("gap_weeks_4"),
        F.row_number().over(w).alias("_position"),
    ).where(F.col("_position") > warmup)
    return staleness.select(*KEYS, "week_start", "gap_weeks_1", "gap_weeks_4", (F.col("gap_weeks_4") == 4).alias("contiguous"))


LAG_STALENESS_SQL = (
    PANEL_CTES
    + """
, g AS (
  SELECT store_id, product_id, week_start,
         CAST((week_start - LAG(week_start, 1) OVER w) / 7 AS INTEGER) AS gap_weeks_1,
         CAST((week_start - LAG(week_start, 4) OVER w) / 7 AS INTEGER) AS gap_weeks_4,
         ROW_NUMBER() OVER w AS p
  FROM repaired WINDOW w AS (PARTITION BY store_id, product_id ORDER BY week_start)
)
SELECT store_id, product_id, week_start, gap_weeks_1, gap_weeks_4, gap_weeks_4 = 4 AS contiguous FROM g WHERE p > 4
"""
)
