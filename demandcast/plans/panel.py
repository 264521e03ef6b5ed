"""Jobs that build the weekly panel and its features from the raw tables.

Each job takes a session and the folder holding the three tables and returns
a lazy DataFrame.  The ``*_SQL`` constants state the same results in plain
SQL over tables registered under their names; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.operators import enrich, features
from demandcast.operators import panel as panel_ops
from demandcast.plans.inputs import open_tables, priced_panel, repaired_panel
from demandcast.plans.inputs import modelling_table as build_modelling_table
from demandcast.spec import DEFAULT_SPEC

_S = DEFAULT_SPEC
_HOLIDAY_SQL = " OR ".join(f"DATE '{h}' BETWEEN week_start AND week_start + 6" for h in _S.holidays)

# Shared SQL stages: enrichment, cleaning, weekly rollup, repair, features.
PANEL_CTES = f"""
WITH enriched AS (
  SELECT t.internal_store_id, t.internal_product_id, t.distributor_id, t.transaction_date,
         t.reference_date, t.quantity, t.gross_value, t.net_value, t.gross_profit, t.discount,
         t.taxes, s.premise, s.categoria_pdv, s.zipcode, p.categoria, p.descricao, p.tipos,
         p.label, p.subcategoria, p.marca, p.fabricante
  FROM pos_transactions t
  LEFT JOIN stores s ON t.internal_store_id = s.pdv
  LEFT JOIN products p ON t.internal_product_id = p.produto
),
clean AS (
  SELECT CAST(transaction_date AS TIMESTAMP) AS transaction_ts, internal_store_id AS store_id,
         internal_product_id AS product_id, CAST(quantity AS DOUBLE) AS quantity,
         CAST(net_value AS DOUBLE) AS net_value
  FROM enriched
  WHERE transaction_date IS NOT NULL AND internal_store_id IS NOT NULL
    AND internal_product_id IS NOT NULL AND quantity IS NOT NULL AND net_value IS NOT NULL
),
weekly AS (
  SELECT CAST(date_trunc('week', transaction_ts) AS DATE) AS week_start, store_id, product_id,
         SUM(quantity) AS qty, SUM(net_value) AS net_value
  FROM clean GROUP BY 1, 2, 3
),
repaired AS (
  SELECT week_start, store_id, product_id, qty, net_value FROM weekly
  WHERE week_start <> DATE '{_S.outlier_week}'
  UNION ALL
  SELECT DATE '{_S.outlier_week}' AS week_start, store_id, product_id, qty, net_value FROM weekly
  WHERE week_start = DATE '{_S.donor_week}'
),
priced AS (
  SELECT *, net_value / CASE WHEN qty > 0 THEN qty ELSE 1 END AS unit_price FROM repaired
),
windowed AS (
  SELECT week_start, store_id, product_id, qty, net_value, unit_price,
         LAG(unit_price, 1) OVER w AS price_lag_1,
         CAST(dayofmonth(week_start) AS INTEGER) AS day_of_month,
         CAST(isodow(week_start) AS INTEGER) AS day_of_week,
         CAST(weekofyear(week_start) AS INTEGER) AS week_of_year,
         CAST(month(week_start) AS INTEGER) AS month,
         LAG(qty, 1) OVER w AS lag_1, LAG(qty, 2) OVER w AS lag_2, LAG(qty, 4) OVER w AS lag_4,
         CASE WHEN COUNT(qty) OVER w4 = 4 THEN AVG(qty) OVER w4 END AS roll_mean_4,
         CASE WHEN COUNT(qty) OVER w4 = 4 THEN STDDEV_SAMP(qty) OVER w4 END AS roll_std_4,
         CASE WHEN COUNT(qty) OVER w4 = 4 THEN MIN(qty) OVER w4 END AS roll_min_4,
         CASE WHEN COUNT(qty) OVER w4 = 4 THEN MAX(qty) OVER w4 END AS roll_max_4,
         ({_HOLIDAY_SQL}) AS has_holiday,
         ROW_NUMBER() OVER w AS series_position
  FROM priced
  WINDOW w AS (PARTITION BY store_id, product_id ORDER BY week_start),
         w4 AS (PARTITION BY store_id, product_id ORDER BY week_start
                ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
),
features AS (
  SELECT week_start, store_id, product_id, qty, net_value, unit_price, price_lag_1,
         day_of_month, day_of_week, week_of_year, month, lag_1, lag_2, lag_4,
         roll_mean_4, roll_std_4, roll_min_4, roll_max_4, has_holiday
  FROM windowed WHERE series_position > 4
)
"""


def sales_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale line with its store and product attributes (left joins, fan-out kept)."""
    return enrich.enrich_sales(open_tables(spark, data_dir))


SALES_ENRICHED_SQL = PANEL_CTES + "SELECT * FROM enriched"


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five forecast columns of enriched lines, rows with a null among them dropped."""
    return enrich.clean_transactions(open_tables(spark, data_dir))


CLEAN_TRANSACTIONS_SQL = PANEL_CTES + "SELECT * FROM clean"


def weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity and net value per Monday-based week, store and product."""
    return panel_ops.weekly_sales(open_tables(spark, data_dir))


WEEKLY_SALES_SQL = PANEL_CTES + "SELECT * FROM weekly"


def outlier_week_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly table with the corrupted week replaced by a copy of the week before."""
    return repaired_panel(open_tables(spark, data_dir))


OUTLIER_WEEK_REPAIR_SQL = PANEL_CTES + "SELECT * FROM repaired"


def unit_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average unit price per repaired weekly row; qty <= 0 divides by 1."""
    return priced_panel(open_tables(spark, data_dir))


UNIT_PRICE_SQL = PANEL_CTES + "SELECT week_start, store_id, product_id, qty, net_value, unit_price FROM priced"


def price_lag_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous observed week's unit price; each series' first row gets the table-wide mean."""
    lagged = features.price_lag(repaired_panel(open_tables(spark, data_dir)))
    return features.fill_with_mean(lagged, "price_lag_1")


PRICE_LAG_IMPUTED_SQL = (
    PANEL_CTES
    + """
SELECT store_id, product_id, week_start, unit_price,
       COALESCE(price_lag_1, (SELECT AVG(price_lag_1) FROM windowed)) AS price_lag_1
FROM windowed
"""
)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day of month, ISO weekday, ISO week and month of every week in the panel."""
    return features.calendar_table(repaired_panel(open_tables(spark, data_dir)))


CALENDAR_FEATURES_SQL = (
    PANEL_CTES
    + """
SELECT DISTINCT week_start, day_of_month, day_of_week, week_of_year, month FROM windowed
"""
)


def quantity_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantities one, two and four observed rows earlier in each series."""
    return features.quantity_lags(repaired_panel(open_tables(spark, data_dir)), DEFAULT_SPEC.lags)


QUANTITY_LAGS_SQL = PANEL_CTES + "SELECT store_id, product_id, week_start, qty, lag_1, lag_2, lag_4 FROM windowed"


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample deviation, min and max of each row's four previous observed weeks."""
    return features.rolling_stats(repaired_panel(open_tables(spark, data_dir)), DEFAULT_SPEC.rolling_size)


ROLLING_STATS_SQL = (
    PANEL_CTES
    + "SELECT store_id, product_id, week_start, roll_mean_4, roll_std_4, roll_min_4, roll_max_4 FROM windowed"
)


def holiday_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each panel week contains one of the fixed holidays."""
    return features.holiday_table(repaired_panel(open_tables(spark, data_dir)), DEFAULT_SPEC)


HOLIDAY_WEEKS_SQL = PANEL_CTES + "SELECT DISTINCT week_start, has_holiday FROM windowed"


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 19-column modelling table without each series' warm-up rows."""
    return build_modelling_table(open_tables(spark, data_dir))


FEATURE_TABLE_SQL = PANEL_CTES + "SELECT * FROM features"

