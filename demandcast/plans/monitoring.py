"""Checks on the sales history over time: inflated loads and the stability of the selected pairs."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.operators.panel import weekly_sales
from demandcast.operators.ranking import grouped_median, top_k
from demandcast.plans.inputs import modelling_table, open_tables, stage
from demandcast.plans.panel import PANEL_CTES
from demandcast.sources.tables import extended_sales
from demandcast.spec import DEFAULT_SPEC, KEYS

# A week is inflated when half of its series sell at least this many times their usual quantity.
INFLATED_RATIO = 2.0

# The first days of April 2022 to January 2023.
MONTHLY_CUTOFFS = tuple(date(2022, month, 1) for month in range(4, 13)) + (date(2023, 1, 1),)


def typical_ratios(weekly: DataFrame) -> DataFrame:
    """Per week: its series, their quantity and the median ratio to each series' usual quantity.

    A series' usual quantity is the median of its weekly rows.  Series with a
    NaN quantity or a usual quantity of 0 or less are left out.
    """
    series = Window.partitionBy(*KEYS)
    rows = weekly.select(
        "week_start",
        "qty",
        F.median("qty").over(series).alias("usual"),
        F.max(F.isnan("qty")).over(series).alias("has_nan"),
    ).where("not has_nan and usual > 0")
    return rows.select("week_start", "qty", (F.col("qty") / F.col("usual")).alias("ratio"))


def inflated_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every week of the whole history with its typical ratio, and whether it looks inflated."""
    tables = extended_sales(spark, data_dir, open_tables(spark, data_dir))
    ratios = stage(spark, typical_ratios(weekly_sales(tables)))
    totals = ratios.groupBy("week_start").agg(F.sum("qty").alias("qty"))
    return grouped_median(ratios, "week_start", "ratio").join(F.broadcast(totals), "week_start").select(
        "week_start",
        F.col("n").alias("series"),
        "qty",
        F.col("median").alias("typical_ratio"),
        (F.col("median") >= INFLATED_RATIO).alias("inflated"),
    )


EXTENDED_PANEL_CTES = PANEL_CTES.replace(
    "FROM pos_transactions t",
    "FROM (SELECT * FROM pos_transactions UNION ALL BY NAME SELECT * FROM january_sales) t",
)

INFLATED_WEEKS_SQL = (
    EXTENDED_PANEL_CTES
    + f"""
, usual AS (
  SELECT store_id, product_id, median(qty) AS usual FROM weekly GROUP BY store_id, product_id
  HAVING NOT bool_or(isnan(qty)) AND median(qty) > 0
)
SELECT w.week_start, COUNT(*) AS series, SUM(w.qty) AS qty, median(w.qty / u.usual) AS typical_ratio,
       median(w.qty / u.usual) >= {INFLATED_RATIO} AS inflated
FROM weekly w JOIN usual u ON w.store_id = u.store_id AND w.product_id = u.product_id
GROUP BY w.week_start
"""
)


def selections(spark: SparkSession, features: DataFrame, cutoffs: tuple[date, ...], limit: int) -> DataFrame:
    """The best-selling pairs of the three months before each cutoff; ``position`` numbers the cutoffs from 0."""
    cutoff = F.explode(F.array(*[F.lit(day) for day in cutoffs]))
    counted = features.select("week_start", *KEYS, "qty", cutoff.alias("cutoff")).where(
        (F.col("week_start") < F.col("cutoff")) & (F.col("week_start") >= F.add_months("cutoff", -3))
    )
    totals = stage(spark, counted.groupBy("cutoff", *KEYS).agg(F.sum("qty").alias("recent_qty")))
    chosen = [
        top_k(totals.where(F.col("cutoff") == F.lit(day)), "recent_qty", KEYS, limit).select(
            F.lit(position).alias("position"), *KEYS
        )
        for position, day in enumerate(cutoffs)
    ]
    return reduce(DataFrame.unionByName, chosen)


def pair_selection_stability(spark: SparkSession, data_dir: str, cutoffs: tuple[date, ...] = MONTHLY_CUTOFFS,
                             limit: int = DEFAULT_SPEC.pair_limit) -> DataFrame:
    """How many selected pairs stay, enter and leave from each monthly cutoff to the next."""
    chosen = selections(spark, modelling_table(open_tables(spark, data_dir)), cutoffs, limit)
    # Each selection counts at its own cutoff and, as the earlier one, at the next.
    roles = F.explode(F.array(F.struct(F.col("position").alias("at"), F.lit(True).alias("now")),
                              F.struct((F.col("position") + 1).alias("at"), F.lit(False).alias("now"))))
    seen = chosen.select(*KEYS, roles.alias("role")).groupBy("role.at", *KEYS).agg(
        F.max("role.now").alias("now"), F.max(~F.col("role.now")).alias("before")
    )
    counts = seen.groupBy("at").agg(
        F.count_if("now").alias("selected"),
        F.count_if(F.col("now") & F.col("before")).alias("kept"),
        F.count_if(~F.col("now")).alias("dropped"),
    )
    days = spark.createDataFrame(list(enumerate(cutoffs))[1:], "at int, cutoff date")
    table = days.join(counts, "at", "left").na.fill(0, ["selected", "kept", "dropped"])
    entered = F.col("selected") - F.col("kept")
    return table.select(
        "cutoff", "selected", "kept", entered.alias("entered"), "dropped",
        F.try_divide(F.col("kept").cast("double"), F.col("selected") + F.col("dropped")).alias("overlap"),
    )


PAIR_SELECTION_STABILITY_SQL = (
    PANEL_CTES
    + f"""
, cutoffs AS (
  SELECT CAST(unnest(generate_series(DATE '2022-04-01', DATE '2023-01-01', INTERVAL 1 MONTH)) AS DATE) AS cutoff
)
, totals AS (
  SELECT c.cutoff, f.store_id, f.product_id, SUM(f.qty) AS recent_qty
  FROM cutoffs c JOIN features f ON f.week_start < c.cutoff AND f.week_start >= c.cutoff - INTERVAL 3 MONTH
  GROUP BY ALL
)
, chosen AS (
  SELECT cutoff, store_id, product_id FROM totals
  QUALIFY ROW_NUMBER() OVER (PARTITION BY cutoff ORDER BY recent_qty DESC, store_id, product_id) <= {DEFAULT_SPEC.pair_limit}
)
, sizes AS (SELECT c.cutoff, COUNT(s.cutoff) AS n FROM cutoffs c LEFT JOIN chosen s ON s.cutoff = c.cutoff GROUP BY 1)
, stays AS (
  SELECT a.cutoff, COUNT(*) AS kept FROM chosen a JOIN chosen b
    ON b.cutoff = a.cutoff - INTERVAL 1 MONTH AND b.store_id = a.store_id AND b.product_id = a.product_id
  GROUP BY 1
)
, compared AS (
  SELECT s.cutoff, s.n AS selected, COALESCE(k.kept, 0) AS kept, e.n AS earlier
  FROM sizes s JOIN sizes e ON e.cutoff = s.cutoff - INTERVAL 1 MONTH LEFT JOIN stays k ON k.cutoff = s.cutoff
)
SELECT cutoff, selected, kept, selected - kept AS entered, earlier - kept AS dropped,
       CASE WHEN selected + earlier > 0 THEN kept / (selected + earlier - kept) END AS overlap
FROM compared
"""
)
