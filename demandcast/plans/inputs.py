"""Shared first stages of every job: tables, repaired weekly panel, modelling table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.operators.features import feature_table, with_unit_price
from demandcast.operators.panel import repair_outlier_week, weekly_sales
from demandcast.session import apply_defaults, shared_dir
from demandcast.sources.tables import SalesTables, read_sales_tables
from demandcast.spec import DEFAULT_SPEC, ForecastSpec


def open_tables(spark: SparkSession, data_dir: str) -> SalesTables:
    """Open the three tables under ``data_dir`` with the job's session defaults."""
    apply_defaults(spark)
    return read_sales_tables(spark, data_dir)


def repaired_panel(tables: SalesTables, spec: ForecastSpec = DEFAULT_SPEC) -> DataFrame:
    """Weekly store-product sums with the outlier week replaced by its donor week."""
    return repair_outlier_week(weekly_sales(tables), spec.outlier_week, spec.donor_week)


def priced_panel(tables: SalesTables, spec: ForecastSpec = DEFAULT_SPEC) -> DataFrame:
    return with_unit_price(repaired_panel(tables, spec))


def modelling_table(tables: SalesTables, spec: ForecastSpec = DEFAULT_SPEC) -> DataFrame:
    """The 19-column feature table both jobs start from."""
    return feature_table(repaired_panel(tables, spec), spec)


def stage(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Used where a job needs both a scalar from a table and the table's rows:
    the table is computed once, and the written copy survives lost executors
    and cuts the lineage of what follows.
    """
    shared_dir(spark)
    return df.checkpoint(eager=True)
