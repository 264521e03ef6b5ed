"""Copies among sale lines, counted without holding whole lines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from demandcast.plans.quality import duplicate_transaction_rows, line_digest
from tests.fixtures import TX_SCHEMA, line, write_tables


def test_lines_differing_only_in_where_a_null_is(spark):
    row = line("1", "1", date(2022, 3, 7), 5, 9)
    rows = spark.createDataFrame([row], TX_SCHEMA)
    store, product = "internal_store_id", "internal_product_id"
    swapped = rows.withColumn(store, F.lit(None).cast("string")).union(rows.withColumn(product, F.lit(None).cast("string")))
    assert swapped.select(*line_digest()).distinct().count() == 2


def test_copies_are_counted_and_only_digests_are_shuffled(spark):
    day = date(2022, 3, 7)
    lines = [("1", "10", day, 5, 9)] * 3 + [("1", "10", day, 6, 9), ("2", "10", day, float("nan"), 9), ("2", "10", day, float("nan"), 9)]
    out = duplicate_transaction_rows(spark, write_tables(spark, lines, stores=["1", "2"], products=["10"]))
    assert tuple(out.first()) == (6, 3, 3, 2, 3)
    keys = out._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [_groupingexpression" in keys or "Aggregate [digest" in keys
