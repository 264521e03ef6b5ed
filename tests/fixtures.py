"""Small hand-made input tables written as Parquet for exact-answer tests.

All rows are made up for the tests.
"""

from __future__ import annotations

import tempfile
from datetime import date, datetime

from pyspark.sql import SparkSession
from pyspark.sql import types as T

TX_SCHEMA = T.StructType(
    [
        T.StructField("internal_store_id", T.StringType()),
        T.StructField("internal_product_id", T.StringType()),
        T.StructField("distributor_id", T.LongType()),
        T.StructField("transaction_date", T.TimestampNTZType()),
        T.StructField("reference_date", T.DateType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("gross_value", T.DoubleType()),
        T.StructField("net_value", T.DoubleType()),
        T.StructField("gross_profit", T.DoubleType()),
        T.StructField("discount", T.DoubleType()),
        T.StructField("taxes", T.DoubleType()),
    ]
)
STORE_SCHEMA = "pdv string, premise string, categoria_pdv string, zipcode bigint"
PRODUCT_SCHEMA = (
    "produto string, categoria string, descricao string, tipos string, label string, "
    "subcategoria string, marca string, fabricante string"
)

# (store, product, sale date, quantity, net value) of the golden case.
GOLDEN_LINES = [
    ("1", "10", date(2022, 8, 1), 4, 40),
    ("1", "10", date(2022, 8, 7), 6, 60),
    ("1", "10", date(2022, 8, 8), 12, 120),
    ("1", "10", date(2022, 8, 15), 8, 96),
    ("1", "10", date(2022, 8, 22), 14, 140),
    ("1", "10", date(2022, 8, 29), 20, 220),
    ("1", "10", date(2022, 9, 7), 900, 9000),
    ("1", "10", date(2022, 10, 1), 0, 5),
    ("1", "10", date(2022, 10, 12), -2, -20),
    ("1", "10", date(2022, 11, 28), 6, 72),
    ("1", "10", date(2022, 12, 5), 10, 100),
    ("1", "10", date(2022, 12, 12), 12, 132),
    ("1", "10", date(2022, 12, 19), 14, 168),
    ("1", "10", date(2022, 12, 27), 3, None),
    ("1", "10", date(2022, 12, 31), 16, 208),
    ("2", "10", date(2022, 1, 1), 1, 2),
    ("2", "10", date(2022, 2, 7), 2, 4),
    ("2", "10", date(2022, 3, 7), 3, 6),
    ("2", "10", date(2022, 4, 4), 4, 8),
    ("2", "10", date(2022, 11, 15), 5, 15),
    ("2", "10", date(2022, 12, 26), 8, 32),
    ("2", "20", date(2022, 9, 6), 50, 500),
    ("9", "20", date(2022, 8, 30), 7, 70),
]


def line(store, product, day, qty, net, arrived=None):
    ts = datetime(day.year, day.month, day.day) if day is not None else None
    return (store, product, 1, ts, arrived or day or date(2022, 1, 1),
            None if qty is None else float(qty), None, None if net is None else float(net), None, 0.0, 0.0)


def write_tables(spark: SparkSession, lines, stores=("1", "2"), products=("10", "20")) -> str:
    """Write the three tables into a new folder and return it."""
    folder = tempfile.mkdtemp(prefix="demandcast-fixture-")
    spark.createDataFrame([line(*r) for r in lines], TX_SCHEMA).coalesce(1).write.parquet(f"{folder}/pos_transactions.parquet")
    spark.createDataFrame([(s, "On Premise", "Bar", 10000) for s in stores], STORE_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/stores.parquet"
    )
    spark.createDataFrame(
        [(p, "Cerveja", "Lata 350ml", "Lata", "Core", "Pilsen", "Marca", "Fabricante") for p in products], PRODUCT_SCHEMA
    ).coalesce(1).write.parquet(f"{folder}/products.parquet")
    return folder
