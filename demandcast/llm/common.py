"""Helpers shared by the text operators: narrow inputs, staged tables, Arrow batches."""

from __future__ import annotations

import ctypes
import math
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.session import run_dir

# Rows and bytes handed to a Python worker at once, whichever is less.  Texts
# can be long, so the bytes bound the memory of a worker and of its executor.
ROWS_PER_BATCH = 1000
BYTES_PER_BATCH = 3 << 20

# Tables with at most this many narrow rows (an id and a few numbers) may be
# broadcast: about 20 MB.
BROADCAST_ROWS = 500_000

ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<double>": pa.list_(pa.float64()),
    "array<int>": pa.list_(pa.int32()),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to a new folder in the shared storage and read it back.

    It cuts the lineage and lets several later steps read one result; the
    files survive lost executors.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_arrow(df: DataFrame, schema: str, rows: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]]) -> DataFrame:
    """``mapInArrow`` for functions that yield dictionaries of columns.

    The session keeps the batch limits set here, as they are read when the result is computed.
    """
    bound_batches(df.sparkSession)
    arrow_schema = to_arrow(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in rows(iter(batches)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[f.name], type=f.type) for f in arrow_schema], schema=arrow_schema
            )
        release_memory()

    return df.mapInArrow(run, schema)


def release_memory() -> None:
    """Give freed memory back to the system.

    Python workers stay alive between tasks, and what they hold on to would
    count against the executor while the JVM works alone.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:  # only some C libraries have it
        trim(0)


def bound_batches(spark: SparkSession) -> None:
    """Limit the rows and bytes that Python workers of this session get at once."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BYTES_PER_BATCH))


def to_arrow(schema: str) -> pa.Schema:
    """The Arrow schema of a column list such as ``id long, name string``."""
    return pa.schema([(name, ARROW_TYPES[kind]) for name, kind in (column.split() for column in schema.split(","))])


def small(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a staged narrow table for broadcast when its row count allows it."""
    return F.broadcast(df) if df.count() <= limit else df


def in_training_part(id_column: Column) -> Column:
    """True for the two thirds of ids that models may learn from; false or null for held-out ids."""
    return F.crc32(F.coalesce(id_column.cast("string"), F.lit("")).cast("binary")) % 3 != 1


def blocks(count: Column, size: int) -> Column:
    """How many blocks of about ``size`` rows hold ``count`` rows."""
    return F.ceil(count / F.lit(float(size))).cast("int")


def next_power_of_two(n: float) -> int:
    return 1 << max(0, math.ceil(math.log2(max(1.0, n))))
