"""Structured Streaming loads of the sale-line feed.

Both jobs read sale lines as a file stream (new files in a landing folder)
and join them to the static dimension keys exactly as the batch cleaning
does.  Neither uses a watermark: a line is never dropped for arriving late.
Progress lives in the checkpoint folder, so a restarted query resumes after
its last committed micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.operators import enrich
from demandcast.operators import panel as panel_ops
from demandcast.sources.tables import TRANSACTION_COLUMNS, SalesTables
from demandcast.streaming.store import WeeklyDeltaStore


def arrival_stream(spark: SparkSession, landing_dir: str, schema, files_per_batch: int = 1) -> DataFrame:
    """Sale lines as a stream of files dropped into ``landing_dir``, oldest files first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(landing_dir)
        .select(*TRANSACTION_COLUMNS)
    )


def clean_ingest(stream: DataFrame, dims: SalesTables, sink: str, checkpoint: str) -> DataFrame:
    """Append cleaned five-column rows of every arriving line to a Parquet table.

    The file sink and its checkpoint make the append exactly-once: rows are
    neither lost nor repeated when the query stops and starts again.  The
    query runs until every available file is processed, then returns the
    written table.
    """
    tables = SalesTables(stream, dims.stores, dims.products)
    cleaned = enrich.clean_transactions(tables)
    query = (
        cleaned.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(sink)
    )
    query.awaitTermination()
    return stream.sparkSession.read.parquet(sink)


def weekly_rollup(stream: DataFrame, dims: SalesTables, store: WeeklyDeltaStore, checkpoint: str,
                  compact_every: int = 50) -> DataFrame:
    """Keep weekly store-product sums current from a stream of sale lines.

    Each micro-batch is cleaned and rolled up on its own and stored as that
    batch's delta partition; a replayed micro-batch (after a restart)
    rewrites the same partition, so no line is counted twice.  Late lines
    simply add to their old week in the merge.  Every ``compact_every``
    micro-batches the deltas are folded into a new base, so reads stay cheap
    on a long-running stream.  Returns the compacted table.
    """

    def store_batch(batch: DataFrame, batch_no: int) -> None:
        tables = SalesTables(batch, dims.stores, dims.products)
        sums = panel_ops.weekly_sales(tables).withColumn("batch", F.lit(f"{batch_no:012d}"))
        store.write_deltas(sums)
        if compact_every > 0 and (batch_no + 1) % compact_every == 0:
            store.compact()

    query = (
        stream.writeStream.foreachBatch(store_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store.compact()
