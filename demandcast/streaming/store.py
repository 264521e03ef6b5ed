"""A stored weekly table that load batches update, safe to rerun after a stop.

Nothing here deletes or overwrites data.  Every write goes to a new folder
named by a fresh attempt id, and becomes visible only when a record of it is
appended to a commit log afterwards:

- Each load batch's weekly sums are appended to a delta table, one folder
  per attempt; the log records which batches an attempt holds.  A batch counts once, from the
  first attempt that committed it, so a batch replayed after a stop (whether
  or not its earlier attempt committed) is never counted twice, and an
  attempt that stopped before its log record is ignored.
- The stored table is the last compacted base plus every committed delta that
  the base does not hold yet, however late its batch arrived, summed per (week_start, store_id, product_id): a batch's sum is
  added to the existing row, or becomes a new row.  Compaction writes that
  merge as a new base snapshot, committed the same way.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.operators.joins import bounded_broadcast
from demandcast.sources.optional import unless_missing

WEEKLY_KEYS = ("week_start", "store_id", "product_id")
WEEKLY_SCHEMA = "week_start date, store_id string, product_id string, qty double, net_value double"
LOG_SCHEMA = "seq long, folder string, batches array<string>"


def _attempt() -> str:
    return uuid.uuid4().hex


class CommitLog:
    """An append-only JSON log; each record names a folder that is complete."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def records(self) -> DataFrame | None:
        return unless_missing(lambda: self.spark.read.schema(LOG_SCHEMA).json(self.path))

    def append(self, folder: str, batches: list[str]) -> None:
        entry = self.spark.createDataFrame([(time.time_ns(), folder, batches)], LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").json(self.path)


class VersionedTable:
    """Parquet snapshots, each in its own folder, the newest committed one being current.

    Each record lists the load batches whose sales the snapshot holds.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = CommitLog(spark, f"{self.root}/_log")

    def latest(self) -> str | None:
        """Folder of the current snapshot."""
        records = self.log.records()
        row = None if records is None else records.orderBy(F.col("seq").desc()).select("folder").first()
        return None if row is None else row["folder"]

    def held(self) -> DataFrame:
        """Ids of the batches that the current snapshot holds."""
        records = self.log.records()
        if records is None:
            return self.spark.createDataFrame([], "batch string")
        current = records.orderBy(F.col("seq").desc()).limit(1)
        return current.select(F.explode("batches").alias("batch"))

    def read(self, schema: str) -> DataFrame | None:
        last = self.latest()
        if last is None:
            return None
        return self.spark.read.schema(schema).parquet(last)

    def commit(self, df: DataFrame, batches: list[str]) -> str:
        folder = f"{self.root}/snapshot-{_attempt()}"
        df.write.parquet(folder)
        self.log.append(folder, batches)
        return folder


class WeeklyDeltaStore:
    """Weekly sums kept as a compacted base plus committed per-batch deltas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = VersionedTable(spark, f"{self.root}/base")
        self.delta_path = f"{self.root}/deltas"
        self.delta_log = CommitLog(spark, f"{self.root}/_deltas_log")

    def _owners(self) -> DataFrame | None:
        """(batch, folder = attempt id) of the first committed attempt of every batch."""
        records = self.delta_log.records()
        if records is None:
            return None
        per_batch = records.select("seq", "folder", F.explode("batches").alias("batch"))
        first = Window.partitionBy("batch").orderBy("seq")
        return per_batch.withColumn("_n", F.row_number().over(first)).where("_n = 1").select("batch", "folder")

    def applied(self) -> DataFrame:
        """Ids of the batches whose sums are committed."""
        owners = self._owners()
        if owners is None:
            return self.spark.createDataFrame([], "batch string")
        return owners.select("batch")

    def deltas(self) -> DataFrame | None:
        """Committed per-batch sums, each batch from its first committed attempt."""
        owners = self._owners()
        if owners is None:
            return None
        schema = WEEKLY_SCHEMA + ", batch string, attempt string"
        data = unless_missing(lambda: self.spark.read.schema(schema).parquet(self.delta_path))
        if data is None:
            return None
        chosen = owners.select(F.col("batch").alias("_batch"), F.col("folder").alias("_attempt"))
        keep = (F.col("batch") == F.col("_batch")) & (F.col("attempt") == F.col("_attempt"))
        return data.join(bounded_broadcast(chosen), keep, "left_semi")

    def write_deltas(self, sums: DataFrame) -> None:
        """Store per-batch weekly sums (with a ``batch`` column) as one new committed attempt.

        The attempt is one folder; rows are sorted by batch inside each file,
        so Parquet statistics let readers skip other batches.  The batch ids
        written are gathered while writing (an observed metric), then the
        attempt is recorded in the log.  Batches already committed are left
        out, so replaying a batch changes nothing.
        """
        fresh = sums
        if self.delta_log.records() is not None:
            fresh = sums.join(bounded_broadcast(self.applied()), "batch", "left_anti")
        attempt = _attempt()
        rows = fresh.select(*WEEKLY_KEYS, "qty", "net_value", F.col("batch").cast("string"))
        seen = Observation(f"batches_{attempt}")
        # Rebalance lets adaptive execution merge small outputs and split large ones.
        rows = rows.observe(seen, F.collect_set("batch").alias("batches"))
        rows.hint("rebalance").sortWithinPartitions("batch").write.parquet(f"{self.delta_path}/attempt={attempt}")
        written = sorted(seen.get.get("batches") or [])
        if written:
            self.delta_log.append(attempt, written)

    def missing_from(self, table: VersionedTable) -> DataFrame | None:
        """Committed sums of the batches that a table's current snapshot does not hold; None before the first load."""
        deltas = self.deltas()
        return None if deltas is None else deltas.join(bounded_broadcast(table.held()), "batch", "left_anti")

    def merged(self) -> DataFrame:
        """The stored table: base plus all deltas it does not hold, summed per week, store and product."""
        parts = [self.base.read(WEEKLY_SCHEMA), self.missing_from(self.base)]
        stacked = self.spark.createDataFrame([], WEEKLY_SCHEMA)
        for part in parts:
            if part is not None:
                stacked = stacked.unionByName(part.select(*WEEKLY_KEYS, "qty", "net_value"))
        return stacked.groupBy(*WEEKLY_KEYS).agg(F.sum("qty").alias("qty"), F.sum("net_value").alias("net_value"))

    def compact(self) -> DataFrame:
        """Write the merged table as a new base holding every applied batch; return it."""
        applied = [row["batch"] for row in self.applied().collect()]
        if self.base.latest() is None or set(applied) - {row["batch"] for row in self.base.held().collect()}:
            self.base.commit(self.merged(), applied)
        return self.base.read(WEEKLY_SCHEMA)
