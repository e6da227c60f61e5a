"""Trips stored by local service date, date-range reads, and an incrementally merged revenue table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farepath.operators.revenue import airport_revenue
from farepath.operators.trips import with_service_date
from farepath.schemas import DEFAULTS
from farepath.sources.trip_lines import read_trips
from farepath.streaming.ingest import text_stream


def store_trips_by_date(trips: DataFrame, path: str, tz: str = DEFAULTS.tz) -> None:
    """Write trips as Parquet partitioned by ``service_date``, replacing only the dates written.

    Rows are sorted by date within each task so every task writes one file
    per date it holds, without a shuffle.
    """
    t = with_service_date(trips, tz).sortWithinPartitions("service_date")
    (t.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("service_date").parquet(path))


def read_stored_trips(spark: SparkSession, path: str, from_date: str | date | None = None,
                      to_date: str | date | None = None) -> DataFrame:
    """Stored trips, optionally only the partitions of dates in [from_date, to_date]."""
    t = spark.read.parquet(path)
    if from_date is not None:
        t = t.filter(F.col("service_date") >= F.lit(str(from_date)).cast("date"))
    if to_date is not None:
        t = t.filter(F.col("service_date") <= F.lit(str(to_date)).cast("date"))
    return t


def daily_revenue_range(spark: SparkSession, path: str, from_date: str | date = "2026-10-19",
                        to_date: str | date = "2026-10-25", **kwargs) -> DataFrame:
    """Daily airport revenue of the stored trips of the dates in [from_date, to_date].

    Only the requested date partitions are listed and read.
    """
    t = read_stored_trips(spark, path, from_date, to_date)
    return airport_revenue(t, **kwargs)


class RevenueTable:
    """A daily airport revenue table kept current by merging batches of trip lines.

    Each merged batch writes a complete new version ``<path>/v=<n>`` of the
    (small, one row per date) table plus the names of the files it merged
    under ``<path>/files/v=<n>``.  A version is visible once its ``_SUCCESS``
    marker exists; rerunning a batch whose version is complete is a no-op, so
    a restarted stream never counts a batch twice.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def _complete(self, version: int) -> bool:
        fs, jvm = self._fs()
        return fs.exists(jvm.org.apache.hadoop.fs.Path(f"{self.path}/v={version}/_SUCCESS"))

    def latest_version(self) -> int:
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        if not fs.exists(root):
            return 0
        best = 0
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            if name.startswith("v=") and name[2:].isdigit() and self._complete(int(name[2:])):
                best = max(best, int(name[2:]))
        return best

    def read(self) -> DataFrame:
        v = self.latest_version()
        if v == 0:
            return self.spark.createDataFrame([], "service_date date, revenue double, trips bigint")
        return self.spark.read.parquet(f"{self.path}/v={v}")

    def merged_files(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/files")

    def merge_batch(self, lines: DataFrame, **kwargs) -> None:
        """Merge the airport revenue of trip ``lines`` of files (``_source``) that no version holds yet."""
        version = self.latest_version() + 1
        if version > 1:
            merged = self.merged_files().filter(F.col("version") < version)
            lines = lines.join(merged.select(F.col("file").alias("_source")), "_source", "left_anti")
        if lines.isEmpty():
            return
        batch = airport_revenue(read_trips(lines, keep=()), with_counts=True, **kwargs)
        prior = self.spark.read.parquet(f"{self.path}/v={version - 1}") if version > 1 else None
        merged = batch if prior is None else (
            prior.unionByName(batch).groupBy("service_date")
            .agg(F.sum("revenue").alias("revenue"), F.sum("trips").cast("bigint").alias("trips")))
        (lines.select(F.col("_source").alias("file")).distinct().withColumn("version", F.lit(version))
         .write.mode("overwrite").parquet(f"{self.path}/files/v={version}"))
        merged.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/v={version}")


def incremental_daily_revenue(spark: SparkSession, source_dir: str, table_path: str, checkpoint_dir: str,
                              **kwargs) -> DataFrame:
    """Merge trip text files arriving under ``source_dir`` into the revenue table.

    A file stream picks up each new file once (oldest first), and files that
    wait together are merged together; the stream's
    checkpoint and the names of merged files make restarts exact, also with a new checkpoint.  Runs until the
    files present have been merged and returns the table.
    """
    table = RevenueTable(spark, table_path)
    stream = text_stream(spark, source_dir).withColumn("_source", F.col("_metadata.file_path"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge_batch(batch, **kwargs)

    q = (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return table.read()
