"""Fleet activity per 15-minute window from the segment stream.

Exact distinct taxi counts need the (window, taxi) pairs: a streaming
aggregation keeps one state row per pair (segments, occupied at start) and
emits updated pairs each micro-batch; the pairs are stored per batch and the
window table is the newest value of every pair, summed per window.  A
watermarked variant closes windows after a lateness allowance, drops rows
arriving later, and keeps only approximate distinct counts in bounded state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farepath.operators.segments import bounds_test, duration_test, fill_defaults, occupied_test
from farepath.streaming.ingest import segment_stream


def _window_start(window_ms: int):
    ms = F.col("start_ms")
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(window_ms)))


def _valid(stream: DataFrame) -> DataFrame:
    return fill_defaults(stream.filter(occupied_test() & bounds_test() & duration_test()))


def live_fleet_activity(spark: SparkSession, source_dir: str, pairs_path: str, checkpoint_dir: str,
                        window_ms: int = 900_000, files_per_batch: int = 1) -> DataFrame:
    """Segments, active taxis and occupied taxis per window, over everything streamed so far."""
    v = _valid(segment_stream(spark, source_dir, files_per_batch))
    pairs = v.groupBy(_window_start(window_ms).alias("window_start"), "taxi_id").agg(
        F.count(F.lit(1)).alias("segments"), F.max(F.col("start_occupied").cast("int")).alias("occupied"))

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{pairs_path}/batch={batch_id}")

    q = (pairs.writeStream.outputMode("update").foreachBatch(store)
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    q.awaitTermination()
    return window_totals(spark.read.parquet(pairs_path))


def window_totals(pairs: DataFrame) -> DataFrame:
    """Per window: the newest stored value of every (window, taxi) pair, summed."""
    w = Window.partitionBy("window_start", "taxi_id").orderBy(F.col("batch").desc())
    latest = pairs.withColumn("_r", F.row_number().over(w)).filter("_r = 1")
    return latest.groupBy("window_start").agg(
        F.sum("segments").cast("bigint").alias("segments"), F.count(F.lit(1)).alias("taxis"),
        F.sum("occupied").cast("bigint").alias("occupied_taxis"))


def watermarked_fleet_activity(spark: SparkSession, source_dir: str, out_path: str, checkpoint_dir: str,
                               window_ms: int = 900_000, lateness: str = "2 hours",
                               files_per_batch: int = 1) -> DataFrame:
    """Windows emitted once the event-time watermark passes them; later rows are dropped.

    State per window is a count and two distinct-count sketches, so it stays
    bounded however many taxis report.
    """
    v = _valid(segment_stream(spark, source_dir, files_per_batch)).withColumn(
        "event_time", F.timestamp_millis("start_ms"))
    agg = (v.withWatermark("event_time", lateness)
           .groupBy(F.window("event_time", f"{window_ms // 1000} seconds").alias("w"))
           .agg(F.count(F.lit(1)).alias("segments"), F.approx_count_distinct("taxi_id").alias("taxis"),
                F.approx_count_distinct(F.when(F.col("start_occupied"), F.col("taxi_id"))).alias("occupied_taxis"))
           .select(F.col("w.start").alias("window_start"), "segments", "taxis", "occupied_taxis"))
    q = (agg.writeStream.outputMode("append").format("parquet").option("path", out_path)
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(out_path)
