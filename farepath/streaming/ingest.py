"""Continuous ingest of gateway segments and raw feed files.

Rows are checked one by one, so ingest is a stateless stream: valid rows go
to a segment table and rejected rows, with a reason, to a quarantine table.
File sinks and the stream checkpoint make the output exactly-once across
restarts: files are picked up once and a re-run batch replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farepath.operators.segments import bounds_test, duration_test, fill_defaults, occupied_test
from farepath.schemas import DEFAULTS, GPS_SEGMENTS, SEGMENT_COLUMNS
from farepath.sources import segment_lines as seglines
from farepath.sources.text_files import number_lines, relative_name, root_path

#: Bytes of text files, as stored, that one micro-batch takes up.
BATCH_BYTES = 512 << 20


def rejection_reason(min_lat: float = DEFAULTS.min_lat, max_lon: float = DEFAULTS.max_lon,
                     max_duration_ms: int = DEFAULTS.max_duration_ms):
    """The first failing validity test: 'occupancy', 'bounds', 'duration', or null for a valid row."""
    return (F.when(~occupied_test(), F.lit("occupancy"))
            .when(~bounds_test(min_lat, max_lon), F.lit("bounds"))
            .when(~duration_test(max_duration_ms), F.lit("duration")))


def segment_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Parquet segment files under ``source_dir`` as a stream, oldest file first."""
    return (spark.readStream.schema(GPS_SEGMENTS).option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true").parquet(source_dir))


def ingest_segments(spark: SparkSession, source_dir: str, valid_path: str, quarantine_path: str,
                    checkpoint_dir: str, files_per_batch: int = 1, until_caught_up: bool = True):
    """Validate streamed segments into ``valid_path`` and ``quarantine_path`` (Parquet).

    Valid rows carry the filled-in defaults; quarantined rows are kept as
    received with ``reason``.  With ``until_caught_up`` the stream processes
    the files present and stops; otherwise the running queries are returned.
    """
    stream = segment_stream(spark, source_dir, files_per_batch).withColumn("_reason", rejection_reason())
    valid = fill_defaults(stream.filter(F.col("_reason").isNull()).drop("_reason"))
    rejected = stream.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    trigger = {"availableNow": True} if until_caught_up else {"processingTime": "10 seconds"}
    q1 = (valid.writeStream.format("parquet").option("path", valid_path)
          .option("checkpointLocation", f"{checkpoint_dir}/valid").trigger(**trigger).start())
    q2 = (rejected.writeStream.format("parquet").option("path", quarantine_path)
          .option("checkpointLocation", f"{checkpoint_dir}/quarantine").trigger(**trigger).start())
    if not until_caught_up:
        return q1, q2
    q1.awaitTermination()
    q2.awaitTermination()
    return spark.read.parquet(valid_path).select(*SEGMENT_COLUMNS, "received_at")


def text_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Text files under ``source_dir`` as a stream of lines, oldest file first.

    Files that wait together go into one micro-batch, up to BATCH_BYTES or
    ``files_per_batch`` of them, so that a backlog of many small files costs
    what its lines cost.
    """
    limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {"maxBytesPerTrigger": BATCH_BYTES}
    return spark.readStream.format("text").options(**limit).option("recursiveFileLookup", "true").load(source_dir)


def ingest_lines(spark: SparkSession, source_dir: str, segments_path: str, quarantine_path: str,
                 checkpoint_dir: str, files_per_batch: int | None = None, tz: str = DEFAULTS.tz) -> DataFrame:
    """Parse feed files as they land under ``source_dir`` into typed segments; quarantine malformed lines.

    Each new file is read once and wholly inside one micro-batch, so its
    lines are numbered within the batch.  A batch writes its own folder
    (``batch=<id>``) and replaces it when re-run after a restart.
    """
    root = root_path(spark, source_dir)
    stream = (text_stream(spark, source_dir, files_per_batch)
              .select("value", F.col("_metadata.file_path").alias("_path"),
                      F.col("_metadata.file_block_start").alias("_block"), relative_name(root).alias("file_name")))

    def process(batch: DataFrame, batch_id: int) -> None:
        lines = number_lines(batch).persist()
        seglines.parse_segments(lines, tz).write.mode("overwrite").parquet(f"{segments_path}/batch={batch_id}")
        seglines.malformed_lines(lines).write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
        lines.unpersist()

    q = (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(segments_path).drop("batch")
