"""Feed lines in the order in which they arrived, stored so that a stream can replay them.

Feed files come in pieces, some of them late, again or twice. The delivery log
tells which lines each piece brought.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farepath.operators.ranks import in_ranges, numbered, range_starts

#: Lines of a file that are looked up together.
BLOCK_LINES = 64
_ORDER = ("received_at", "delivery_id", "line_no", "file_name")


def with_arrival(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """``lines`` with received_at and delivery_id of the earliest delivery that brought each (ties: lowest id), or nulls.

    Deliveries without a time, or of unknown lines, count for nothing. A
    delivery is cut at every BLOCK_LINES lines, and of equal cuts only the
    earliest stays: a block keeps a few cuts however often its lines are sent
    again.
    """
    first, last = F.floor(F.col("first_line") / BLOCK_LINES), F.floor(F.col("last_line") / BLOCK_LINES)
    cuts = deliveries.filter("received_at IS NOT NULL AND first_line <= last_line").withColumn("_block", F.explode(F.sequence(first, last)))
    cuts = cuts.select("file_name", "_block", F.greatest("first_line", F.col("_block") * BLOCK_LINES).alias("low"),
                       F.least("last_line", F.col("_block") * BLOCK_LINES + BLOCK_LINES - 1).alias("high"), F.struct("received_at", "delivery_id").alias("by"))
    cuts = cuts.groupBy("file_name", "_block", "low", "high").agg(F.min("by").alias("by"))
    blocks = cuts.groupBy("file_name", "_block").agg(F.array_sort(F.collect_list(F.struct("by", "low", "high"))).alias("_cuts"))
    found = lines.withColumn("_block", F.floor(F.col("line_no") / BLOCK_LINES)).join(blocks, ["file_name", "_block"], "left")
    by = F.get(F.filter("_cuts", lambda c: F.col("line_no").between(c["low"], c["high"])), F.lit(0))["by"]
    return found.withColumn("_by", by).select(*lines.columns, F.col("_by.received_at").alias("received_at"), F.col("_by.delivery_id").alias("delivery_id"))


def store_in_order(df: DataFrame, path: str, *order: Column | str, files: int | None = None) -> None:
    """Writes ``df`` in parallel as ``files`` files that each hold one range of the order, for a stream to read one after the other.

    File streams read by modification time, so the files get times that rise
    with the order. The store must let times be set, as HDFS and local disks do.
    """
    in_ranges(df, *order, ranges=files).write.parquet(path)
    _date_files(df.sparkSession, path)


def store_stretches(df: DataFrame, path: str, when: str, files: int) -> None:
    """Like :func:`store_in_order`, but rows are in no order within their file, which spares a sort and a second scan.

    Each file holds one stretch of the timestamp ``when``, and all about as many rows. Rows without a time come first.
    """
    at = F.unix_micros(when)
    cuts = df.agg(F.percentile_approx(at, [i / files for i in range(1, files)])).first()[0] if files > 1 else None
    later = [F.when(at > F.lit(cut), 1).otherwise(0) for cut in cuts or []]
    df.repartitionById(files, sum(later, F.lit(0))).write.parquet(path)
    _date_files(df.sparkSession, path)


def _date_files(spark: SparkSession, path: str) -> None:
    """Gives the files of a table modification times that rise with their number."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    names = sorted(s.getPath().getName() for s in store.listStatus(folder) if s.getPath().getName().startswith("part-"))
    now = int(time.time()) * 1000
    for i, name in enumerate(names):
        store.setTimes(spark._jvm.org.apache.hadoop.fs.Path(folder, name), now - 1000 * (len(names) - i), -1)


def store_arrivals(lines: DataFrame, deliveries: DataFrame, path: str, files: int | None = None) -> None:
    """Stores every line with its arrival time in the order of arrival, in ``files`` files (by default as many as suit the size).

    The order is received_at, delivery_id, line_no; lines that no delivery
    brought come last, by file_name and line_no.
    """
    late = F.col("received_at").isNull()
    known = [F.when(late, F.col("file_name")), *(F.col(c) for c in _ORDER)]
    store_in_order(with_arrival(lines, deliveries), path, late, *known, files=files)


def _numbered(rows: DataFrame, stored_rows: DataFrame) -> DataFrame:
    return numbered(rows, F.broadcast(range_starts(stored_rows)), "arrival_no").drop("delivery_id")


def read_arrivals(spark: SparkSession, path: str) -> DataFrame:
    """The stored lines with ``arrival_no``, which numbers them from 1 in the order of arrival."""
    rows = spark.read.parquet(path)
    return _numbered(rows, rows)


def stream_arrivals(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """The same rows as a stream, whose batches follow the order of arrival."""
    rows = spark.read.parquet(path)
    return _numbered(spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", files_per_batch).parquet(path), rows)
