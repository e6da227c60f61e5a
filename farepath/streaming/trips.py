"""Trips, daily airport revenue and airport arrivals kept exact while segments arrive late.

A late segment can create, change, renumber or remove trips of its taxi, but
only those after it. Each micro-batch therefore takes up the track of every
taxi that it touches at the last resting point before the earliest new
segment: a time at which no trip was open and whose trip number is known. From
there on it rebuilds the trips and the resting points. The batch says from
where it rebuilt each taxi, which replaces what earlier batches stored beyond
that point (upserts and deletes in one step). So a batch costs what it brings
and what its late rows reach back to, however long the history is.

Every write is keyed by the batch id, and what a batch rebuilt counts once its
list of rebuilt taxis exists, written last. A batch re-run after a restart
changes nothing.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farepath.operators.fleet import airport_arrivals
from farepath.operators.revenue import priced_trips
from farepath.operators.segments import PICKUP, valid_segments
from farepath.operators.trips import filter_trips_near
from farepath.operators.tracks import chunk_borders, chunk_prefixes, completed_attempt_rows, fold_trips, scan_chunks, state_columns
from farepath.schemas import SEGMENT_COLUMNS
from farepath.streaming.ingest import segment_stream
from farepath.tables import stored

TRIP_COLUMNS = ["taxi_id", "trip_seq", "start_ms", "end_ms", "num_stops", "stops"]
#: Resting points are looked for once in so much time of a track.
REST_MS = 6 * 3_600_000
#: Rows of one taxi's track that one task rebuilds.
CHUNK_ROWS = 500_000
_BEGINNING = -(1 << 63)
#: What resting points and trips are made of, besides the states of the track.
_STATE_COLUMNS = ["taxi_id", "start_ms", "end_ms", "end_lat", "end_lon"]
_SCAN_COLUMNS = [*_STATE_COLUMNS, "chunk", "start_occupied", "end_occupied", "_idx", "_ctrl", "_prev_ctrl", "_pickups", "_fresh_upto"]

_SCHEMAS = {
    "rebuilt": "taxi_id int, from_ms bigint, trips_before int, batch int",
    "rests": "taxi_id int, rest_ms bigint, trips_before int, batch int",
    "trips": "taxi_id int, trip_seq int, start_ms bigint, end_ms bigint, num_stops int, stops array<struct<lat:double,lon:double>>, batch int",
    "fares": "taxi_id int, trip_seq int, service_date date, fare double, batch int",
}


def taxi_bucket(buckets: int):
    """Stable bucket of a taxi id."""
    return F.pmod(F.xxhash64("taxi_id"), F.lit(buckets)).cast("int")


def resting_points(states: DataFrame) -> DataFrame:
    """Times at which a taxi had no open trip (taxi_id, rest_ms), with the number of its last trip before."""
    before = F.col("trip_seq") - F.when((F.col("transition") == PICKUP) & ~F.col("open_before"), 1).otherwise(0)
    first = F.min_by(F.struct("open_before", before.alias("trips_before")), "pos")
    span = F.floor(F.col("start_ms") / F.lit(REST_MS)).cast("bigint")
    spans = states.groupBy("taxi_id", span.alias("span")).agg(first.alias("first"))
    return spans.filter("NOT first.open_before").select(
        "taxi_id", (F.col("span") * REST_MS).alias("rest_ms"), F.col("first.trips_before").cast("int").alias("trips_before"))


class LiveTrips:
    """The segment store, trips, airport fares and daily revenue under one root folder."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 32, chunk_rows: int = CHUNK_ROWS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        self.chunk_rows = chunk_rows

    @property
    def segments_path(self) -> str:
        return f"{self.root}/segments"

    @property
    def daily_path(self) -> str:
        return f"{self.root}/daily"

    def _write(self, rows: DataFrame, name: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/{name}/batch={batch_id}")

    def _read(self, name: str) -> DataFrame:
        """All stored rows of a table, with their batch."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        if not path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
            return self.spark.createDataFrame([], _SCHEMAS[name])
        return self.spark.read.schema(_SCHEMAS[name]).parquet(f"{self.root}/{name}")

    def _marked(self, name: str, last_batch: int | None = None) -> DataFrame:
        """Rows of a table with ``current``: whether no later batch, up to ``last_batch``, has rebuilt them."""
        rebuilt = self._read("rebuilt")
        if last_batch is not None:
            rebuilt = rebuilt.filter(F.col("batch") <= last_batch)
        later = Window.partitionBy("taxi_id").orderBy("batch").rowsBetween(1, Window.unboundedFollowing)
        value, limit = ("rest_ms", "from_ms") if name == "rests" else ("trip_seq", "trips_before")
        limits = rebuilt.select("taxi_id", "batch", F.min(limit).over(later).alias("_limit"))
        current = F.col("_limit").isNull() | (F.col(value) <= F.col("_limit"))
        return self._read(name).join(limits, ["taxi_id", "batch"]).withColumn("current", current).drop("_limit")

    def _current(self, name: str, last_batch: int | None = None) -> DataFrame:
        """Rows of a table that no later batch, up to ``last_batch``, has rebuilt."""
        return self._marked(name, last_batch).filter("current").drop("current")

    def _starts(self, new: DataFrame, batch_id: int) -> DataFrame:
        """For each taxi of ``new``, from when on its track has to be rebuilt and the number of its last trip before."""
        first = new.groupBy("taxi_id").agg(F.min("start_ms").alias("_first"))
        rests = self._current("rests", batch_id - 1).select("taxi_id", "rest_ms", "trips_before")
        last = (first.join(rests, "taxi_id").filter("rest_ms <= _first").groupBy("taxi_id")
                .agg(F.max(F.struct("rest_ms", "trips_before")).alias("_rest")))
        return first.join(last, "taxi_id", "left").select(
            "taxi_id", F.coalesce("_rest.rest_ms", F.lit(_BEGINNING)).alias("from_ms"),
            F.coalesce("_rest.trips_before", F.lit(0)).alias("trips_before"))

    def _states(self, again: DataFrame, starts: DataFrame) -> DataFrame:
        """Trip states of the tracks to rebuild, with trips numbered on from ``starts``.

        The small tables are stored before they are joined, so that their size
        is known and the segments cross one shuffle only. The scan is stored as
        well: it is read once for the prefixes, once for resting points and once for trips.
        """
        borders = stored(chunk_borders(again, self.chunk_rows), "chunk-borders")
        scanned = stored(scan_chunks(again, borders=borders).select(*_SCAN_COLUMNS), "scanned-tracks")
        before = F.col("_new_before") + F.col("trips_before")
        prefixes = chunk_prefixes(scanned).join(starts, "taxi_id").withColumn("_new_before", before)
        prefixes = stored(prefixes.drop("_prev_chunk_end", *starts.drop("taxi_id").columns), "chunk-prefixes")
        states = [column.alias(name) for name, column in state_columns().items()]
        return scanned.join(prefixes, ["taxi_id", "chunk"]).select(*_STATE_COLUMNS, *states)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store the batch's valid segments and rebuild the trips that they can change."""
        rows = valid_segments(batch.select(*SEGMENT_COLUMNS)).withColumn("bucket", taxi_bucket(self.buckets))
        # A bucket is one file, written beside the others however few files the batch came in.
        rows.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{self.segments_path}/batch={batch_id}")
        schema = rows.schema
        new = self.spark.read.schema(schema).parquet(f"{self.segments_path}/batch={batch_id}")
        starts = stored(self._starts(new, batch_id), "starts")
        earliest, touched = starts.agg(F.min("from_ms"), F.collect_set(taxi_bucket(self.buckets))).first()
        if not touched:
            return
        # Only batches already committed by the stream plus this one are read.
        history = (self.spark.read.schema(schema.add("batch", "integer")).parquet(self.segments_path)
                   .filter((F.col("batch") <= F.lit(batch_id)) & F.col("bucket").isin(touched) & (F.col("start_ms") >= F.lit(earliest))))
        again = history.join(starts, "taxi_id").filter("start_ms >= from_ms").select(*SEGMENT_COLUMNS)
        states = self._states(again, starts)
        with ThreadPool(1) as beside:
            rests = beside.apply_async(self._write, (resting_points(states), "rests", batch_id))
            self._write_trips(states, batch_id)
            rests.get()
        self._write(starts.coalesce(1), "rebuilt", batch_id)
        self._update_daily()

    def _write_trips(self, states: DataFrame, batch_id: int) -> None:
        """Stores the trips of rebuilt tracks and the fares of those near the airport."""
        self._write(fold_trips(completed_attempt_rows(states)), "trips", batch_id)
        near = filter_trips_near(self.spark.read.parquet(f"{self.root}/trips/batch={batch_id}"))
        self._write(priced_trips(near).select("taxi_id", "trip_seq", "service_date", "fare"), "fares", batch_id)

    def _update_daily(self) -> None:
        """Replaces the stored revenue of every date by the sum of its current fares; dates that lost all trips get none."""
        fare = F.when(F.col("current"), F.col("fare"))
        totals = self._marked("fares").groupBy("service_date").agg(F.sum(fare).alias("revenue"), F.count(fare).alias("trips"))
        (totals.coalesce(1).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("service_date").parquet(self.daily_path))

    def trips(self) -> DataFrame:
        """The current trip table."""
        return self._current("trips").select(*TRIP_COLUMNS)

    def daily_revenue(self) -> DataFrame:
        """The current daily airport revenue."""
        daily = self.spark.read.schema("revenue double, trips bigint, service_date date").parquet(self.daily_path)
        return daily.filter("trips > 0").select("service_date", "revenue")


def maintain_trips(spark: SparkSession, source_dir: str, root: str, checkpoint_dir: str,
                   files_per_batch: int = 1, buckets: int = 32, chunk_rows: int = CHUNK_ROWS) -> LiveTrips:
    """Run the live trip maintenance over the segment files present under ``source_dir``."""
    live = LiveTrips(spark, root, buckets, chunk_rows)
    q = (segment_stream(spark, source_dir, files_per_batch).writeStream.foreachBatch(live.apply_batch)
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    q.awaitTermination()
    return live


def streaming_airport_arrivals(live: LiveTrips) -> DataFrame:
    """Hourly trips ending at the airport, over the maintained trip table."""
    return airport_arrivals(live.trips())
