"""How long taxis wait, empty, near a place before their next passengers get in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farepath.operators.segments import bounds_test, dedupe_segments, duration_test, fill_defaults
from farepath.operators.tracks import DEFAULT_CHUNK_ROWS, chunk_tracks
from farepath.operators.trips import near
from farepath.schemas import DEFAULTS, SEGMENT_COLUMNS, TRACK_ORDER

_UNBOUNDED = Window.unboundedPreceding


def waits_near(segments: DataFrame, center_lat: float = DEFAULTS.center_lat, center_lon: float = DEFAULTS.center_lon,
               radius_km: float = DEFAULTS.radius_km, max_gap_ms: int = 3_600_000, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """One row for each pickup of a taxi that waited: taxi_id, start_ms, end_ms (of the pickup), wait_ms.

    A row is waiting if it is empty at its start and starts within the radius.
    The wait reaches back over the waiting rows before the pickup, but not past
    an earlier pickup or a gap of ``max_gap_ms`` in the track. Repeated
    deliveries count once; rows without passengers, which trips leave out, are
    what waits are made of.

    Where a wait begins is carried along the track: within each chunk by a
    window, from chunk to chunk by a row for each. A track of any length is
    thus spread over tasks.
    """
    rows = fill_defaults(dedupe_segments(segments)).filter(bounds_test() & duration_test(max_gap_ms) & (F.col("end_ms") >= F.col("start_ms")))
    here = near(F.struct(F.col("start_lat").alias("lat"), F.col("start_lon").alias("lon")), center_lat, center_lon, radius_km)
    rows = chunk_tracks(rows.select(*SEGMENT_COLUMNS), chunk_rows).withColumn("waiting", ~F.col("start_occupied") & here)

    track = Window.partitionBy("taxi_id", "chunk").orderBy(*TRACK_ORDER)
    this = F.struct("start_ms", "end_ms", "waiting", "end_occupied")

    def begins(prev: str, start_ms: str) -> Column:
        """Whether a waiting row begins a wait after the row ``prev``; a row that starts where nothing waits ends what was before."""
        p = F.col(prev)
        return p.isNull() | ~p["waiting"] | p["end_occupied"] | F.coalesce(F.try_subtract(start_ms, p["end_ms"]) >= max_gap_ms, F.col(start_ms) > p["end_ms"])

    local = rows.withColumns({"prev": F.lag(this).over(track), "place": F.row_number().over(track), "this": this})
    # The first row of a chunk is judged below, where the row before it is known.
    begun = F.when((F.col("place") > 1) & begins("prev", "start_ms"), F.col("start_ms"))
    local = local.withColumn("begun", F.last(begun, ignorenulls=True).over(track.rowsBetween(_UNBOUNDED, Window.currentRow)))

    chunks = local.groupBy("taxi_id", "chunk").agg(
        F.min_by("start_ms", "place").alias("first_ms"), F.max_by("this", "place").alias("last"), F.max_by("begun", "place").alias("last_begun"))
    order = Window.partitionBy("taxi_id").orderBy("chunk")
    chunks = chunks.withColumn("before", F.lag("last").over(order))
    chunks = chunks.withColumn("own", F.when(begins("before", "first_ms"), F.col("first_ms")))
    carried = F.last(F.coalesce("last_begun", "own"), ignorenulls=True).over(order.rowsBetween(_UNBOUNDED, -1))
    chunks = chunks.select("taxi_id", "chunk", F.coalesce("own", carried).alias("carried"))

    pickups = local.filter("waiting AND end_occupied").select("taxi_id", "chunk", "begun", "end_ms")
    waits = pickups.join(chunks, ["taxi_id", "chunk"]).select("taxi_id", F.coalesce("begun", "carried").alias("start_ms"), "end_ms")
    return waits.withColumn("wait_ms", F.col("end_ms") - F.col("start_ms"))
