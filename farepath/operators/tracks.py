"""Per-taxi tracks and trip reconstruction as windowed scans.

A taxi's valid segments, visited in start-time order, drive a small state
machine: a pickup (E-M) opens a trip attempt (replacing any open one, which
then keeps its number), a ride (M-M) appends its end point, a dropoff (M-E)
appends its end point and completes the trip, and a ride faster than the
speed limit voids the open attempt and spends its number.

The machine reduces to prefix scans over the track: the state just before a
row is the last "control" event (pickup = open, dropoff or speeding ride =
closed) among the preceding rows, and attempt and trip numbers are running
counts.  Prefix scans are associative, so a track does not have to sit in one
task: each taxi's track is cut into time chunks sized by its row count, every
chunk is scanned locally, a small per-chunk summary is scanned per taxi, and
the chunk prefixes are joined back.  A taxi holding a third of all rows is
then spread over many tasks like any other data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farepath.functions.geo import haversine_km
from farepath.operators.segments import DROPOFF, speed_kmh, transition, valid_segments
from farepath.schemas import DEFAULTS, SEGMENT_COLUMNS, TRACK_ORDER

# Rows per chunk of one taxi's track; one chunk is scanned by one task.
DEFAULT_CHUNK_ROWS = 2_000_000

_UNBOUNDED = Window.unboundedPreceding


# Start-time buckets of the row-count histogram that places chunk boundaries.
CHUNK_BUCKET_MS = 86_400_000
# Multiplier that keeps (group, part) chunk numbers ordered within one BIGINT.
_PART_SPAN = 1 << 31


def _bucket(bucket_ms: int) -> Column:
    return F.floor(F.col("start_ms") / F.lit(bucket_ms)).cast("bigint")


def chunk_borders(valid: DataFrame, chunk_rows: int, bucket_ms: int = CHUNK_BUCKET_MS) -> DataFrame:
    """Where :func:`chunk_tracks` cuts the tracks of ``valid``, one row per taxi and day."""
    hist = valid.groupBy("taxi_id", _bucket(bucket_ms).alias("_b")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("start_ms").alias("_lo"), F.max("start_ms").alias("_hi"))
    before = F.coalesce(F.sum("_n").over(
        Window.partitionBy("taxi_id").orderBy("_b").rowsBetween(_UNBOUNDED, -1)), F.lit(0))
    parts = F.when(F.col("_n") > F.lit(chunk_rows), F.ceil(F.col("_n") / F.lit(float(chunk_rows)))).otherwise(F.lit(1))
    return (hist.withColumn("_group", F.floor(before / F.lit(float(chunk_rows))).cast("bigint"))
            .withColumn("_parts", parts.cast("bigint"))
            .withColumn("_w", F.greatest(F.lit(1).cast("bigint"),
                                         F.ceil((F.col("_hi") - F.col("_lo") + 1) / F.col("_parts")).cast("bigint")))
            .select("taxi_id", "_b", "_group", "_parts", "_lo", "_w"))


def chunk_tracks(valid: DataFrame, chunk_rows: int, bucket_ms: int = CHUNK_BUCKET_MS, borders: DataFrame | None = None) -> DataFrame:
    """Add ``chunk``: a contiguous piece of the taxi's track holding about ``chunk_rows`` rows.

    Rows are counted per (taxi, day of start); a running sum over each taxi's
    days (a small table) groups consecutive days into chunks of about
    ``chunk_rows`` rows, and a day holding more rows than that is cut into
    equal time slices, so bursts are split too.  Chunk numbers grow with start
    time, so the track order is (chunk, row order).  Ordinary taxis get a
    single chunk.  The histogram has one row per taxi-day; adaptive execution
    broadcasts it when its measured size is small and shuffles otherwise.
    ``borders`` gives it where it is stored already, which spares ``valid`` that shuffle.
    """
    if borders is None:
        borders = chunk_borders(valid, chunk_rows, bucket_ms)
    part = F.when(F.col("_parts") > 1, F.floor((F.col("start_ms") - F.col("_lo")) / F.col("_w"))).otherwise(F.lit(0))
    chunk = F.col("_group") * F.lit(_PART_SPAN) + part.cast("bigint")
    return (valid.withColumn("_b", _bucket(bucket_ms)).join(borders, ["taxi_id", "_b"])
            .withColumn("chunk", F.coalesce(chunk, F.lit(0).cast("bigint")))
            .drop("_b", "_group", "_parts", "_lo", "_w"))


def _flags() -> tuple[Column, Column]:
    return F.coalesce(F.col("start_occupied"), F.lit(False)), F.coalesce(F.col("end_occupied"), F.lit(False))


def scan_chunks(valid: DataFrame, max_speed_kmh: float = DEFAULTS.max_speed_kmh, chunk_rows: int = DEFAULT_CHUNK_ROWS,
                borders: DataFrame | None = None) -> DataFrame:
    """Valid segments with their chunk and what the rows before them in the same chunk say (columns with ``_``)."""
    # Only the segment columns, the chunk and the control event cross the
    # shuffle. Every one of them is read by both scans of the chunked track,
    # which therefore share one exchange.
    so, eo = _flags()
    is_pickup, is_ride, is_dropoff = ~so & eo, so & eo, so & ~eo
    # One column after the other, so that each row's distance is computed once.
    v = valid.select(*SEGMENT_COLUMNS).withColumn("_km", haversine_km("start_lat", "start_lon", "end_lat", "end_lon"))
    v = v.withColumn("_kmh", speed_kmh(F.col("_km"), F.col("start_ms"), F.col("end_ms")))
    voids = is_ride & ~F.isnan("_kmh") & (F.col("_kmh") > F.lit(float(max_speed_kmh)))
    v = v.withColumn("_ctrl", F.when(is_pickup, F.lit(True)).when(is_dropoff | voids, F.lit(False))).drop("_km", "_kmh")
    v = chunk_tracks(v, chunk_rows, borders=borders)

    w = Window.partitionBy("taxi_id", "chunk").orderBy(*TRACK_ORDER)
    upto = w.rowsBetween(_UNBOUNDED, Window.currentRow)
    before = w.rowsBetween(_UNBOUNDED, -1)
    r0 = (v.withColumn("_idx", F.row_number().over(w))
          .withColumn("_prev_ctrl", F.last("_ctrl", ignorenulls=True).over(before))
          .withColumn("_pickups", F.sum(F.when(is_pickup, 1).otherwise(0)).over(upto))
          .withColumn("_prev_end_ms", F.lag("end_ms").over(w))
          .withColumn("_prev_end_lat", F.lag("end_lat").over(w))
          .withColumn("_prev_end_lon", F.lag("end_lon").over(w)))
    fresh = is_pickup & F.coalesce(~F.col("_prev_ctrl"), F.lit(False))
    return r0.withColumn("_fresh_upto", F.sum(F.when(fresh, 1).otherwise(0)).over(upto))


def chunk_prefixes(scanned: DataFrame) -> DataFrame:
    """What the chunks before each chunk of :func:`scan_chunks` say, one row per chunk."""
    # One summary row per chunk: counts, the last control event and the last segment's end.
    summary = scanned.groupBy("taxi_id", "chunk").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max("_pickups").alias("_c_pickups"),
        F.max("_fresh_upto").alias("_c_fresh"),
        F.coalesce(F.bool_or(F.col("_ctrl") & F.col("_prev_ctrl").isNull()), F.lit(False)).alias("_c_lead"),
        F.max_by("_ctrl", F.when(F.col("_ctrl").isNotNull(), F.col("_idx"))).alias("_c_last_ctrl"),
        F.max_by(F.struct("end_ms", "end_lat", "end_lon"), F.col("_idx")).alias("_c_last_end"),
    )
    wc = Window.partitionBy("taxi_id").orderBy("chunk")
    cb = wc.rowsBetween(_UNBOUNDED, -1)
    prefix = (summary
              .withColumn("_state_in", F.coalesce(F.last("_c_last_ctrl", ignorenulls=True).over(cb), F.lit(False)))
              .withColumn("_pickups_before", F.coalesce(F.sum("_c_pickups").over(cb), F.lit(0)))
              .withColumn("_pos_before", F.coalesce(F.sum("_n").over(cb), F.lit(0)))
              .withColumn("_prev_chunk_end", F.lag("_c_last_end").over(wc)))
    lead_fresh = F.col("_c_lead") & ~F.col("_state_in")
    return (prefix.withColumn("_c_new", F.col("_c_fresh") + F.when(lead_fresh, 1).otherwise(0))
            .withColumn("_new_before", F.coalesce(F.sum("_c_new").over(cb), F.lit(0)))
            .select("taxi_id", "chunk", "_state_in", "_pickups_before", "_pos_before",
                    "_new_before", "_c_lead", "_prev_chunk_end"))


def state_columns() -> dict[str, Column]:
    """The trip-state columns of :func:`track_states`, over scanned chunks joined with their prefixes."""
    so, eo = _flags()
    open_before = F.coalesce(F.col("_prev_ctrl"), F.col("_state_in"))
    seen_ctrl = F.col("_prev_ctrl").isNotNull() | F.col("_ctrl").isNotNull()
    lead_bonus = F.when(F.col("_c_lead") & ~F.col("_state_in") & seen_ctrl, 1).otherwise(0)
    return {
        "pos": (F.col("_pos_before") + F.col("_idx")).cast("bigint"),
        "transition": transition(),
        # Of all rides, only those over the limit are control events.
        "voids_trip": so & eo & F.col("_ctrl").isNotNull(),
        "open_before": open_before,
        "attempt": (F.col("_pickups_before") + F.col("_pickups")).cast("bigint"),
        "trip_seq": (F.col("_new_before") + F.col("_fresh_upto") + lead_bonus).cast("int"),
        "in_trip": (~so & eo) | (open_before & so),
    }


def track_states(segments: DataFrame,
                 max_speed_kmh: float = DEFAULTS.max_speed_kmh,
                 min_lat: float = DEFAULTS.min_lat,
                 max_lon: float = DEFAULTS.max_lon,
                 max_duration_ms: int = DEFAULTS.max_duration_ms,
                 chunk_rows: int = DEFAULT_CHUNK_ROWS,
                 validate: bool = True) -> DataFrame:
    """Every valid segment with its track position and trip-state columns.

    Columns: the nine segment columns, ``chunk``, ``pos`` (1.. per taxi in
    track order), ``transition``, ``distance_km``, ``speed_kmh``,
    ``voids_trip`` (a ride over the limit), ``open_before`` (an attempt is open
    just before the row), ``attempt`` (pickups so far), ``trip_seq`` (pickups
    so far that found no open attempt), ``in_trip``, and ``prev_end_ms``,
    ``prev_end_lat``, ``prev_end_lon`` (the previous segment of the track).
    """
    v = valid_segments(segments, min_lat, max_lon, max_duration_ms) if validate else segments
    scanned = scan_chunks(v, max_speed_kmh, chunk_rows)
    # Measures and labels are computed from the segment columns after the shuffle.
    dist = haversine_km("start_lat", "start_lon", "end_lat", "end_lon")
    state = {name: column.alias(name) for name, column in state_columns().items()}
    first_in_chunk = F.col("_idx") == 1
    return scanned.join(chunk_prefixes(scanned), ["taxi_id", "chunk"]).select(
        *SEGMENT_COLUMNS, "chunk", state.pop("pos"), state.pop("transition"),
        dist.alias("distance_km"), speed_kmh(dist, F.col("start_ms"), F.col("end_ms")).alias("speed_kmh"), *state.values(),
        F.when(first_in_chunk, F.col("_prev_chunk_end.end_ms")).otherwise(F.col("_prev_end_ms")).alias("prev_end_ms"),
        F.when(first_in_chunk, F.col("_prev_chunk_end.end_lat")).otherwise(F.col("_prev_end_lat")).alias("prev_end_lat"),
        F.when(first_in_chunk, F.col("_prev_chunk_end.end_lon")).otherwise(F.col("_prev_end_lon")).alias("prev_end_lon"),
    )


def order_tracks(segments: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Valid segments numbered 1.. per taxi by start time (ties by the remaining fields)."""
    t = track_states(segments, chunk_rows=chunk_rows)
    return t.select("taxi_id", "pos", *[c for c in SEGMENT_COLUMNS if c != "taxi_id"])


def sessionize_trips(segments: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Each valid segment's trip attempt and whether it belongs to the open attempt."""
    t = track_states(segments, chunk_rows=chunk_rows)
    return t.select("taxi_id", "pos", "transition", "attempt", "in_trip")


def void_speeding_trips(segments: DataFrame, max_speed_kmh: float = DEFAULTS.max_speed_kmh,
                        chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Rides over the speed limit, and whether each voids the attempt open at that row."""
    t = track_states(segments, max_speed_kmh=max_speed_kmh, chunk_rows=chunk_rows)
    return t.select("taxi_id", "pos", "speed_kmh", "voids_trip",
                    (F.col("in_trip") & F.col("voids_trip")).alias("voided_attempt"))


def number_trips(segments: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Trip numbers of the rows inside an attempt: replaced attempts reuse theirs, voided ones leave gaps."""
    t = track_states(segments, chunk_rows=chunk_rows)
    return t.filter("in_trip").select("taxi_id", "pos", "attempt", "trip_seq")


def _attempt_rows(states: DataFrame) -> DataFrame:
    """Rows inside an attempt, co-partitioned by (taxi_id, attempt) for the per-attempt steps."""
    columns = ("taxi_id", "attempt", "trip_seq", "pos", "transition", "voids_trip",
               "start_ms", "end_ms", "start_lat", "start_lon", "end_lat", "end_lon")
    return (states.filter("in_trip").select(*[c for c in columns if c in states.columns])
            .repartition("taxi_id", "attempt"))


def completed_attempt_rows(states: DataFrame) -> DataFrame:
    """Rows of attempts that a dropoff completes, partitioned by (taxi_id, attempt).

    A window over each attempt (inside the same exchange; its buffer spills to
    disk) marks the attempts that hold a dropoff, and the others are dropped
    before any stop list is collected.
    """
    rows = _attempt_rows(states)
    done = F.max(F.when(F.col("transition") == DROPOFF, 1).otherwise(0)).over(Window.partitionBy("taxi_id", "attempt"))
    return rows.withColumn("_done", done).filter(F.col("_done") == 1).drop("_done")


def fold_trips(completed_rows: DataFrame) -> DataFrame:
    """One trip per completed attempt: start and end time, stop count and ordered stops."""
    agg = completed_rows.groupBy("taxi_id", "attempt").agg(
        F.max("trip_seq").alias("trip_seq"),
        F.min_by("end_ms", "pos").alias("start_ms"),
        F.max_by("end_ms", "pos").alias("end_ms"),
        F.array_sort(F.collect_list(F.struct("pos", "end_lat", "end_lon"))).alias("_stops"),
    )
    stops = F.transform("_stops", lambda s: F.struct(s["end_lat"].alias("lat"), s["end_lon"].alias("lon")))
    return agg.select("taxi_id", F.col("trip_seq").cast("int").alias("trip_seq"), "start_ms", "end_ms",
                      F.size("_stops").cast("int").alias("num_stops"), stops.alias("stops"))


def build_trips(segments: DataFrame,
                max_speed_kmh: float = DEFAULTS.max_speed_kmh,
                min_lat: float = DEFAULTS.min_lat,
                max_lon: float = DEFAULTS.max_lon,
                max_duration_ms: int = DEFAULTS.max_duration_ms,
                chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Passenger trips per taxi from typed segments.

    Columns: taxi_id, trip_seq, start_ms, end_ms, num_stops, stops.  A trip
    starts at its pickup segment's end (time and place) and ends at its
    dropoff segment's end; its stops are the end points of its segments.
    """
    states = track_states(segments, max_speed_kmh, min_lat, max_lon, max_duration_ms, chunk_rows)
    return fold_trips(completed_attempt_rows(states))


def timed_stops(segments: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The stops of all trips with their times, each with the next stop of its trip.

    Columns: taxi_id, trip_seq, lat, lon, ms, next_lat, next_lon, next_ms (null
    at the trip's end). A stop's time is the end of the segment that it ends.
    """
    rows = completed_attempt_rows(track_states(segments, chunk_rows=chunk_rows))
    after = F.lead(F.struct("end_lat", "end_lon", "end_ms")).over(Window.partitionBy("taxi_id", "attempt").orderBy("pos"))
    return rows.withColumn("_next", after).select(
        "taxi_id", "trip_seq", F.col("end_lat").alias("lat"), F.col("end_lon").alias("lon"), F.col("end_ms").alias("ms"),
        F.col("_next.end_lat").alias("next_lat"), F.col("_next.end_lon").alias("next_lon"), F.col("_next.end_ms").alias("next_ms"))


def attempt_outcomes(segments: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Every trip attempt with its fate: completed, voided, replaced or unfinished."""
    states = track_states(segments, chunk_rows=chunk_rows)
    rows = _attempt_rows(states)
    per_attempt = rows.groupBy("taxi_id", "attempt").agg(
        F.min_by("end_ms", "pos").alias("pickup_ms"),
        F.max("trip_seq").alias("trip_seq"),
        F.bool_or(F.col("transition") == DROPOFF).alias("_done"),
        F.bool_or(F.col("voids_trip")).alias("_void"))
    last = per_attempt.groupBy("taxi_id").agg(F.max("attempt").alias("_last"))
    outcome = (F.when(F.col("_done"), F.lit("completed")).when(F.col("_void"), F.lit("voided"))
               .when(F.col("attempt") < F.col("_last"), F.lit("replaced")).otherwise(F.lit("unfinished")))
    return (per_attempt.join(last, "taxi_id")
            .select("taxi_id", "attempt", F.col("trip_seq").cast("int").alias("trip_seq"), "pickup_ms",
                    outcome.alias("outcome")))


def track_gaps(segments: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Breaks in a taxi's ordered valid track: time or place differs from the previous segment's end."""
    t = track_states(segments, chunk_rows=chunk_rows).filter(F.col("prev_end_ms").isNotNull())
    moved = (F.col("start_lat") != F.col("prev_end_lat")) | (F.col("start_lon") != F.col("prev_end_lon"))
    gap = (F.col("start_ms") != F.col("prev_end_ms")) | moved
    return t.filter(gap).select(
        "taxi_id", (F.col("pos") - 1).alias("pos"),
        (F.col("start_ms") - F.col("prev_end_ms")).alias("gap_ms"),
        haversine_km("prev_end_lat", "prev_end_lon", "start_lat", "start_lon").alias("jump_km"))


def bridged_trips(segments: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Completed trips whose path bridges missing or removed segments with a straight line."""
    rows = completed_attempt_rows(track_states(segments, chunk_rows=chunk_rows))
    w = Window.partitionBy("taxi_id", "attempt").orderBy("pos")
    prev_lat, prev_lon = F.lag("end_lat").over(w), F.lag("end_lon").over(w)
    pairs = rows.select("taxi_id", "trip_seq", "attempt", "start_lat", "start_lon",
                        prev_lat.alias("_plat"), prev_lon.alias("_plon"))
    bridge = F.col("_plat").isNotNull() & (
        (F.col("start_lat") != F.col("_plat")) | (F.col("start_lon") != F.col("_plon")))
    return (pairs.filter(bridge)
            .groupBy("taxi_id", "attempt")
            .agg(F.max("trip_seq").alias("trip_seq"), F.count(F.lit(1)).alias("bridges"),
                 F.sum(haversine_km("_plat", "_plon", "start_lat", "start_lon")).alias("bridge_km"))
            .select("taxi_id", F.col("trip_seq").cast("int").alias("trip_seq"), "bridges", "bridge_km"))

