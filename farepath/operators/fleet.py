"""Fleet reports over reconstructed trips: daily summaries, rankings, grids and distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farepath.functions.geo import grid_cell
from farepath.functions.localtime import local_date, local_hour
from farepath.operators.revenue import priced_trips
from farepath.operators.segments import PICKUP, valid_segments
from farepath.operators.tracks import DEFAULT_CHUNK_ROWS, track_states
from farepath.operators.trips import near, passes_near
from farepath.schemas import DEFAULTS


def fleet_daily_summary(trips: DataFrame, tz: str = DEFAULTS.tz) -> DataFrame:
    """Per local start date: trips, distinct taxis, stops, kilometres and fares."""
    p = priced_trips(trips, tz=tz)
    return p.groupBy("service_date").agg(
        F.count(F.lit(1)).alias("trips"), F.countDistinct("taxi_id").alias("taxis"),
        F.sum("num_stops").cast("bigint").alias("stops"), F.sum("distance_km").alias("distance_km"),
        F.sum("fare").alias("revenue"))


def taxi_daily_revenue(trips: DataFrame, tz: str = DEFAULTS.tz) -> DataFrame:
    """Per taxi and local start date: trip count and fares."""
    p = priced_trips(trips, tz=tz)
    return p.groupBy("taxi_id", "service_date").agg(F.count(F.lit(1)).alias("trips"), F.sum("fare").alias("revenue"))


def top_taxis_by_revenue(trips: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` taxis with the highest total fares; ties go to the smaller taxi id.

    Per-taxi totals are one row per taxi; the ranking takes the top k of that
    small table with a global sort-limit.
    """
    p = priced_trips(trips)
    per_taxi = p.groupBy("taxi_id").agg(F.count(F.lit(1)).alias("trips"), F.sum("fare").alias("revenue"))
    top = per_taxi.orderBy(F.col("revenue").desc(), F.col("taxi_id").asc()).limit(k)
    w = Window.orderBy(F.col("revenue").desc(), F.col("taxi_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "taxi_id", "trips", "revenue")


def hourly_pickups(trips: DataFrame, tz: str = DEFAULTS.tz) -> DataFrame:
    """Trips started per local date and hour, with distinct taxis."""
    return (trips.groupBy(local_date(F.col("start_ms"), tz).alias("local_date"),
                          local_hour(F.col("start_ms"), tz).alias("local_hour"))
            .agg(F.count(F.lit(1)).alias("trips"), F.countDistinct("taxi_id").alias("taxis")))


def airport_trip_share(trips: DataFrame, tz: str = DEFAULTS.tz) -> DataFrame:
    """Per local start date: trips, airport trips and their share."""
    d = trips.select(local_date(F.col("start_ms"), tz).alias("service_date"),
                     passes_near("stops").alias("_near"))
    agg = d.groupBy("service_date").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(F.when(F.col("_near"), 1).otherwise(0)).cast("bigint").alias("airport_trips"))
    return agg.withColumn("share", F.col("airport_trips").cast("double") / F.col("trips").cast("double"))


def airport_pickups_dropoffs(trips: DataFrame, tz: str = DEFAULTS.tz) -> DataFrame:
    """Per local start date: trips whose first stop, and whose last stop, is at the airport."""
    c = (DEFAULTS.center_lat, DEFAULTS.center_lon, DEFAULTS.radius_km)
    first, last = F.get(F.col("stops"), 0), F.get(F.col("stops"), F.size("stops") - 1)
    d = trips.select(local_date(F.col("start_ms"), tz).alias("service_date"),
                     F.coalesce(near(first, *c), F.lit(False)).alias("_from"),
                     F.coalesce(near(last, *c), F.lit(False)).alias("_to"))
    return d.groupBy("service_date").agg(
        F.sum(F.when(F.col("_from"), 1).otherwise(0)).cast("bigint").alias("from_airport"),
        F.sum(F.when(F.col("_to"), 1).otherwise(0)).cast("bigint").alias("to_airport"))


def longest_trips(trips: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` trips with the longest path; NaN lengths rank last, ties by taxi then trip number."""
    p = priced_trips(trips).select(
        "taxi_id", "trip_seq", "num_stops", (F.col("end_ms") - F.col("start_ms")).alias("duration_ms"),
        "distance_km", "fare", F.isnan("distance_km").alias("_nan"))
    order = [F.col("_nan").asc(), F.col("distance_km").desc(), F.col("taxi_id").asc(), F.col("trip_seq").asc()]
    top = p.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "taxi_id", "trip_seq", "num_stops", "duration_ms", "distance_km", "fare")


def first_last_cells(trips: DataFrame) -> DataFrame:
    first, last = F.get(F.col("stops"), 0), F.get(F.col("stops"), F.size("stops") - 1)
    return trips.select(
        "*", grid_cell(first["lat"]).alias("o_lat_cell"), grid_cell(first["lon"]).alias("o_lon_cell"),
        grid_cell(last["lat"]).alias("d_lat_cell"), grid_cell(last["lon"]).alias("d_lon_cell"))


def od_matrix(trips: DataFrame) -> DataFrame:
    """Trips and fares per (origin cell, destination cell) on a 0.01-degree grid."""
    p = first_last_cells(priced_trips(trips))
    return p.groupBy("o_lat_cell", "o_lon_cell", "d_lat_cell", "d_lon_cell").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("fare").alias("revenue"))


def pickup_hotspots(trips: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` grid cells where most trips begin, with distinct taxis."""
    c = first_last_cells(trips)
    per_cell = c.groupBy(F.col("o_lat_cell").alias("lat_cell"), F.col("o_lon_cell").alias("lon_cell")).agg(
        F.count(F.lit(1)).alias("trips"), F.countDistinct("taxi_id").alias("taxis"))
    order = [F.col("trips").desc(), F.col("lat_cell").asc(), F.col("lon_cell").asc()]
    top = per_cell.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "lat_cell", "lon_cell", "trips", "taxis")


def trip_length_histogram(trips: DataFrame, max_bin: int = 50) -> DataFrame:
    """Trips and fares per 1-km path-length bin; lengths of ``max_bin`` km or more share the last bin."""
    p = priced_trips(trips)
    b = F.when(F.col("distance_km") >= F.lit(float(max_bin)), F.lit(max_bin)) \
        .otherwise(F.floor("distance_km").cast("int"))
    return p.groupBy(b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("trips"),
                                                      F.sum("fare").alias("revenue"))


def trip_duration_quantiles(trips: DataFrame, tz: str = DEFAULTS.tz) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of trip duration per local start date.

    Durations are counted per (date, duration) first, so the ranking runs over
    distinct values with their multiplicities rather than over every trip.
    """
    d = trips.select(local_date(F.col("start_ms"), tz).alias("service_date"),
                     (F.col("end_ms") - F.col("start_ms")).alias("duration_ms"))
    counts = d.groupBy("service_date", "duration_ms").agg(F.count(F.lit(1)).alias("_k"))
    w = Window.partitionBy("service_date").orderBy("duration_ms").rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.withColumn("_cum", F.sum("_k").over(w)) \
        .withColumn("_n", F.sum("_k").over(Window.partitionBy("service_date")))

    def nearest_rank(q: float):
        # Smallest duration whose cumulative count reaches ceil(q * n).
        return F.min_by("duration_ms", F.when(F.col("_cum") >= F.ceil(F.col("_n") * F.lit(q)), F.col("_cum")))

    return cum.groupBy("service_date").agg(
        F.max("_n").cast("bigint").alias("trips"),
        nearest_rank(0.5).alias("p50_ms"), nearest_rank(0.9).alias("p90_ms"))


def revenue_by_local_hour(trips: DataFrame, tz: str = DEFAULTS.tz) -> DataFrame:
    """Trips and fares by local hour of the trip start, over the whole period."""
    p = priced_trips(trips, tz=tz)
    return p.groupBy(local_hour(F.col("start_ms"), tz).alias("local_hour")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("fare").alias("revenue"))


def idle_time_between_trips(trips: DataFrame, chunk_trips: int = 100_000) -> DataFrame:
    """Per taxi, time from each trip's end to the next trip's start (by trip number).

    A taxi's trips are cut into ranges of ``chunk_trips`` trip numbers; the
    next trip is looked up inside the range, and for the last trip of a range
    in the first trip of the next non-empty range (a one-row-per-range table),
    so even a taxi holding a third of all trips is spread over many tasks.
    """
    t = trips.select("taxi_id", "trip_seq", "start_ms", "end_ms",
                     F.floor(F.col("trip_seq") / F.lit(chunk_trips)).cast("bigint").alias("_chunk"))
    w = Window.partitionBy("taxi_id", "_chunk").orderBy("trip_seq")
    local = t.select("taxi_id", "trip_seq", "end_ms", "_chunk",
                     F.lead("trip_seq").over(w).alias("_next_seq"), F.lead("start_ms").over(w).alias("_next_start"))
    heads = t.groupBy("taxi_id", "_chunk").agg(F.min_by(F.struct("trip_seq", "start_ms"), "trip_seq").alias("_head"))
    wc = Window.partitionBy("taxi_id").orderBy("_chunk")
    following = heads.select("taxi_id", "_chunk", F.lead("_head").over(wc).alias("_after"))
    joined = local.join(following, ["taxi_id", "_chunk"])
    nxt_seq = F.coalesce(F.col("_next_seq"), F.col("_after.trip_seq"))
    nxt_start = F.coalesce(F.col("_next_start"), F.col("_after.start_ms"))
    return joined.filter(nxt_seq.isNotNull()).select(
        "taxi_id", "trip_seq", nxt_seq.alias("next_trip_seq"), (nxt_start - F.col("end_ms")).alias("idle_ms"))


def driver_shifts(segments: DataFrame, gap_ms: int = 3_600_000, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Split each taxi's valid track into shifts at breaks longer than ``gap_ms``.

    A shift starts at the first segment and wherever a segment starts more than
    ``gap_ms`` after the latest end seen so far.  The latest end so far is a
    running maximum over the chunked track, and the shift a row belongs to is
    identified by the position of the last shift start at or before it.
    """
    t = track_states(segments, chunk_rows=chunk_rows)
    wl = Window.partitionBy("taxi_id", "chunk").orderBy("pos")
    before = wl.rowsBetween(Window.unboundedPreceding, -1)
    upto = wl.rowsBetween(Window.unboundedPreceding, 0)
    r = t.withColumn("_max_end_local", F.max("end_ms").over(before))
    per_chunk = r.groupBy("taxi_id", "chunk").agg(F.max("end_ms").alias("_c_max_end"))
    wc = Window.partitionBy("taxi_id").orderBy("chunk")
    prior = per_chunk.withColumn("_max_end_prior", F.max("_c_max_end").over(wc.rowsBetween(Window.unboundedPreceding, -1)))
    r = r.join(prior.select("taxi_id", "chunk", "_max_end_prior"), ["taxi_id", "chunk"])
    max_before = F.greatest(F.col("_max_end_local"), F.col("_max_end_prior"))
    starts = (F.col("pos") == 1) | (F.col("start_ms") > max_before + F.lit(gap_ms))
    r = r.withColumn("_start_pos", F.when(starts, F.col("pos")))
    r = r.withColumn("_shift_local", F.max("_start_pos").over(upto))
    last_start = r.groupBy("taxi_id", "chunk").agg(F.max("_start_pos").alias("_c_last_start"))
    last_start = last_start.withColumn(
        "_start_prior", F.max("_c_last_start").over(wc.rowsBetween(Window.unboundedPreceding, -1)))
    r = r.join(last_start.select("taxi_id", "chunk", "_start_prior"), ["taxi_id", "chunk"])
    r = r.withColumn("_shift_pos", F.coalesce(F.col("_shift_local"), F.col("_start_prior")))
    shifts = r.groupBy("taxi_id", "_shift_pos").agg(
        F.min_by("start_ms", "pos").alias("start_ms"), F.max("end_ms").alias("end_ms"),
        F.count(F.lit(1)).alias("segments"), F.sum("distance_km").alias("distance_km"),
        F.sum(F.when(F.col("transition") == PICKUP, 1).otherwise(0)).cast("bigint").alias("pickups"))
    w = Window.partitionBy("taxi_id").orderBy("_shift_pos")
    return shifts.select("taxi_id", F.row_number().over(w).cast("int").alias("shift_no"), "start_ms", "end_ms",
                         "segments", "distance_km", "pickups")


def fleet_activity(segments: DataFrame, window_ms: int = 900_000) -> DataFrame:
    """Valid segments, active taxis and occupied taxis per fixed window of segment start time."""
    v = valid_segments(segments)
    ws = F.timestamp_millis(F.col("start_ms") - F.pmod(F.col("start_ms"), F.lit(window_ms)))
    return v.groupBy(ws.alias("window_start")).agg(
        F.count(F.lit(1)).alias("segments"), F.countDistinct("taxi_id").alias("taxis"),
        F.countDistinct(F.when(F.col("start_occupied"), F.col("taxi_id"))).alias("occupied_taxis"))


def airport_arrivals(trips: DataFrame) -> DataFrame:
    """Trips whose last stop is at the airport, per hour of trip end."""
    last = F.get(F.col("stops"), F.size("stops") - 1)
    c = (DEFAULTS.center_lat, DEFAULTS.center_lon, DEFAULTS.radius_km)
    t = trips.filter(F.coalesce(near(last, *c), F.lit(False)))
    hour = F.timestamp_millis(F.col("end_ms") - F.pmod(F.col("end_ms"), F.lit(3_600_000)))
    return t.groupBy(hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("arrivals"), F.countDistinct("taxi_id").alias("taxis"))

