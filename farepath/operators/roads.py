"""What trips and tracks tell about the roads: usual distances, detours and traffic speeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farepath.functions.geo import grid_cell
from farepath.functions.localtime import HOUR_MS, local_hour
from farepath.operators.fleet import first_last_cells
from farepath.operators.ranks import group_medians
from farepath.operators.segments import bounds_test, dedupe_segments, duration_test, fill_defaults, with_segment_speed
from farepath.operators.trips import with_trip_distance
from farepath.schemas import DEFAULTS
from farepath.tables import stored

_PAIR = ("o_lat_cell", "o_lon_cell", "d_lat_cell", "d_lon_cell")


def detour_trips(trips: DataFrame, factor: float = 1.5) -> DataFrame:
    """Trips driven more than ``factor`` times as far as is usual between the same two grid cells, in the same direction.

    Columns: taxi_id, trip_seq, distance_km, usual_km (the exact median of all
    trips of the pair, this one included) and pair_trips (their number). Trips
    whose length is not a number are left out.
    """
    measured = first_last_cells(with_trip_distance(trips)).filter(~F.isnan("distance_km"))
    measured = stored(measured.select("taxi_id", "trip_seq", *_PAIR, "distance_km"), "trip-lengths")
    usual = group_medians(measured, _PAIR, "distance_km", "usual_km", "pair_trips")
    far = measured.join(usual, list(_PAIR)).filter(F.col("distance_km") > factor * F.col("usual_km"))
    return far.select("taxi_id", "trip_seq", "distance_km", "usual_km", "pair_trips")


def traffic_speeds(segments: DataFrame, max_speed_kmh: float = DEFAULTS.max_speed_kmh, tz: str = DEFAULTS.tz) -> DataFrame:
    """Speed by grid cell of the start and local hour of day, with empty and occupied taxis as probes.

    Columns: lat_cell, lon_cell, local_hour, segments and speed_kmh, all
    distance over all time. Repeated deliveries count once; segments without
    duration, of an hour or more, or faster than ``max_speed_kmh`` not at all.
    """
    rows = fill_defaults(dedupe_segments(segments)).filter(bounds_test() & duration_test() & (F.col("end_ms") > F.col("start_ms")))
    moves = with_segment_speed(rows).filter(~F.isnan("speed_kmh") & (F.col("speed_kmh") <= max_speed_kmh))
    hours = F.sum(F.col("end_ms") - F.col("start_ms")) / F.lit(float(HOUR_MS))
    return moves.groupBy(grid_cell("start_lat").alias("lat_cell"), grid_cell("start_lon").alias("lon_cell"), local_hour("start_ms", tz).alias("local_hour")).agg(
        F.count(F.lit(1)).alias("segments"), (F.sum("distance_km") / hours).alias("speed_kmh"))
