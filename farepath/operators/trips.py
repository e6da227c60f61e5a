"""Trip-level measures: path length, fare, local service date, geofences and stop rows.

All of these are narrow projections over the trips table except the place
matching, which explodes stops and joins them to a grid of place cells.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farepath.functions.geo import grid_cell, haversine_km
from farepath.functions.localtime import local_date
from farepath.schemas import DEFAULTS


def path_length_km(stops="stops") -> Column:
    """Sum of haversine distances between consecutive stops, in stop order; 0.0 below two stops."""
    s = F.col(stops) if isinstance(stops, str) else stops
    n = F.size(s)
    legs = F.zip_with(F.slice(s, 2, F.greatest(n - 1, F.lit(0))), F.slice(s, 1, F.greatest(n - 1, F.lit(0))),
                      lambda cur, prev: haversine_km(cur["lat"], cur["lon"], prev["lat"], prev["lon"]))
    return F.when(n >= 2, F.aggregate(legs, F.lit(0.0), lambda acc, x: acc + x)).otherwise(F.lit(0.0))


def fare(distance_km="distance_km", base_fare: float = DEFAULTS.base_fare,
         per_km: float = DEFAULTS.per_km) -> Column:
    """Base fare plus a per-km charge, unrounded."""
    d = F.col(distance_km) if isinstance(distance_km, str) else distance_km
    return F.lit(base_fare) + d * F.lit(per_km)


def near(stop: Column, center_lat: float, center_lon: float, radius_km: float) -> Column:
    """A stop strictly within ``radius_km`` of the center; NaN distances never match."""
    d = haversine_km(F.lit(center_lat), F.lit(center_lon), stop["lat"], stop["lon"])
    # No stop is nearer than its latitude is, so most are told apart without the distance (the margin covers rounding).
    band = math.degrees(radius_km / DEFAULTS.earth_radius_km) * 1.001 + 1e-9
    return (F.abs(stop["lat"] - F.lit(center_lat)) < F.lit(band)) & ~F.isnan(d) & (d < F.lit(radius_km))


def passes_near(stops="stops", center_lat: float = DEFAULTS.center_lat,
                center_lon: float = DEFAULTS.center_lon, radius_km: float = DEFAULTS.radius_km) -> Column:
    """Any stop strictly within the radius (the line between stops does not count)."""
    s = F.col(stops) if isinstance(stops, str) else stops
    return F.exists(s, lambda p: near(p, center_lat, center_lon, radius_km))


def with_trip_distance(trips: DataFrame) -> DataFrame:
    """Add ``distance_km``, the trip's path length."""
    return trips.withColumn("distance_km", path_length_km("stops"))


def with_fare(trips: DataFrame, base_fare: float = DEFAULTS.base_fare, per_km: float = DEFAULTS.per_km) -> DataFrame:
    """Add ``distance_km`` (if absent) and ``fare``."""
    t = trips if "distance_km" in trips.columns else with_trip_distance(trips)
    return t.withColumn("fare", fare("distance_km", base_fare, per_km))


def with_service_date(trips: DataFrame, tz: str = DEFAULTS.tz) -> DataFrame:
    """Add ``service_date``, the local calendar date of the trip's start."""
    return trips.withColumn("service_date", local_date(F.col("start_ms"), tz))


def filter_trips_near(trips: DataFrame, center_lat: float = DEFAULTS.center_lat,
                      center_lon: float = DEFAULTS.center_lon,
                      radius_km: float = DEFAULTS.radius_km) -> DataFrame:
    """Keep each trip once if any stop lies strictly within the radius of the center."""
    return trips.filter(passes_near("stops", center_lat, center_lon, radius_km))


def trip_stops(trips: DataFrame, keys: tuple[str, ...] = ("taxi_id", "trip_seq")) -> DataFrame:
    """One row per stop: the trip's key columns, ``stop_no`` (1-based), lat and lon."""
    exploded = trips.select(*keys, F.posexplode("stops").alias("_i", "_p"))
    return exploded.select(*keys, (F.col("_i") + 1).cast("int").alias("stop_no"),
                           F.col("_p.lat").alias("lat"), F.col("_p.lon").alias("lon"))


# Kilometres per degree of latitude, rounded down so cell ranges err on the wide side.
_KM_PER_DEGREE = 110.0


def _usual_lon(lon) -> Column:
    """The longitude between -180 and 180 of the same place; those in that range stay as they are."""
    c = F.col(lon) if isinstance(lon, str) else lon
    return F.when(F.abs(c) <= 180, c).otherwise(F.pmod(c + 180, F.lit(360.0)) - 180)


def place_cells(places: DataFrame, cells_per_degree: float = 100.0) -> DataFrame:
    """Grid cells that each place's geofence disc can touch, one row per (place, cell).

    The disc's bounding box in degrees is widened slightly so that no stop
    within the radius falls outside the listed cells.
    """
    dlat = F.col("radius_km") / F.lit(_KM_PER_DEGREE) * F.lit(1.01)
    top = F.least(F.abs(F.col("lat")) + dlat, F.lit(89.9))
    dlon = F.least(dlat / F.cos(F.radians(top)), F.lit(180.0))
    lat0, lat1 = grid_cell(F.col("lat") - dlat, cells_per_degree), grid_cell(F.col("lat") + dlat, cells_per_degree)
    lon0, lon1 = grid_cell(F.col("lon") - dlon, cells_per_degree), grid_cell(F.col("lon") + dlon, cells_per_degree)
    return (places.select("place_id", F.col("lat").alias("place_lat"), F.col("lon").alias("place_lon"),
                          "radius_km", F.explode(F.sequence(lat0, lat1)).alias("lat_cell"), lon0.alias("_l0"),
                          lon1.alias("_l1"))
            .select("place_id", "place_lat", "place_lon", "radius_km", "lat_cell",
                    F.explode(F.sequence("_l0", "_l1")).alias("lon_cell")))


def _finite(c: Column) -> Column:
    return ~F.isnan(c) & (F.abs(c) < F.lit(math.inf))


def _stops_in_places(stops: DataFrame, places: DataFrame, cells_per_degree: float = 100.0) -> DataFrame:
    """``stops`` (with lat and lon) joined to each place whose radius they lie strictly within; adds the place's columns and ``distance_km``."""
    finite = stops.filter(_finite(F.col("lat")) & _finite(F.col("lon")))
    keyed = finite.withColumns({"lat_cell": grid_cell("lat", cells_per_degree), "lon_cell": grid_cell(_usual_lon("lon"), cells_per_degree)})
    dist = haversine_km("place_lat", "place_lon", "lat", "lon")
    return (keyed.join(place_cells(places, cells_per_degree), ["lat_cell", "lon_cell"]).withColumn("distance_km", dist)
            .filter(~F.isnan("distance_km") & (F.col("distance_km") < F.col("radius_km"))))


def trips_near_places(trips: DataFrame, places: DataFrame, carry: tuple[str, ...] = (),
                      cells_per_degree: float = 100.0) -> DataFrame:
    """Every (trip, place) where some stop lies strictly within the place's radius.

    Stops are exploded and equi-joined to the place cells on their grid cell,
    then tested exactly.  ``first_stop_no`` is the first matching stop and
    ``distance_km`` its distance.  Columns in ``carry`` (per-trip values such
    as the fare) are passed through.
    """
    stops = trips.select("taxi_id", "trip_seq", *carry, F.posexplode("stops").alias("_i", "_p")).select(
        "taxi_id", "trip_seq", *carry, (F.col("_i") + 1).cast("int").alias("stop_no"), "_p.lat", "_p.lon")
    first = F.min_by(F.struct("stop_no", "distance_km"), "stop_no")
    agg = _stops_in_places(stops, places, cells_per_degree).groupBy("taxi_id", "trip_seq", "place_id").agg(
        first.alias("_f"), *[F.first(c).alias(c) for c in carry])
    return agg.select("taxi_id", "trip_seq", "place_id", F.col("_f.stop_no").alias("first_stop_no"),
                      F.col("_f.distance_km").alias("distance_km"), *carry)


def dwell_times(timed_stops: DataFrame, places: DataFrame, max_step_ms: int = DEFAULTS.max_duration_ms) -> DataFrame:
    """Time that each trip spent inside each place it has a stop in: taxi_id, trip_seq, place_id, dwell_ms.

    ``timed_stops`` has one row per stop: taxi_id, trip_seq, lat, lon, ms and
    the following stop of the trip (next_lat, next_lon, next_ms; null at its
    end). The time between two stops in a row counts where both are inside;
    steps backwards in time, or of ``max_step_ms`` and more, count nothing.
    """
    inside = _stops_in_places(timed_stops, places)
    after = haversine_km("place_lat", "place_lon", "next_lat", "next_lon")
    step = F.try_subtract("next_ms", "ms")
    spent = F.when(~F.isnan(after) & (after < F.col("radius_km")) & (step >= 0) & (step < max_step_ms), step).otherwise(0)
    return inside.groupBy("taxi_id", "trip_seq", "place_id").agg(F.sum(spent).alias("dwell_ms"))
