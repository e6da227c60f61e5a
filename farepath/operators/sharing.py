"""Trips that could have shared one taxi."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farepath.functions.geo import haversine_km
from farepath.schemas import DEFAULTS
from farepath.tables import stored

#: Trips of one cell that a task compares with others at a time.
CELL_TRIPS = 2_000
# Cells are so many times as wide as the distance that matches: wider ones hold more trips, narrower ones are looked up more often.
_WIDTH = 4
_ENDS = ("first", "last")


def _positions(trips: DataFrame) -> DataFrame:
    """Keys, start time, first and last stop, and those stops as points on the globe in km.

    Points in space need no care at poles, at the date line or for degrees
    beyond the usual range, and are never further apart than the way over the
    ground.
    """
    t = trips.select("taxi_id", "trip_seq", "start_ms", F.element_at("stops", 1).alias("first"), F.element_at("stops", -1).alias("last"))
    out = t.select("taxi_id", "trip_seq", "start_ms", *[F.col(e)[c].alias(f"{e}_{c}") for e in _ENDS for c in ("lat", "lon")])
    for e in _ENDS:
        lat, lon, r = F.radians(f"{e}_lat"), F.radians(f"{e}_lon"), F.lit(DEFAULTS.earth_radius_km)
        out = out.withColumns({f"{e}_x": r * F.cos(lat) * F.cos(lon), f"{e}_y": r * F.cos(lat) * F.sin(lon), f"{e}_z": r * F.sin(lat)})
    # Places that are not numbers match nothing.
    return out.filter(~F.isnan(sum((F.col(f"{e}_{c}") for e in _ENDS for c in "xyz"), F.lit(0.0))))


def shared_ride_matches(trips: DataFrame, max_wait_ms: int = 900_000, start_km: float = 1.0, end_km: float = 2.0,
                        cell_trips: int = CELL_TRIPS) -> DataFrame:
    """Every trip with others that began and ended near it at about the same time.

    Two trips match if they start at most ``max_wait_ms`` apart, their first
    stops are less than ``start_km`` and their last stops less than ``end_km``
    apart. Columns: taxi_id, trip_seq, matches, and match_taxi_id and
    match_trip_seq of the trip that starts closest in time (ties: lowest keys).

    Trips meet in cells of time, start and end. A cell with more than
    ``cell_trips`` trips is dealt to several tasks.
    """
    reach = {"start_ms": float(max_wait_ms), **{f"{e}_{c}": km * 1.000001 for e, km in zip(_ENDS, (start_km, end_km), strict=True) for c in "xyz"}}

    def cell(name: str, shift: float = 0.0) -> Column:
        return F.floor((F.col(name) + shift) / F.lit(_WIDTH * reach[name]))

    own = stored(_positions(trips).withColumn("cell", F.array(*map(cell, reach))), "trip-positions")
    busy = own.groupBy("cell").count().filter(F.col("count") > cell_trips).select("cell", F.ceil(F.col("count") / cell_trips).alias("parts"))
    # Trips looked for: one row in each cell that they may have a match in.
    near = own.drop("cell")
    for name, distance in reach.items():
        near = near.withColumn(f"_{name}", F.explode(F.sequence(cell(name, -distance), cell(name, distance))))
    near = near.select(*[F.col(c).alias(f"near_{c}") for c in own.columns if c != "cell"], F.array(*[F.col(f"_{c}") for c in reach]).alias("cell"))
    # Of a busy cell, each part holds some trips and meets every trip looked for.
    part = F.pmod(F.xxhash64("taxi_id", "trip_seq"), F.coalesce("parts", F.lit(1)))
    own = own.join(busy, "cell", "left").withColumn("part", part).drop("parts")
    near = near.join(busy, "cell", "left").withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce("parts", F.lit(1)) - 1))).drop("parts")

    apart = F.abs(F.col("start_ms") - F.col("near_start_ms"))
    pairs = own.join(near, ["cell", "part"]).filter((F.col("taxi_id") != F.col("near_taxi_id")) | (F.col("trip_seq") != F.col("near_trip_seq"))).filter(apart <= max_wait_ms)
    for e, km in zip(_ENDS, (start_km, end_km), strict=True):
        pairs = pairs.filter(haversine_km(f"{e}_lat", f"{e}_lon", f"near_{e}_lat", f"near_{e}_lon") < km)
    best = F.min(F.struct(apart.alias("apart"), F.col("near_taxi_id").alias("taxi"), F.col("near_trip_seq").alias("seq")))
    found = pairs.groupBy("taxi_id", "trip_seq").agg(F.count(F.lit(1)).alias("matches"), best.alias("_best"))
    return found.select("taxi_id", "trip_seq", "matches", F.col("_best.taxi").alias("match_taxi_id"), F.col("_best.seq").alias("match_trip_seq"))
