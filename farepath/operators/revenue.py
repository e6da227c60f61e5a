"""Pricing and daily revenue of trips.

Revenue per local day is a grouped sum: partial sums are combined map-side,
so only one row per (task, day) crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farepath.functions.localtime import local_date
from farepath.operators.tracks import DEFAULT_CHUNK_ROWS, build_trips
from farepath.operators.trips import fare, filter_trips_near, passes_near, path_length_km, trips_near_places, with_fare, with_service_date
from farepath.schemas import DEFAULTS, SEGMENT_COLUMNS


def priced_trips(trips: DataFrame, base_fare: float = DEFAULTS.base_fare, per_km: float = DEFAULTS.per_km,
                 tz: str = DEFAULTS.tz) -> DataFrame:
    """Trips with ``distance_km``, ``fare`` and ``service_date``."""
    return with_service_date(with_fare(trips, base_fare, per_km), tz)


def daily_revenue(trips: DataFrame, base_fare: float = DEFAULTS.base_fare, per_km: float = DEFAULTS.per_km,
                  tz: str = DEFAULTS.tz) -> DataFrame:
    """Fares of all given trips per local start date: ``service_date``, ``revenue``, ``trips``."""
    p = priced_trips(trips, base_fare, per_km, tz)
    return p.groupBy("service_date").agg(F.sum("fare").alias("revenue"), F.count(F.lit(1)).alias("trips"))


def airport_revenue(trips: DataFrame, center_lat: float = DEFAULTS.center_lat,
                    center_lon: float = DEFAULTS.center_lon, radius_km: float = DEFAULTS.radius_km,
                    base_fare: float = DEFAULTS.base_fare, per_km: float = DEFAULTS.per_km,
                    tz: str = DEFAULTS.tz, with_counts: bool = False) -> DataFrame:
    """Daily revenue of the trips with a stop strictly within ``radius_km`` of the center.

    Only (date, partial sum) rows are exchanged.  The geofence is part of the
    price instead of a filter, which an optimizer would push below the parsing
    of trip text and so parse it again.  Columns: ``service_date``, ``revenue``
    (and ``trips`` when ``with_counts``).
    """
    price = F.when(passes_near("stops", center_lat, center_lon, radius_km), fare(path_length_km("stops"), base_fare, per_km))
    priced = trips.select(local_date("start_ms", tz).alias("service_date"), price.alias("fare"))
    out = priced.groupBy("service_date").agg(F.sum("fare").alias("revenue"), F.count("fare").alias("trips")).filter("trips > 0")
    return out if with_counts else out.select("service_date", "revenue")


def place_daily_revenue(trips: DataFrame, places: DataFrame, base_fare: float = DEFAULTS.base_fare,
                        per_km: float = DEFAULTS.per_km, tz: str = DEFAULTS.tz) -> DataFrame:
    """Per place and local start date: trips passing near the place and their fares."""
    p = priced_trips(trips, base_fare, per_km, tz).select("taxi_id", "trip_seq", "stops", "fare", "service_date")
    hits = trips_near_places(p, places, carry=("fare", "service_date"))
    return hits.groupBy("place_id", "service_date").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("fare").alias("revenue"))


def revenue_restatements(segments: DataFrame, tz: str = DEFAULTS.tz, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Each day's airport revenue as first known at the midnight that ends it, and finally.

    Columns: service_date, first_revenue, final_revenue (0 where there is no
    airport trip). ``segments`` needs ``received_at``; a first report uses the
    rows received before its midnight.

    Trips of a day depend on no row that starts more than the longest valid
    duration before it. A row is therefore looked at once for the final
    figures, and once more for each day that it can have changed: mostly one
    day, and none if it came late. All these views are rebuilt in one pass, each
    as a taxi of its own.
    """
    reach = local_date(F.try_add("start_ms", F.lit(DEFAULTS.max_duration_ms)), tz)
    seen, touched = local_date(F.unix_millis("received_at"), tz), F.coalesce(reach, F.when(F.col("start_ms") > 0, F.lit("9999-12-31").cast("date")))
    span = segments.select(*SEGMENT_COLUMNS, seen.alias("_seen"), touched.alias("_touched")).filter("_seen <= _touched")
    usual = span.filter("datediff(_touched, _seen) <= 1").withColumn("known_on", F.explode(F.sequence("_seen", "_touched")))
    # Clocks far ahead: such a row counts, from its arrival, on every day that a trip of its taxi can start on.
    days = segments.filter("end_occupied").select("taxi_id", local_date("end_ms", tz).alias("known_on")).distinct()
    ahead = span.filter("datediff(_touched, _seen) > 1").join(days, "taxi_id").filter("known_on BETWEEN _seen AND _touched")
    views = segments.select(*SEGMENT_COLUMNS, F.lit(None).cast("date").alias("known_on"))
    for more in (usual, ahead):
        views = views.union(more.select(*SEGMENT_COLUMNS, "known_on"))
    trips = build_trips(views.withColumn("taxi_id", F.struct("taxi_id", "known_on")), chunk_rows=chunk_rows)
    priced = priced_trips(filter_trips_near(trips), tz=tz).select("service_date", "fare", F.col("taxi_id.known_on").alias("known_on"))
    counted = priced.filter("known_on IS NULL OR known_on = service_date").groupBy("service_date")
    return counted.agg(*[F.coalesce(F.sum(F.when(which, F.col("fare"))), F.lit(0.0)).alias(name) for name, which in
                         (("first_revenue", F.col("known_on").isNotNull()), ("final_revenue", F.col("known_on").isNull()))])
