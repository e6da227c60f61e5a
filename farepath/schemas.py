"""Table schemas and the default parameters of the trip and revenue jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

SEGMENT_COLUMNS = [
    "taxi_id", "start_ms", "start_lat", "start_lon", "start_occupied",
    "end_ms", "end_lat", "end_lon", "end_occupied",
]

# Visiting order of a taxi's segments; equal rows may come in any order.
TRACK_ORDER = [
    "start_ms", "end_ms", "start_occupied", "end_occupied",
    "start_lat", "start_lon", "end_lat", "end_lon",
]

SEGMENTS = T.StructType([
    T.StructField("taxi_id", T.IntegerType()),
    T.StructField("start_ms", T.LongType()),
    T.StructField("start_lat", T.DoubleType()),
    T.StructField("start_lon", T.DoubleType()),
    T.StructField("start_occupied", T.BooleanType()),
    T.StructField("end_ms", T.LongType()),
    T.StructField("end_lat", T.DoubleType()),
    T.StructField("end_lon", T.DoubleType()),
    T.StructField("end_occupied", T.BooleanType()),
])

GPS_SEGMENTS = T.StructType(SEGMENTS.fields + [T.StructField("received_at", T.TimestampType())])

POINT = T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())])

TRIPS = T.StructType([
    T.StructField("taxi_id", T.IntegerType()),
    T.StructField("trip_seq", T.IntegerType()),
    T.StructField("start_ms", T.LongType()),
    T.StructField("end_ms", T.LongType()),
    T.StructField("num_stops", T.IntegerType()),
    T.StructField("stops", T.ArrayType(POINT)),
])

LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

DAILY_REVENUE = T.StructType([
    T.StructField("service_date", T.DateType()),
    T.StructField("revenue", T.DoubleType()),
])


@dataclass(frozen=True)
class Defaults:
    """Thresholds, geofence and tariff of the trip and revenue jobs."""

    min_lat: float = 30.0
    max_lon: float = -100.0
    max_duration_ms: int = 3_600_000
    max_speed_kmh: float = 200.0
    center_lat: float = 37.62131
    center_lon: float = -122.37896
    radius_km: float = 1.0
    base_fare: float = 3.5
    per_km: float = 1.71
    earth_radius_km: float = 6371.009
    tz: str = "America/Los_Angeles"


DEFAULTS = Defaults()
