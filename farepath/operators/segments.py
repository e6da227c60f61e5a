"""Segment cleaning, validity tests and per-segment measures.

A segment is one taxi's move between two consecutive position reports.  The
validity tests drop segments that are empty at both ends, lie outside the
fleet area, or last an hour or more.  All operators are narrow (no shuffle)
except the duplicate and per-taxi reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farepath.functions.geo import haversine_km
from farepath.functions.localtime import local_date
from farepath.schemas import DEFAULTS, SEGMENT_COLUMNS

_TIME = ("start_ms", "end_ms")
_COORD = ("start_lat", "start_lon", "end_lat", "end_lon")
_FLAG = ("start_occupied", "end_occupied")

PICKUP, RIDE, DROPOFF, EMPTY = "pickup", "ride", "dropoff", "empty"


def _defaulted(name: str) -> Column:
    if name in _TIME:
        return F.coalesce(F.col(name), F.lit(0).cast("bigint"))
    if name in _COORD:
        return F.coalesce(F.col(name), F.lit(0.0))
    if name in _FLAG:
        return F.coalesce(F.col(name), F.lit(False))
    return F.col(name)


def fill_defaults(segments: DataFrame) -> DataFrame:
    """Read missing values as the feed parser's defaults: times 0, coordinates 0.0, occupancy false."""
    return segments.select(*[_defaulted(c).alias(c) if c in SEGMENT_COLUMNS else F.col(c)
                             for c in segments.columns])


def occupied_test() -> Column:
    """Either end occupied (missing reads as empty)."""
    return _defaulted("start_occupied") | _defaulted("end_occupied")


def bounds_test(min_lat: float = DEFAULTS.min_lat, max_lon: float = DEFAULTS.max_lon) -> Column:
    """Both endpoints strictly north of ``min_lat`` and west of ``max_lon``; NaN and missing fail."""
    def lat_ok(c: str) -> Column:
        return (_defaulted(c) > F.lit(min_lat)) & ~F.isnan(_defaulted(c))

    def lon_ok(c: str) -> Column:
        return (_defaulted(c) < F.lit(max_lon)) & ~F.isnan(_defaulted(c))

    return lat_ok("start_lat") & lat_ok("end_lat") & lon_ok("start_lon") & lon_ok("end_lon")


def duration_test(max_duration_ms: int = DEFAULTS.max_duration_ms) -> Column:
    """Strictly shorter than ``max_duration_ms``; zero and negative durations pass, whatever their size."""
    start, end = _defaulted("start_ms"), _defaulted("end_ms")
    return F.coalesce(F.try_subtract(end, start) < F.lit(max_duration_ms), end < start)


def filter_occupied(segments: DataFrame) -> DataFrame:
    """Drop segments that are empty at both ends; rows pass through unchanged."""
    return segments.filter(occupied_test())


def filter_bounds(segments: DataFrame, min_lat: float = DEFAULTS.min_lat,
                  max_lon: float = DEFAULTS.max_lon) -> DataFrame:
    """Keep segments whose endpoints both lie north of ``min_lat`` and west of ``max_lon``."""
    return segments.filter(bounds_test(min_lat, max_lon))


def filter_duration(segments: DataFrame, max_duration_ms: int = DEFAULTS.max_duration_ms) -> DataFrame:
    """Keep segments shorter than ``max_duration_ms``."""
    return segments.filter(duration_test(max_duration_ms))


def valid_segments(segments: DataFrame, min_lat: float = DEFAULTS.min_lat,
                   max_lon: float = DEFAULTS.max_lon,
                   max_duration_ms: int = DEFAULTS.max_duration_ms) -> DataFrame:
    """All three validity tests, with missing values filled by the defaults."""
    return fill_defaults(segments.filter(
        occupied_test() & bounds_test(min_lat, max_lon) & duration_test(max_duration_ms)))


def with_segment_distance(segments: DataFrame) -> DataFrame:
    """Add ``distance_km``, the haversine distance between the segment's endpoints."""
    return segments.withColumn(
        "distance_km", haversine_km("start_lat", "start_lon", "end_lat", "end_lon"))


def speed_kmh(distance_km: Column, start_ms: Column, end_ms: Column) -> Column:
    """Distance over duration in km/h, with IEEE results at zero duration.

    Zero duration gives +Infinity when the segment moved and NaN when it did
    not (or its distance is NaN); negative durations give negative speeds.
    """
    # Instants too far apart for a BIGINT are subtracted as doubles.
    duration = F.coalesce(F.try_subtract(end_ms, start_ms).cast("double"), end_ms.cast("double") - start_ms.cast("double"))
    hours = duration / F.lit(3_600_000.0)
    at_zero = F.when(distance_km > 0, F.lit(float("inf"))).otherwise(F.lit(float("nan")))
    return F.when(duration == 0, at_zero).otherwise(distance_km / hours)


def with_segment_speed(segments: DataFrame) -> DataFrame:
    """Add ``distance_km`` and ``speed_kmh``."""
    d = with_segment_distance(segments)
    return d.withColumn("speed_kmh", speed_kmh(F.col("distance_km"), F.col("start_ms"), F.col("end_ms")))


def transition(start_occupied="start_occupied", end_occupied="end_occupied") -> Column:
    """'pickup' (E-M), 'ride' (M-M), 'dropoff' (M-E) or 'empty' (E-E)."""
    so = F.coalesce(F.col(start_occupied) if isinstance(start_occupied, str) else start_occupied, F.lit(False))
    eo = F.coalesce(F.col(end_occupied) if isinstance(end_occupied, str) else end_occupied, F.lit(False))
    return (F.when(~so & eo, F.lit(PICKUP)).when(so & eo, F.lit(RIDE))
            .when(so & ~eo, F.lit(DROPOFF)).otherwise(F.lit(EMPTY)))


def classify_transitions(segments: DataFrame) -> DataFrame:
    """Label each segment pickup, ride, dropoff or empty from its two occupancy flags."""
    return segments.select(
        "taxi_id", "start_ms", "end_ms",
        _defaulted("start_occupied").alias("start_occupied"),
        _defaulted("end_occupied").alias("end_occupied"),
    ).withColumn("transition", transition())


def _null_safe_key() -> list[Column]:
    # Grouping treats null as equal to null and NaN as equal to NaN already.
    return [F.col(c) for c in SEGMENT_COLUMNS]


def dedupe_segments(segments: DataFrame) -> DataFrame:
    """One row per distinct segment, keeping the earliest arrival time of its copies.

    A group-by on the nine segment columns with ``min(received_at)``: partial
    aggregation collapses copies before the shuffle.
    """
    return segments.groupBy(*_null_safe_key()).agg(F.min("received_at").alias("received_at"))


def duplicate_segments(segments: DataFrame) -> DataFrame:
    """Segments delivered more than once, with copy count and first and last arrival."""
    return (segments.groupBy(*_null_safe_key())
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("received_at").alias("first_received"),
                 F.max("received_at").alias("last_received"))
            .filter(F.col("copies") > 1))


def late_segments(segments: DataFrame, lateness_ms: int = 3_600_000) -> DataFrame:
    """Rows that reached the gateway more than ``lateness_ms`` after the segment ended, with the delay in whole ms."""
    delay = F.try_subtract(F.unix_millis(F.col("received_at")), F.col("end_ms"))
    # The arrival may lie within a millisecond.
    rest = F.pmod(F.unix_micros(F.col("received_at")), F.lit(1000))
    return (segments.filter(F.col("end_ms").isNotNull() & ((delay > lateness_ms) | ((delay == lateness_ms) & (rest > 0))))
            .select("taxi_id", "start_ms", "end_ms", "received_at", delay.alias("delay_ms")))


def any_null() -> Column:
    """True when any of the nine segment columns is missing."""
    cond = F.lit(False)
    for c in SEGMENT_COLUMNS:
        cond = cond | F.col(c).isNull()
    return cond


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` holds, as BIGINT."""
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def segment_quality_report(segments: DataFrame, tz: str = DEFAULTS.tz) -> DataFrame:
    """Per local arrival date: rows, rows with missing values, failures per validity test, valid rows."""
    occ, bnd, dur = occupied_test(), bounds_test(), duration_test()
    arrival = local_date(F.unix_millis(F.col("received_at")), tz)
    return (segments.groupBy(arrival.alias("arrival_date"))
            .agg(F.count(F.lit(1)).alias("rows"), count_if(any_null()).alias("with_nulls"),
                 count_if(~occ).alias("failed_occupancy"), count_if(~bnd).alias("failed_bounds"),
                 count_if(~dur).alias("failed_duration"), count_if(occ & bnd & dur).alias("valid")))


def taxi_segment_stats(segments: DataFrame) -> DataFrame:
    """Per taxi: segments, valid segments, occupied km and the first and last valid start."""
    d = fill_defaults(segments)
    valid = occupied_test() & bounds_test() & duration_test()
    occupied_both = valid & F.col("start_occupied") & F.col("end_occupied")
    dist = haversine_km("start_lat", "start_lon", "end_lat", "end_lon")
    return (d.groupBy("taxi_id")
            .agg(F.count(F.lit(1)).alias("segments"),
                 F.sum(F.when(valid, 1).otherwise(0)).cast("bigint").alias("valid"),
                 F.coalesce(F.sum(F.when(occupied_both, dist)), F.lit(0.0)).alias("occupied_km"),
                 F.min(F.when(valid, F.col("start_ms"))).alias("first_start_ms"),
                 F.max(F.when(valid, F.col("start_ms"))).alias("last_start_ms")))


def taxi_utilization(segments: DataFrame, tz: str = DEFAULTS.tz) -> DataFrame:
    """Per taxi and local start date: active ms, occupied ms and their ratio."""
    v = valid_segments(segments).filter(F.col("end_ms") > F.col("start_ms"))
    dur = F.col("end_ms") - F.col("start_ms")
    return (v.groupBy("taxi_id", local_date(F.col("start_ms"), tz).alias("local_date"))
            .agg(F.sum(dur).alias("active_ms"),
                 F.sum(F.when(F.col("start_occupied"), dur).otherwise(F.lit(0).cast("bigint"))).alias("occupied_ms"))
            .withColumn("utilization", F.col("occupied_ms").cast("double") / F.col("active_ms").cast("double")))


# The same results stated in SQL (DuckDB dialect) over a ``gps_segments`` view.
# NaN compares as the largest double in both engines, hence the explicit isnan tests.

_SQL_DEFAULTED = """
  taxi_id, coalesce(start_ms, 0) AS start_ms, coalesce(start_lat, 0.0) AS start_lat,
  coalesce(start_lon, 0.0) AS start_lon, coalesce(start_occupied, false) AS start_occupied,
  coalesce(end_ms, 0) AS end_ms, coalesce(end_lat, 0.0) AS end_lat, coalesce(end_lon, 0.0) AS end_lon,
  coalesce(end_occupied, false) AS end_occupied"""

_SQL_OCCUPIED = "(coalesce(start_occupied, false) OR coalesce(end_occupied, false))"
_SQL_BOUNDS = """(coalesce(start_lat, 0.0) > 30 AND NOT isnan(coalesce(start_lat, 0.0))
  AND coalesce(end_lat, 0.0) > 30 AND NOT isnan(coalesce(end_lat, 0.0))
  AND coalesce(start_lon, 0.0) < -100 AND NOT isnan(coalesce(start_lon, 0.0))
  AND coalesce(end_lon, 0.0) < -100 AND NOT isnan(coalesce(end_lon, 0.0)))"""
_SQL_DURATION = "(coalesce(end_ms, 0) - coalesce(start_ms, 0) < 3600000)"

FILTER_OCCUPIED_SQL = f"SELECT * FROM gps_segments WHERE {_SQL_OCCUPIED}"
FILTER_BOUNDS_SQL = f"SELECT * FROM gps_segments WHERE {_SQL_BOUNDS}"
FILTER_DURATION_SQL = f"SELECT * FROM gps_segments WHERE {_SQL_DURATION}"
VALID_SEGMENTS_SQL = (f"SELECT {_SQL_DEFAULTED}, received_at FROM gps_segments "
                      f"WHERE {_SQL_OCCUPIED} AND {_SQL_BOUNDS} AND {_SQL_DURATION}")
CLASSIFY_TRANSITIONS_SQL = """
SELECT taxi_id, start_ms, end_ms, so AS start_occupied, eo AS end_occupied,
       CASE WHEN NOT so AND eo THEN 'pickup' WHEN so AND eo THEN 'ride'
            WHEN so AND NOT eo THEN 'dropoff' ELSE 'empty' END AS transition
FROM (SELECT *, coalesce(start_occupied, false) AS so, coalesce(end_occupied, false) AS eo FROM gps_segments)
"""
SEGMENT_DISTANCE_SQL = f"""
SELECT *, 6371.009 * (2 * atan2(sqrt(a), sqrt(1 - a))) AS distance_km FROM (
  SELECT *, sin(radians(end_lat - start_lat) / 2) * sin(radians(end_lat - start_lat) / 2)
          + sin(radians(end_lon - start_lon) / 2) * sin(radians(end_lon - start_lon) / 2)
          * cos(radians(start_lat)) * cos(radians(end_lat)) AS a
  FROM (SELECT {_SQL_DEFAULTED} FROM gps_segments))
"""
WITH_SEGMENT_DISTANCE_SQL = f"SELECT * EXCLUDE (a) FROM ({SEGMENT_DISTANCE_SQL})"
_SQL_KEY = "taxi_id, start_ms, start_lat, start_lon, start_occupied, end_ms, end_lat, end_lon, end_occupied"
DEDUPE_SEGMENTS_SQL = f"SELECT {_SQL_KEY}, min(received_at) AS received_at FROM gps_segments GROUP BY ALL"
DUPLICATE_SEGMENTS_SQL = f"""
SELECT {_SQL_KEY}, count(*) AS copies, min(received_at) AS first_received, max(received_at) AS last_received
FROM gps_segments GROUP BY ALL HAVING count(*) > 1
"""
LATE_SEGMENTS_SQL = """
SELECT taxi_id, start_ms, end_ms, received_at, epoch_ms(received_at) - end_ms AS delay_ms
FROM gps_segments WHERE end_ms IS NOT NULL AND epoch_us(received_at) - 1000 * end_ms > 3600000000
"""
TAXI_SEGMENT_STATS_SQL = f"""
SELECT taxi_id, count(*) AS segments, count(*) FILTER (WHERE ok) AS valid,
       coalesce(sum(distance_km) FILTER (WHERE ok AND start_occupied AND end_occupied), 0.0) AS occupied_km,
       min(start_ms) FILTER (WHERE ok) AS first_start_ms, max(start_ms) FILTER (WHERE ok) AS last_start_ms
FROM (SELECT d.*, {_SQL_OCCUPIED} AND {_SQL_BOUNDS} AND {_SQL_DURATION} AS ok FROM ({SEGMENT_DISTANCE_SQL}) d)
GROUP BY taxi_id
"""
