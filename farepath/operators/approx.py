"""Approximate and sampled answers with stated error bounds.

* Distinct taxis per day: HyperLogLog++ (``approx_count_distinct``) at 1%
  relative standard deviation; mergeable partial sketches cross the shuffle.
* Trip distance quantiles: Greenwald-Khanna summaries (``percentile_approx``)
  with rank error 1/accuracy of each day's trip count.
* Heavy-hitter pickup cells: one grouped count per cell, combined map-side,
  so the answer is exact; cells reaching the threshold share of pickups are
  kept.
* Daily airport revenue from a hash-based uniform sample of trips: the
  Horvitz-Thompson total with its standard error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farepath.functions.geo import grid_cell
from farepath.functions.localtime import local_date
from farepath.operators.revenue import priced_trips
from farepath.operators.segments import PICKUP, transition, valid_segments
from farepath.operators.trips import filter_trips_near
from farepath.schemas import DEFAULTS


def approx_distinct_taxis_per_day(segments: DataFrame, rsd: float = 0.01, tz: str = DEFAULTS.tz) -> DataFrame:
    """Per local start date of valid segments: exact segment count and estimated distinct taxis."""
    v = valid_segments(segments)
    return v.groupBy(local_date(F.col("start_ms"), tz).alias("local_date")).agg(
        F.count(F.lit(1)).alias("segments"),
        F.greatest(F.approx_count_distinct("taxi_id", rsd), F.lit(1)).cast("bigint").alias("taxis"))


def approx_trip_distance_quantiles(trips: DataFrame, accuracy: int = 10_000, tz: str = DEFAULTS.tz) -> DataFrame:
    """Per local start date: trips and approximate median and 90th percentile of path length."""
    p = priced_trips(trips, tz=tz)
    q = F.percentile_approx("distance_km", [0.5, 0.9], accuracy)
    return p.groupBy("service_date").agg(F.count(F.lit(1)).alias("trips"), q.alias("_q")).select(
        "service_date", "trips", F.col("_q")[0].alias("p50_km"), F.col("_q")[1].alias("p90_km"))


def approx_top_pickup_cells(segments: DataFrame, share: float = 0.01) -> DataFrame:
    """Grid cells holding at least ``share`` of all valid pickups, with their pickup counts."""
    v = valid_segments(segments).filter(transition() == PICKUP)
    cells = v.groupBy(grid_cell(F.col("end_lat")).alias("lat_cell"), grid_cell(F.col("end_lon")).alias("lon_cell")) \
        .agg(F.count(F.lit(1)).alias("pickups"))
    n = cells.agg(F.sum("pickups")).first()[0] or 0
    return cells.filter(F.col("pickups") >= F.lit(float(n) * share))


def sample_trips(trips: DataFrame, fraction: float, key: tuple[str, ...], seed: int = 17) -> DataFrame:
    """A uniform sample: rows whose hashed key falls below ``fraction``; stable under recomputation."""
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in key]), F.lit(1_000_000))
    return trips.filter(h < F.lit(int(round(fraction * 1_000_000))))


def approx_daily_airport_revenue(trips: DataFrame, fraction: float = 0.1, key: tuple[str, ...] = ("file_name", "line_no"),
                                 tz: str = DEFAULTS.tz) -> DataFrame:
    """Estimated daily airport revenue from a ``fraction`` sample of trips.

    Columns: service_date, sampled_trips, revenue (sample total / fraction) and
    std_error (sqrt((1 - fraction) * sum of squared fares) / fraction).
    """
    s = priced_trips(filter_trips_near(sample_trips(trips, fraction, key)), tz=tz)
    f = F.lit(float(fraction))
    return s.groupBy("service_date").agg(
        F.count(F.lit(1)).alias("sampled_trips"), (F.sum("fare") / f).alias("revenue"),
        (F.sqrt((F.lit(1.0) - f) * F.sum(F.col("fare") * F.col("fare"))) / f).alias("std_error"))


# The same result in SQL (DuckDB dialect): cells holding at least 1% of valid pickups, counted exactly.
TOP_PICKUP_CELLS_SQL = """
WITH v AS (
  SELECT coalesce(end_lat, 0.0) AS lat, coalesce(end_lon, 0.0) AS lon FROM gps_segments
  WHERE NOT coalesce(start_occupied, false) AND coalesce(end_occupied, false)
    AND coalesce(start_lat, 0.0) > 30 AND NOT isnan(coalesce(start_lat, 0.0))
    AND coalesce(end_lat, 0.0) > 30 AND NOT isnan(coalesce(end_lat, 0.0))
    AND coalesce(start_lon, 0.0) < -100 AND NOT isnan(coalesce(start_lon, 0.0))
    AND coalesce(end_lon, 0.0) < -100 AND NOT isnan(coalesce(end_lon, 0.0))
    AND coalesce(end_ms, 0) - coalesce(start_ms, 0) < 3600000),
c AS (SELECT CAST(floor(lat * 100.0) AS BIGINT) AS lat_cell, CAST(floor(lon * 100.0) AS BIGINT) AS lon_cell,
             count(*) AS pickups FROM v GROUP BY ALL)
SELECT * FROM c WHERE pickups >= 0.01 * (SELECT count(*) FROM v)
"""
