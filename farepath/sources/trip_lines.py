"""The one-line-per-trip text format shared by the trip and revenue jobs.

``taxi_id<TAB>trip_seq,start_ms,end_ms,num_stops,lat1,lon1,...,latN,lonN``.
Reading keeps the taxi id; bad numbers read as 0 / 0.0; lines without a tab,
with fewer than four fields or fewer points than ``num_stops`` are malformed.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farepath.functions.parsing import lenient_double, lenient_int, lenient_long
from farepath.functions.text import trip_line
from farepath.sources.segment_lines import strip_line_end

NO_TAB = "no_tab"
TOO_FEW_FIELDS = "too_few_fields"
TOO_FEW_POINTS = "too_few_points"


def _parts(lines: DataFrame) -> DataFrame:
    v = strip_line_end(F.col("value"))
    tab = F.instr(v, "\t")
    head = F.substring_index(v, "\t", 1)
    body = F.substring_index(F.substring(v, tab + 1, 1 << 30), "\t", 1)
    body = F.regexp_replace(body, ",+\\z", "")
    # An empty body splits into one empty field, which is still under four.
    fields = F.split(body, ",", -1)
    return lines.select("*", (tab > 0).alias("_has_tab"), head.alias("_head"), fields.alias("_f"))


def _num_stops() -> Column:
    return lenient_int(F.get(F.col("_f"), 3))


def _reason() -> Column:
    n = _num_stops()
    return (F.when(~F.col("_has_tab"), F.lit(NO_TAB))
            .when(F.size("_f") < 4, F.lit(TOO_FEW_FIELDS))
            .when((n > 0) & (F.size("_f").cast("bigint") < F.lit(4) + F.lit(2) * n.cast("bigint")),
                  F.lit(TOO_FEW_POINTS)))


def malformed_trip_lines(lines: DataFrame) -> DataFrame:
    """Trip lines the revenue job skips, with ``reason``."""
    p = _parts(lines).withColumn("reason", _reason())
    return p.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "value", "reason")


def read_trips(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Nested trip rows from the well-formed trip lines; ``keep`` columns pass through.

    Listeners are told how many lines were read and how many malformed ones left out.
    """
    # Counting between the split and the filter also keeps the filter from repeating the split.
    p = _parts(lines).withColumn("_bad", _reason().isNotNull()).observe(
        f"trip-lines-{uuid4().hex}", F.count(F.lit(1)).alias("lines"), F.count_if("_bad").alias("malformed"))
    p = p.filter("NOT _bad")
    n = _num_stops()
    f = F.col("_f")
    # Pair the coordinate fields with array functions whose lambdas only see their
    # own elements, so an optimizer that inlines the field array stays linear.
    coords = F.slice(f, 5, F.greatest(n, F.lit(1)) * 2)
    lats = F.filter(coords, lambda x, i: i % 2 == 0)
    lons = F.filter(coords, lambda x, i: i % 2 == 1)
    stops = F.zip_with(lats, lons, lambda a, b: F.struct(lenient_double(a).alias("lat"),
                                                         lenient_double(b).alias("lon")))
    empty = F.array().cast("array<struct<lat:double,lon:double>>")
    return p.select(
        *keep,
        lenient_int(F.col("_head")).alias("taxi_id"),
        lenient_int(F.get(f, 0)).alias("trip_seq"),
        lenient_long(F.get(f, 1)).alias("start_ms"),
        lenient_long(F.get(f, 2)).alias("end_ms"),
        n.alias("num_stops"),
        F.when(n > 0, stops).otherwise(empty).alias("stops"),
    )


def with_trip_line(trips: DataFrame) -> DataFrame:
    """Add ``line``, the trip rendered in the trip text format."""
    return trips.withColumn("line", trip_line())
