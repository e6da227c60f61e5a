"""Rendering numbers and trips as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def double_text(c) -> Column:
    """Shortest round-tripping decimal with at least one fractional digit.

    Magnitudes below 1e-3 or from 1e7 use m.dddE[-]n notation; NaN, Infinity
    and -Infinity are spelled out.  This is Spark's own double-to-string cast.
    """
    return _col(c).cast("string")


def trip_line(taxi_id="taxi_id", trip_seq="trip_seq", start_ms="start_ms", end_ms="end_ms",
              num_stops="num_stops", stops="stops") -> Column:
    """``taxi<TAB>seq,start_ms,end_ms,n,lat1,lon1,...`` with no spaces or trailing comma."""
    head = F.concat_ws(",", _col(trip_seq).cast("string"), _col(start_ms).cast("string"),
                       _col(end_ms).cast("string"), _col(num_stops).cast("string"))
    points = F.array_join(
        F.transform(_col(stops), lambda p: F.concat(p["lat"].cast("string"), F.lit(","),
                                                    p["lon"].cast("string"))), ",")
    body = F.when(F.size(_col(stops)) > 0, F.concat(head, F.lit(","), points)).otherwise(head)
    return F.concat(_col(taxi_id).cast("string"), F.lit("\t"), body)
