"""Separating the vehicles behind a shared device number.

Segments of one vehicle meet: each begins at the instant and place where the
one before it ended. Following those shared ends, through rows that trip
building drops too, splits the rows of an unknown device into single tracks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farepath.operators.components import connected_components
from farepath.operators.tracks import DEFAULT_CHUNK_ROWS, build_trips
from farepath.schemas import SEGMENT_COLUMNS
from farepath.tables import stored


def separate_tracks(segments: DataFrame) -> DataFrame:
    """The nine segment columns and ``track_id``, which rows share if a chain of shared ends connects them.

    Two ends are shared if time, latitude and longitude are all equal; an end
    with a null or NaN connects nothing, so a row may be a track of its own.
    Repeated rows share a track.
    """
    rows = stored(segments.select(*SEGMENT_COLUMNS).withColumn("_row", F.monotonically_increasing_id()), "segments")
    ends = None
    for end in ("start", "end"):
        place = [F.col(f"{end}_{c}").alias(c) for c in ("ms", "lat", "lon")]
        found = rows.select("_row", *place).filter("ms IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)")
        ends = found if ends is None else ends.union(found)
    # One row stands for all that meet at an end.
    met = ends.groupBy("ms", "lat", "lon").agg(F.min("_row").alias("b"), F.max("_row").alias("_other")).filter("b <> _other").drop("_other")
    links = ends.join(met, ["ms", "lat", "lon"]).select(F.col("_row").alias("a"), "b")
    tracks = connected_components(links).withColumnRenamed("node", "_row")
    return rows.join(tracks, "_row", "left").select(*SEGMENT_COLUMNS, F.coalesce("component", "_row").alias("track_id"))


def unknown_taxi_trips(segments: DataFrame, unknown_id: int = 0, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Trips of every vehicle behind the device number ``unknown_id``: track_id and the columns of :func:`build_trips`."""
    tracks = separate_tracks(segments.filter(F.col("taxi_id") == unknown_id))
    trips = build_trips(tracks.withColumn("taxi_id", F.col("track_id")), chunk_rows=chunk_rows)
    return trips.withColumnRenamed("taxi_id", "track_id")
