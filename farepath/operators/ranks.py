"""Numbering rows in order without gathering a table, or a group, in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farepath.tables import stored

# monotonically_increasing_id() holds the partition above these bits and the row's place in it below them.
_PLACE_BITS = 33


def in_ranges(df: DataFrame, *order: Column | str, ranges: int | None = None, place: str = "_place") -> DataFrame:
    """``df`` in ascending order, cut into ``ranges`` (by default as many as suit its size), with each row's range and place in ``place`` (a BIGINT that rises with the order).

    Store the result before using ``place`` twice: a second run may cut the
    ranges elsewhere.
    """
    cut = df.repartitionByRange(ranges, *order) if ranges else df.repartitionByRange(*order)
    return cut.sortWithinPartitions(*order).withColumn(place, F.monotonically_increasing_id())


def range_starts(ranged: DataFrame, within: tuple[str, ...] = (), place: str = "_place") -> DataFrame:
    """For each range and group of a stored :func:`in_ranges` table: ``_range``, the group, and ``_before``.

    ``_before`` added to a row's place gives its number within the group, from
    1. There is one row for each group, and one more for each range border
    inside a group.
    """
    parts = ranged.groupBy(*within, F.shiftright(place, _PLACE_BITS).alias("_range")).agg(F.count(F.lit(1)).alias("_n"), F.min(place).alias("_first"))
    earlier = Window.partitionBy(*within).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    return parts.select(*within, "_range", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_before"))


def numbered(ranged: DataFrame, starts: DataFrame, name: str, within: tuple[str, ...] = (), place: str = "_place") -> DataFrame:
    """The rows of a stored :func:`in_ranges` table with their number within the group, in place of ``place``."""
    keyed = ranged.withColumn("_range", F.shiftright(place, _PLACE_BITS))
    return keyed.join(starts, [*within, "_range"]).withColumn(name, F.col(place) + F.col("_before")).drop(place, "_range", "_before")


def group_medians(df: DataFrame, keys: tuple[str, ...], value: str, median: str, count: str) -> DataFrame:
    """The exact median of ``value`` for each group, the mean of the middle two where their number is even, and that number.

    Values are ranked in sorted ranges, so a group of any size is spread over
    tasks. Nulls in ``value`` are not counted.
    """
    rows = df.select(*keys, value).filter(F.col(value).isNotNull())
    ranged = stored(in_ranges(rows, *keys, value), "sorted-values")
    ranks = numbered(ranged, range_starts(ranged, keys), "_rank", keys)
    sizes = ranged.groupBy(*keys).agg(F.count(F.lit(1)).alias(count))
    middle = ranks.join(sizes, list(keys)).filter(F.expr(f"_rank IN (({count} + 1) DIV 2, {count} DIV 2 + 1)"))
    return middle.groupBy(*keys, count).agg(F.avg(value).alias(median)).select(*keys, median, count)
