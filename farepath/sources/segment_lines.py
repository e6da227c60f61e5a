"""Parsing raw nine-field segment lines.

Line format: ``taxi_id,start_time,start_lat,start_lon,start_status,end_time,
end_lat,end_lon,end_status`` with local ``yyyy-MM-dd HH:mm:ss`` times and
``M`` / ``E`` statuses, usually in single quotes.  Every single quote is
deleted before splitting on commas, and trailing empty fields are dropped;
lines left with fewer than nine fields are malformed.  Bad values never fail
the job: they read as 0, 0.0 or empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farepath.functions.parsing import lenient_double, lenient_int, local_text_to_epoch_ms, occupied_flag
from farepath.schemas import DEFAULTS

FIELD_COUNT = 9
TOO_FEW_FIELDS = "too_few_fields"


def strip_line_end(value: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(value, "\r\\z", "")


def split_fields(value: Column) -> Column:
    """Fields of a segment line: quotes deleted, split on commas, trailing empty fields dropped."""
    unquoted = F.translate(strip_line_end(value), "'", "")
    # An empty remainder splits into one empty field, which is still under nine.
    return F.split(F.regexp_replace(unquoted, ",+\\z", ""), ",", -1)


def _with_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_f", split_fields(F.col("value")))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Lines with fewer than nine fields after splitting, with ``reason`` 'too_few_fields'."""
    f = _with_fields(lines)
    return f.filter(F.size("_f") < FIELD_COUNT).select(
        "file_name", "line_no", "value", F.lit(TOO_FEW_FIELDS).alias("reason"))


def _field(i: int) -> Column:
    return F.get(F.col("_f"), i)


def parse_segments(lines: DataFrame, tz: str = DEFAULTS.tz, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Typed segments from the well-formed lines; ``keep`` columns pass through."""
    f = _with_fields(lines).filter(F.size("_f") >= FIELD_COUNT)
    return f.select(
        *keep,
        lenient_int(_field(0)).alias("taxi_id"),
        local_text_to_epoch_ms(_field(1), tz).alias("start_ms"),
        lenient_double(_field(2)).alias("start_lat"),
        lenient_double(_field(3)).alias("start_lon"),
        occupied_flag(_field(4)).alias("start_occupied"),
        local_text_to_epoch_ms(_field(5), tz).alias("end_ms"),
        lenient_double(_field(6)).alias("end_lat"),
        lenient_double(_field(7)).alias("end_lon"),
        occupied_flag(_field(8)).alias("end_occupied"),
    )


def normalize_timestamps(lines: DataFrame, tz: str = DEFAULTS.tz) -> DataFrame:
    """The two local time fields of every well-formed line as epoch milliseconds."""
    f = _with_fields(lines).filter(F.size("_f") >= FIELD_COUNT)
    return f.select("file_name", "line_no",
                    local_text_to_epoch_ms(_field(1), tz).alias("start_ms"),
                    local_text_to_epoch_ms(_field(5), tz).alias("end_ms"))


SEGMENT, MALFORMED = "segment", "malformed"


def parse_all(lines: DataFrame, tz: str = DEFAULTS.tz, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Every line once: typed segment columns for well-formed lines, the raw value and reason for the rest.

    ``kind`` is 'segment' or 'malformed'; writing the result partitioned by
    ``kind`` parses a feed exactly once for both the trip job and the report.
    """
    f = _with_fields(lines)
    ok = F.size("_f") >= FIELD_COUNT

    def typed(c: Column) -> Column:
        return F.when(ok, c)

    return f.select(
        *keep,
        F.when(ok, F.lit(SEGMENT)).otherwise(F.lit(MALFORMED)).alias("kind"),
        typed(lenient_int(_field(0))).alias("taxi_id"),
        typed(local_text_to_epoch_ms(_field(1), tz)).alias("start_ms"),
        typed(lenient_double(_field(2))).alias("start_lat"),
        typed(lenient_double(_field(3))).alias("start_lon"),
        typed(occupied_flag(_field(4))).alias("start_occupied"),
        typed(local_text_to_epoch_ms(_field(5), tz)).alias("end_ms"),
        typed(lenient_double(_field(6))).alias("end_lat"),
        typed(lenient_double(_field(7))).alias("end_lon"),
        typed(occupied_flag(_field(8))).alias("end_occupied"),
        F.when(~ok, F.col("value")).alias("value"),
        F.when(~ok, F.lit(TOO_FEW_FIELDS)).alias("reason"),
    )
