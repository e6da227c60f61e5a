"""Lenient text-to-number and text-to-instant parsing, as Spark expressions.

Bad input never fails a job: unreadable numbers become 0 / 0.0, unreadable
times become epoch 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farepath.schemas import DEFAULTS

# Signed decimal integer, ASCII digits only (group 1).
INTEGER_PATTERN = r"^([+-]?[0-9]+)$"
# Decimal number with optional sign and exponent, or NaN / Infinity with optional
# sign, surrounded by optional spaces or control characters (group 1).
DOUBLE_PATTERN = (r"^[\x00-\x20]*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?"
                  r"|[+-]?NaN|[+-]?Infinity)[\x00-\x20]*$")
# Local wall-clock time y-M-d H:m:s; text after the seconds is ignored.  The widths
# (without leading zeros) keep every rolled-over value inside the timestamp range;
# text with a wider number does not match, so no number is ever cut.
LOCAL_TIME_PATTERN = (r"^0*([0-9]{1,5})-0*([0-9]{1,6})-0*([0-9]{1,7}) "
                      r"0*([0-9]{1,8}):0*([0-9]{1,10}):0*([0-9]{1,12})(?![0-9])")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Each parser reads its input once, so an optimizer that inlines the input
# expression (for example when pushing a filter down) keeps plans linear.

def lenient_int(c) -> Column:
    """INT from a signed decimal string; anything else (spaces, overflow, null) gives 0."""
    return F.coalesce(F.regexp_extract(_col(c), INTEGER_PATTERN, 1).try_cast("int"), F.lit(0))


def lenient_long(c) -> Column:
    """BIGINT from a signed decimal string; anything else gives 0."""
    return F.coalesce(F.regexp_extract(_col(c), INTEGER_PATTERN, 1).try_cast("bigint"),
                      F.lit(0).cast("bigint"))


def lenient_double(c) -> Column:
    """DOUBLE from a decimal number or NaN / Infinity (optional sign), surrounding spaces allowed.

    Anything else, including null, gives 0.0.  Out-of-range magnitudes give
    +-Infinity or 0.0 as IEEE rounding does.
    """
    return F.coalesce(F.regexp_extract(_col(c), DOUBLE_PATTERN, 1).try_cast("double"), F.lit(0.0))


def local_text_to_epoch_ms(c, tz: str = DEFAULTS.tz) -> Column:
    """Epoch ms of local y-M-d H:m:s text in zone ``tz``, lenient like a classic calendar.

    Every part may have several digits and rolls over into the next unit (month
    13 is next January, day 32 the first of the next month, hour 25 the next
    day's 01); characters after the seconds are ignored.  A wall time that
    occurs twice (clocks falling back) reads as the later, standard-time
    instant; a skipped wall time (clocks springing forward) reads as standard
    time.  Unreadable text, null, and numbers too large for a timestamp give 0.  The result does not
    depend on the session time zone.
    """
    c = _col(c)
    y, mo, d, h, mi, s = [F.regexp_extract(c, LOCAL_TIME_PATTERN, i).try_cast("bigint") for i in range(1, 7)]
    day = F.date_add(F.add_months(F.make_date(y.cast("int"), F.lit(1), F.lit(1)), (mo - 1).cast("int")),
                     (d - 1).cast("int"))
    wall_ms = F.unix_date(day).cast("bigint") * 86_400_000 + ((h * 60 + mi) * 60 + s) * 1000
    # to_utc_timestamp reads an overlap with the earlier offset and a gap forward
    # (which is the standard-time reading).  Reading the wall time one hour
    # later and stepping back gives the later instant in an overlap and an
    # earlier one in a gap, so the larger of the two readings is wanted.
    hour = F.lit(3_600_000)
    first = F.unix_millis(F.to_utc_timestamp(F.timestamp_millis(wall_ms), tz))
    shifted = F.unix_millis(F.to_utc_timestamp(F.timestamp_millis(wall_ms + hour), tz)) - hour
    return F.coalesce(F.greatest(first, shifted), F.lit(0).cast("bigint"))


def occupied_flag(c) -> Column:
    """True only for the exact status text 'M'."""
    return F.coalesce(_col(c) == F.lit("M"), F.lit(False))
