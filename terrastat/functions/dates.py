"""Dates and instants from the many spellings used by the data sources."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DMY_DATE = r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$"
COMPACT_DATE = r"^[0-9]{8}$"

#: A day and perhaps a time, parted by a blank or T; fractions of seconds and a zone mark may follow.
PERIOD = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}))?"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(c) -> Column:
    """``yyyy-MM-dd`` text to a date; other text and impossible dates give null."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def parse_dmy_date(c) -> Column:
    """``d.M.yyyy`` text (day and month with or without a leading zero)."""
    c = _col(c)
    return F.when(c.rlike(DMY_DATE), F.try_to_date(c, "d.M.yyyy"))


def parse_iso_or_dmy_date(c) -> Column:
    """ISO ``yyyy-MM-dd`` or German ``d.M.yyyy``, else null."""
    return F.coalesce(parse_iso_date(c), parse_dmy_date(c))


def parse_compact_date(c) -> Column:
    """``yyyyMMdd`` text as used by weather station files."""
    c = _col(c)
    return F.when(c.rlike(COMPACT_DATE), F.try_to_date(c, "yyyyMMdd"))


def parse_instant(c) -> Column:
    """ISO text with ``Z``, ``+01:00`` or ``+0100`` to an instant (timestamp).

    Two spellings of one instant give equal values, so they compare equal.
    """
    c = _col(c)
    return F.coalesce(
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XX")),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]X")),
    )


def local_wall_clock(ts, tz: str) -> Column:
    """Wall-clock time of an instant in ``tz``, as timestamp_ntz.

    Independent of the session time zone: the instant is first rendered in the
    session zone and then converted to ``tz``.
    """
    return F.convert_timezone(F.current_timezone(), F.lit(tz), _col(ts).cast("timestamp_ntz"))


def local_date(ts, tz: str) -> Column:
    """Calendar day of an instant in ``tz``."""
    return local_wall_clock(ts, tz).cast("date")


def month_start(d) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")


def period_key(period, quarter_hourly) -> Column:
    """A key by which periods compare however they are written: stores hand back ``2025-02-02T00:00:00.000Z``
    where a job wrote ``2025-02-02``.

    The key is the calendar day, with the time to the second where the boolean column ``quarter_hourly`` holds.
    Text that is no date is its own key.
    """
    text = F.trim(_col(period))
    day, time = F.regexp_extract(text, PERIOD, 1), F.regexp_extract(text, PERIOD, 2)
    moment = F.concat_ws(" ", day, F.when(time != "", time).otherwise("00:00:00"))
    return F.when(day == "", text).when(_col(quarter_hourly), moment).otherwise(day)


def local_midnight(day, tz: str) -> Column:
    """The instant at which a day starts in ``tz``, in microseconds since 1970."""
    start = F.convert_timezone(F.lit(tz), F.lit("UTC"), _col(day).cast("timestamp_ntz"))
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), start)
