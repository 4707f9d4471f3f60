"""Date and time expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

US_DATE = "M/d/yyyy"  # month/day/year with one- or two-digit month and day


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_us_date(col: Column | str) -> Column:
    """month/day/year text to a date; unparseable text gives null (see ``bad_us_date``)."""
    return F.try_to_date(_c(col), US_DATE)


def bad_us_date(col: Column | str) -> Column:
    """True when the text is present but is not a month/day/year date."""
    return _c(col).isNotNull() & parse_us_date(col).isNull()


def date_parts(col: Column | str) -> dict[str, Column]:
    """Year, month, day of month and first day of month of a date column."""
    d = _c(col)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "month_start": F.trunc(d, "month"),
    }


def as_timestamp(value: dt.datetime | dt.date | str) -> Column:
    """A timestamp literal; a date means its midnight in the session zone (UTC)."""
    if isinstance(value, dt.datetime):
        return F.lit(value).cast("timestamp")
    if isinstance(value, dt.date):
        return F.lit(value.isoformat()).cast("timestamp")
    return F.lit(str(value)).cast("timestamp")


def as_date(value: dt.date | str) -> Column:
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(value.isoformat() if isinstance(value, dt.date) else str(value)).cast("date")


def iso_local_to_utc(col: Column | str) -> Column:
    """ISO local date-time text (``T`` or space, optional fraction) read as a UTC instant; bad text gives null."""
    c = F.regexp_replace(_c(col), "T", " ")
    return F.try_to_timestamp(c)


def _within_years(epoch: Column, per_second: int) -> Column:
    """The number where it stands for an instant in the years 1 to 9999, else null."""
    return F.when(epoch.between(-62_135_596_800 * per_second, 253_402_300_800 * per_second - 1), epoch)


def parse_event_time(col: Column | str, encoding: str = "iso", default: Column | None = None) -> Column:
    """Event time from ISO text (with or without offset), epoch seconds or epoch milliseconds.

    A missing or unreadable value, or an epoch number beyond the years 1 to 9999,
    gives ``default`` (null when not given).
    """
    c = _c(col)
    if encoding == "iso":
        ts = F.try_to_timestamp(c)
    elif encoding == "seconds":
        ts = F.timestamp_seconds(_within_years(c.try_cast("long"), 1))
    elif encoding == "millis":
        ts = F.timestamp_millis(_within_years(c.try_cast("long"), 1000))
    else:
        raise ValueError(f"unknown time encoding {encoding!r}")
    return ts if default is None else F.coalesce(ts, default)


def flag_to_timestamp(col: Column | str, as_of: dt.datetime) -> Column:
    """The load time when the upper-cased text is TRUE, else null."""
    return F.when(F.upper(_c(col)) == "TRUE", as_timestamp(as_of))
