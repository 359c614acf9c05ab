"""Date expressions: data days from parts, run-week windows, file stamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_from_parts(year, month, day) -> Column:
    """The calendar day year-month-day, or NULL when no such day exists (31 April)."""
    return F.try_to_date(F.concat_ws("-", _col(year), _col(month), _col(day)), "yyyy-M-d")


def observation_day(time) -> Column:
    """Calendar day of a zone-less time string; unparseable text gives NULL."""
    return F.to_date(_col(time).try_cast("timestamp_ntz"))


def to_day(value) -> dt.date:
    """Parse a Python date or ISO string into a ``datetime.date``."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def last_sunday(day) -> dt.date:
    """Latest Sunday on or before ``day``; a Sunday maps to itself."""
    d = to_day(day)
    return d - dt.timedelta(days=(d.weekday() + 1) % 7)


def last_sunday_col(day) -> Column:
    """Column form of :func:`last_sunday`."""
    c = _col(day)
    return F.date_sub(c, F.dayofweek(c) - 1)


def trailing_window(as_of, n: int = 7, lag: int = 1) -> tuple[dt.date, dt.date]:
    """The closed day range ``as_of - (n + lag - 1)`` .. ``as_of - lag``.

    The weekly batch uses the seven days before the run day (``n=7, lag=1``).
    """
    d = to_day(as_of)
    return d - dt.timedelta(days=n + lag - 1), d - dt.timedelta(days=lag)


def file_stamp(day) -> str:
    """``YYYY_MM_DD`` stamp used in landed file and export folder names."""
    return to_day(day).strftime("%Y_%m_%d")


def stamp_date(name) -> Column:
    """Parse the ``YYYY_MM_DD`` stamp out of a file name column."""
    return F.try_to_date(F.regexp_extract(_col(name), r"(\d{4}_\d{2}_\d{2})", 1), "yyyy_MM_dd")


def day_spine(spark, start, end):
    """One row per day of the closed range ``[start, end]``; empty when start > end."""
    s, e = to_day(start), to_day(end)
    if s > e:
        return spark.range(0).select(F.lit(None).cast("date").alias("day"))
    return spark.range(1).select(F.explode(F.sequence(F.lit(s), F.lit(e), F.expr("interval 1 day"))).alias("day"))
