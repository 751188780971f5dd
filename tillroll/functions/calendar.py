"""Calendar labels used by the reports (month text, weekday names, hours)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(d: Column | str = "sale_date") -> Column:
    """First day of the month, still a date (no time zone involved)."""
    return F.trunc(_col(d), "month")


def month_text(d: Column | str = "sale_date") -> Column:
    """Month as text such as ``2022-11``."""
    return F.date_format(_col(d), "yyyy-MM")


def month_label(d: Column | str = "sale_date") -> Column:
    """Month as text such as ``Nov 2022``."""
    return F.date_format(_col(d), "MMM yyyy")


def weekday_name(d: Column | str = "sale_date") -> Column:
    """Full English weekday name, such as ``Monday``."""
    return F.date_format(_col(d), "EEEE")


def padded_weekday_name(d: Column | str = "sale_date") -> Column:
    """Weekday name blank-padded to nine characters, the width of ``Wednesday``."""
    return F.rpad(weekday_name(d), 9, " ")


def weekday_number(d: Column | str = "sale_date") -> Column:
    """0 for Sunday through 6 for Saturday."""
    return (F.dayofweek(_col(d)) - 1).cast(T.IntegerType())


def weekday_number_text(d: Column | str = "sale_date") -> Column:
    """The weekday number as text with a leading blank, `` 0`` to `` 6``."""
    return F.lpad(weekday_number(d).cast("string"), 2, " ")


def sale_hour(t: Column | str = "sale_time") -> Column:
    """Hour of an ``HH:mm:ss`` time (0..23)."""
    return F.substring(_col(t), 1, 2).try_cast(T.IntegerType())


def epoch_seconds_utc(d: Column | str, t: Column | str) -> Column:
    """Seconds since 1970-01-01 of a date and ``HH:mm:ss`` time read as UTC."""
    tt = _col(t)
    return (
        F.unix_date(_col(d)).cast("long") * 86400
        + F.substring(tt, 1, 2).try_cast("long") * 3600
        + F.substring(tt, 4, 2).try_cast("long") * 60
        + F.substring(tt, 7, 2).try_cast("long")
    )


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))
