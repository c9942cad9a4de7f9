"""Calendar keys and labels for monthly rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(year: Column, month: Column) -> Column:
    return F.make_date(year, month, F.lit(1))


def period_key(year: Column, month: Column) -> Column:
    """Zero-padded ``yyyy-MM``, e.g. ``2020-04``."""
    return F.format_string("%04d-%02d", year, month)


def short_label(year: Column, month: Column) -> Column:
    """English three-letter month and year, e.g. ``Apr 2020``."""
    return F.date_format(month_start(year, month), "MMM yyyy")


def long_label(year: Column, month: Column) -> Column:
    """Full English month name and year, e.g. ``April 2020``."""
    return F.date_format(month_start(year, month), "MMMM yyyy")


def utc_month_end(year: Column, month: Column, days_later: int = 0) -> Column:
    """Midnight UTC on the first of the next month, or ``days_later`` days after it.

    The days are added to the date: added to a timestamp they would follow the
    session's time zone and its clock changes."""
    nxt = F.date_add(F.add_months(month_start(year, month), 1), days_later)
    return F.make_timestamp(F.year(nxt), F.month(nxt), F.dayofmonth(nxt), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
