"""Parsing and rounding expressions.

The statistics exports are text. A measure counts as a number only when, once
surrounding white space is removed, it is a plain decimal (optionally with an
exponent) that parses to a finite value; text such as ``NaN``, ``Infinity``,
``n/a`` or ``--`` does not. All helpers are built-in Column expressions, so
they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: digits with an optional point and exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Composite dates are written as four-digit year, month and day.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strip_ws(c: Column) -> Column:
    """Remove white space (spaces, tabs, line breaks) around a text."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def collapse_ws(c: Column) -> Column:
    """Strip surrounding white space and collapse inner runs to one space."""
    return F.regexp_replace(strip_ws(c), r"\s+", " ")


def _finite(c: Column) -> Column:
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def parse_float32(text: Column) -> Column:
    """Text to a 32-bit float, or null unless it reads as a finite number."""
    t = strip_ws(text)
    v = t.try_cast("float")
    return F.when(t.rlike(DECIMAL_PATTERN) & _finite(v), v)


def is_finite_number(text: Column) -> Column:
    """True when the text reads as a finite 32-bit number (never null)."""
    return F.coalesce(parse_float32(text).isNotNull(), F.lit(False))


def parse_iso_date(text: Column) -> Column:
    """``yyyy-MM-dd`` text to a date; null for any other form or impossible day."""
    d = F.try_to_date(text, "yyyy-MM-dd")
    return F.when(text.rlike(ISO_DATE_PATTERN) & (F.year(d) >= 1), d)


def is_iso_date(text: Column) -> Column:
    return F.coalesce(parse_iso_date(text).isNotNull(), F.lit(False))


def round_half_even(c: Column, digits: int) -> Column:
    """Scale, round half to even on the scaled binary value, scale back."""
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def mean_of_decimals(c: Column, digits: int) -> Column:
    """Aggregate: the mean of values that already carry ``digits`` decimals,
    rounded half up to ``digits`` decimals.

    The values are summed as exact integers of ``10^-digits``, so the result
    does not depend on row order or partitioning. Null when no value is present.
    """
    scale = float(10**digits)
    units = F.sum(F.round(c * F.lit(scale)).cast("bigint"))
    return F.round(F.try_divide(units, F.count(c)), 0) / F.lit(scale)


def mean_rounded(c: Column, digits: int) -> Column:
    """Aggregate: plain mean widened to double, rounded half up."""
    return F.round(F.avg(c.cast("double")), digits)
