"""Report text: numbers with units and thousands separators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEGREES_C = "°C"
PERCENT = "%"


def format_measure(x: Column, digits: int, unit: str = "") -> Column:
    """``x`` with comma thousands separators and ``digits`` decimals, then ``unit``.

    The number is rounded half to even from its exact binary value, so 27.95
    (stored just below) is written 27.9. Null stays null.
    """
    return F.when(x.isNotNull(), F.concat(F.format_number(x, digits), F.lit(unit)))
