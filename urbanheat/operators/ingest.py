"""Typing and validation of current statistics records.

A current record is valid when its date is a real calendar date written
``yyyy-MM-dd`` and each required measure reads as a finite number once
surrounding white space is removed. Invalid records are set aside unchanged in
a quarantine table with the reason (``bad_date`` before ``bad_measure``).

Land surface temperature keeps only the day and night bands and converts
kelvin to Celsius per record, before any averaging; the values pass through a
32-bit float first, as the export's precision is single.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanheat.functions.numeric import is_finite_number, is_iso_date, parse_float32, parse_iso_date
from urbanheat.sources.tables import STATS_COLUMNS

DAY_BAND = "LST_Day_1km"
NIGHT_BAND = "LST_Night_1km"
LST_BANDS = (DAY_BAND, NIGHT_BAND)
KELVIN_OFFSET = 273.15

LST_MEASURES = ("mean", "minimum", "maximum", "standard_deviation")
NDVI_MEASURES = ("mean", "minimum", "maximum")
NDVI_MEASURES_WITH_STD = NDVI_MEASURES + ("standard_deviation",)

BAD_DATE = "bad_date"
BAD_MEASURE = "bad_measure"


def rejection_reason(measures) -> F.Column:
    """Why a record fails validation, or null when it is valid."""
    measures_ok = None
    for m in measures:
        ok = is_finite_number(F.col(m))
        measures_ok = ok if measures_ok is None else measures_ok & ok
    return F.when(~is_iso_date(F.col("date")), F.lit(BAD_DATE)).when(~measures_ok, F.lit(BAD_MEASURE))


def with_reason(current: DataFrame, measures) -> DataFrame:
    return current.withColumn("reason", rejection_reason(measures))


def quarantine_records(current: DataFrame, measures, source: str) -> DataFrame:
    """Invalid current records, all columns unchanged, with source and reason."""
    return (
        with_reason(current, measures)
        .where(F.col("reason").isNotNull())
        .select(F.lit(source).alias("source"), *STATS_COLUMNS, "reason")
    )


def kelvin_to_celsius(text: F.Column) -> F.Column:
    """Kelvin text to Celsius: 32-bit value widened, minus 273.15, 2 decimals half up."""
    return F.round(parse_float32(text).cast("double") - F.lit(KELVIN_OFFSET), 2)


def clean_lst(current: DataFrame) -> DataFrame:
    """Valid day and night records in Celsius: aid, band, date, lst_celsius,
    lst_min_celsius, lst_max_celsius, lst_std (32-bit, unconverted)."""
    valid = with_reason(current, LST_MEASURES).where(F.col("reason").isNull())
    return valid.where(F.col("dataset").isin(*LST_BANDS)).select(
        "aid",
        F.col("dataset").alias("band"),
        parse_iso_date(F.col("date")).alias("date"),
        kelvin_to_celsius(F.col("mean")).alias("lst_celsius"),
        kelvin_to_celsius(F.col("minimum")).alias("lst_min_celsius"),
        kelvin_to_celsius(F.col("maximum")).alias("lst_max_celsius"),
        parse_float32(F.col("standard_deviation")).alias("lst_std"),
    )


def clean_ndvi(current: DataFrame, require_std: bool = False) -> DataFrame:
    """Valid NDVI records as 32-bit values: aid, date, ndvi_mean, ndvi_min, ndvi_max.

    There is no band filter: every dataset value counts. With ``require_std``
    a record also needs a finite standard deviation (the older report's rule).
    """
    measures = NDVI_MEASURES_WITH_STD if require_std else NDVI_MEASURES
    valid = with_reason(current, measures).where(F.col("reason").isNull())
    return valid.select(
        "aid",
        parse_iso_date(F.col("date")).alias("date"),
        parse_float32(F.col("mean")).alias("ndvi_mean"),
        parse_float32(F.col("minimum")).alias("ndvi_min"),
        parse_float32(F.col("maximum")).alias("ndvi_max"),
    )
