"""The monthly table: one row per (area, year, month) with a daytime record.

A composite belongs wholly to the month of its date. Day and night means come
from one conditional aggregate over the clean temperature records (a single
scan and shuffle instead of two aggregates and a join); means of values that
already carry two decimals are summed as exact integers, so results do not
depend on partitioning. NDVI means are plain means of the 32-bit values.
The monthly table then gets its vegetation zone and, when pixels are known,
the area's urban coverage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanheat.functions.classify import classify_zone
from urbanheat.functions.numeric import mean_of_decimals, mean_rounded
from urbanheat.operators.ingest import DAY_BAND, NIGHT_BAND

MONTH_KEY = ("aid", "year", "month")

MONTHLY_COLUMNS = (
    "aid",
    "year",
    "month",
    "avg_lst_day",
    "avg_lst_day_min",
    "avg_lst_day_max",
    "avg_lst_night",
    "avg_ndvi",
    "avg_ndvi_min",
    "avg_ndvi_max",
    "zone",
)


def with_year_month(df: DataFrame) -> DataFrame:
    return df.withColumn("year", F.year("date")).withColumn("month", F.month("date"))


def monthly_lst(clean: DataFrame) -> DataFrame:
    """Day and night monthly means in one pass, with record counts per band."""
    day = F.col("band") == F.lit(DAY_BAND)
    night = F.col("band") == F.lit(NIGHT_BAND)
    return (
        with_year_month(clean)
        .groupBy(*MONTH_KEY)
        .agg(
            mean_of_decimals(F.when(day, F.col("lst_celsius")), 2).alias("avg_lst_day"),
            mean_of_decimals(F.when(day, F.col("lst_min_celsius")), 2).alias("avg_lst_day_min"),
            mean_of_decimals(F.when(day, F.col("lst_max_celsius")), 2).alias("avg_lst_day_max"),
            mean_of_decimals(F.when(night, F.col("lst_celsius")), 2).alias("avg_lst_night"),
            F.count(F.when(day, F.lit(1))).alias("day_records"),
            F.count(F.when(night, F.lit(1))).alias("night_records"),
        )
    )


def monthly_day_lst(clean: DataFrame) -> DataFrame:
    """Monthly daytime means (and means of per-record minima and maxima)."""
    day = clean.where(F.col("band") == DAY_BAND)  # reaches the scan as a pushed filter
    return monthly_lst(day).select(*MONTH_KEY, "avg_lst_day", "avg_lst_day_min", "avg_lst_day_max")


def monthly_night_lst(clean: DataFrame) -> DataFrame:
    night = clean.where(F.col("band") == NIGHT_BAND)
    return monthly_lst(night).select(*MONTH_KEY, "avg_lst_night")


def monthly_ndvi(clean: DataFrame) -> DataFrame:
    """Monthly NDVI means of the 32-bit values, 4 decimals half up."""
    return (
        with_year_month(clean)
        .groupBy(*MONTH_KEY)
        .agg(
            mean_rounded(F.col("ndvi_mean"), 4).alias("avg_ndvi"),
            mean_rounded(F.col("ndvi_min"), 4).alias("avg_ndvi_min"),
            mean_rounded(F.col("ndvi_max"), 4).alias("avg_ndvi_max"),
        )
    )


def monthly_table(lst_monthly: DataFrame, ndvi_monthly: DataFrame, coverage: DataFrame | None = None) -> DataFrame:
    """Zoned monthly table.

    Months without a daytime record have no row (left joins from the day side);
    months without NDVI keep null means and fall in Dense Vegetation.
    ``coverage`` (aid, urban_pct) adds ``ghsl_urban_pct``; without it the
    column is absent.
    """
    day = lst_monthly.where(F.col("day_records") > 0).drop("day_records", "night_records")
    joined = day.join(ndvi_monthly, list(MONTH_KEY), "left")
    out = joined.withColumn("zone", classify_zone(F.col("avg_ndvi"))).select(*MONTHLY_COLUMNS)
    if coverage is None:
        return out
    cov = coverage.select("aid", F.col("urban_pct").alias("ghsl_urban_pct"))
    return out.join(cov, "aid", "left").select(*MONTHLY_COLUMNS, "ghsl_urban_pct")
