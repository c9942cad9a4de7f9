"""Summaries of the monthly table: seasons, years, zones, hot months, labels.

The monthly table holds at most one row per area and calendar month, so every
group keyed by area is bounded by the length of the record; all summaries are
plain grouped aggregates. Means of already rounded monthly values are exact
integer means (see ``mean_of_decimals``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanheat.functions.classify import FOCUS_YEAR, HOT_THRESHOLD_C, NDVI_GUIDE, classify_season
from urbanheat.functions.dates import long_label, month_start, period_key, short_label
from urbanheat.functions.numeric import mean_of_decimals

def three_means() -> list:
    """Mean day and night temperature (2 decimals) and NDVI (4 decimals)."""
    return [
        mean_of_decimals(F.col("avg_lst_day"), 2).alias("avg_day_temp_C"),
        mean_of_decimals(F.col("avg_lst_night"), 2).alias("avg_night_temp_C"),
        mean_of_decimals(F.col("avg_ndvi"), 4).alias("avg_ndvi"),
    ]


def with_season(monthly: DataFrame) -> DataFrame:
    return monthly.withColumn("season", classify_season(F.col("month")))


def seasonal_summary(monthly: DataFrame) -> DataFrame:
    return with_season(monthly).groupBy("aid", "season").agg(*three_means())


def yearly_trend(monthly: DataFrame) -> DataFrame:
    """Per area and calendar year; partial years are kept."""
    return monthly.groupBy("aid", "year").agg(*three_means())


def zone_summary(monthly: DataFrame) -> DataFrame:
    return monthly.groupBy("aid", "zone").agg(*three_means())


def distinct_zones(monthly: DataFrame) -> DataFrame:
    return monthly.groupBy("aid", "zone").agg(F.count(F.lit(1)).alias("months"))


def filter_years(yearly: DataFrame, years=(2020, 2021, 2022)) -> DataFrame:
    """Yearly rows of the chosen years; an empty choice gives no rows."""
    years = list(years)
    if not years:
        return yearly.where(F.lit(False))
    return yearly.where(F.col("year").isin(years))


def top_hotspots(monthly: DataFrame, k: int = 10) -> DataFrame:
    """The k hottest months per area, earlier months first on equal
    temperatures. ``row_number() <= k`` lets Spark cut each area to k rows in
    every task before the shuffle."""
    order = Window.partitionBy("aid").orderBy(F.col("avg_lst_day").desc(), "year", "month")
    ranked = monthly.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(
        "aid", F.col("rank").cast("int").alias("rank"), "year", "month", "avg_lst_day", "avg_ndvi", "zone"
    )


def hotspot_clusters(hotspots: DataFrame, threshold: float = HOT_THRESHOLD_C, focus_year: int = FOCUS_YEAR) -> DataFrame:
    """Per area and year: hotspot months and how many reach the threshold."""
    out = hotspots.groupBy("aid", "year").agg(
        F.count(F.lit(1)).alias("hotspot_months"),
        F.count(F.when(F.col("avg_lst_day") >= threshold, F.lit(1))).alias("at_or_above_threshold"),
    )
    return out.withColumn("is_focus_year", F.col("year") == F.lit(focus_year))


def hot_months(monthly: DataFrame, threshold: float = HOT_THRESHOLD_C, guide: float = NDVI_GUIDE) -> DataFrame:
    """Months at or above the threshold, flagged when vegetation is below the guide."""
    return monthly.where(F.col("avg_lst_day") >= threshold).select(
        "aid", "year", "month", "avg_lst_day", "avg_ndvi", (F.col("avg_ndvi") < guide).alias("below_guide")
    )


def period_labels(monthly: DataFrame) -> DataFrame:
    y, m = F.col("year"), F.col("month")
    return monthly.select(
        "aid",
        "year",
        "month",
        month_start(y, m).alias("month_start"),
        period_key(y, m).alias("period_key"),
        short_label(y, m).alias("short_label"),
        long_label(y, m).alias("long_label"),
    )


def _period_bounds():
    ym = F.col("year") * 100 + F.col("month")
    first = F.min(ym)
    last = F.max(ym)

    def text(c):
        return F.format_string("%04d-%02d", (c / 100).cast("int"), c % 100)

    return text(first).alias("first_month"), text(last).alias("last_month")


def monthly_gaps(monthly: DataFrame) -> DataFrame:
    first, last = _period_bounds()
    return monthly.groupBy("aid").agg(
        F.count(F.lit(1)).alias("months"),
        F.count(F.when(F.col("avg_lst_night").isNull(), F.lit(1))).alias("months_without_night"),
        F.count(F.when(F.col("avg_ndvi").isNull(), F.lit(1))).alias("months_without_ndvi"),
        first,
        last,
    )


def study_overview(monthly: DataFrame) -> DataFrame:
    first, last = _period_bounds()
    return monthly.groupBy("aid").agg(
        F.count(F.lit(1)).alias("months"),
        first,
        last,
        mean_of_decimals(F.col("avg_lst_day"), 2).alias("mean_day_temp"),
        F.min("avg_lst_day").alias("min_day_temp"),
        F.max("avg_lst_day").alias("max_day_temp"),
        mean_of_decimals(F.col("avg_ndvi"), 4).alias("mean_ndvi"),
    )


def regional_monthly_means(monthly: DataFrame) -> DataFrame:
    """Across all areas, per calendar month: areas, mean day temperature and
    NDVI (unrounded) and the number of High Urban areas."""
    return monthly.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("areas"),
        F.avg("avg_lst_day").alias("mean_day"),
        F.avg("avg_ndvi").alias("mean_ndvi"),
        F.count(F.when(F.col("zone") == "High Urban", F.lit(1))).alias("high_urban_areas"),
    )


def monthly_anomalies(monthly: DataFrame) -> DataFrame:
    """Each month's day temperature against the area's climatology for that
    calendar month (mean over all years), and the NDVI anomaly likewise.

    The window groups one area's same calendar month across years, so a group
    holds at most one row per year."""
    clim = Window.partitionBy("aid", "month")
    return monthly.select(
        "aid",
        "year",
        "month",
        "avg_lst_day",
        F.avg("avg_lst_day").over(clim).alias("climatology_day"),
        (F.col("avg_lst_day") - F.avg("avg_lst_day").over(clim)).alias("day_anomaly"),
        (F.col("avg_ndvi") - F.avg("avg_ndvi").over(clim)).alias("ndvi_anomaly"),
        F.count(F.lit(1)).over(clim).alias("years_in_climatology"),
    )


def zone_transitions(monthly: DataFrame) -> DataFrame:
    """Months whose zone differs from that of the area's previous month with NDVI:
    aid, year, month, from_zone, to_zone, and the NDVI change behind it."""
    order = Window.partitionBy("aid").orderBy("year", "month")
    prev_zone = F.lag("zone").over(order)
    prev_ndvi = F.lag("avg_ndvi").over(order)
    out = monthly.where(F.col("avg_ndvi").isNotNull()).select(
        "aid",
        "year",
        "month",
        prev_zone.alias("from_zone"),
        F.col("zone").alias("to_zone"),
        (F.col("avg_ndvi") - prev_ndvi).alias("ndvi_change"),
    )
    return out.where(F.col("from_zone").isNotNull() & (F.col("from_zone") != F.col("to_zone")))


def zone_persistence(monthly: DataFrame) -> DataFrame:
    """Per area and zone: how many runs of consecutive calendar months stay in
    that zone, the longest run's length, and its first and last month
    (``yyyy-MM``; the earliest run wins ties). A missing month ends a run; a
    month without NDVI has no zone, and neither ends nor lengthens one.

    Runs are found as islands: month index minus the months without NDVI so far
    minus the row's position among the area's months of that zone is constant
    along a run. Windows hold at most one row per calendar month."""
    k = F.col("year") * 12 + F.col("month") - 1
    pos = F.row_number().over(Window.partitionBy("aid", "zone").orderBy("_k"))
    unzoned = F.count_if(F.col("avg_ndvi").isNull()).over(Window.partitionBy("aid").orderBy("year", "month"))
    zoned = monthly.select("aid", "zone", "avg_ndvi", k.alias("_k"), unzoned.alias("_unzoned")).where(F.col("avg_ndvi").isNotNull())
    tagged = zoned.withColumn("_island", F.col("_k") - F.col("_unzoned") - pos)
    runs = tagged.groupBy("aid", "zone", "_island").agg(
        F.count(F.lit(1)).alias("_len"), F.min("_k").alias("_start"), F.max("_k").alias("_end")
    )
    best = F.min_by(F.struct("_start", "_end"), F.struct(-F.col("_len"), F.col("_start")))
    out = runs.groupBy("aid", "zone").agg(
        F.count(F.lit(1)).alias("runs"), F.max("_len").alias("longest_run"), best.alias("_best")
    )

    def text(c):
        return F.format_string("%04d-%02d", (c / 12).cast("int"), c % 12 + 1)

    return out.select(
        "aid",
        "zone",
        "runs",
        "longest_run",
        text(F.col("_best._start")).alias("longest_start"),
        text(F.col("_best._end")).alias("longest_end"),
    )
