"""Headline figures per area, as values and as report text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanheat.functions.dates import period_key
from urbanheat.functions.text import DEGREES_C, PERCENT, format_measure


def headline_kpis(
    monthly: DataFrame,
    extremes: DataFrame,
    index: DataFrame,
    coverage: DataFrame,
    overview: DataFrame,
    groups: DataFrame,
    changes: DataFrame,
) -> DataFrame:
    """One row per area of the monthly table: peak month and temperature,
    heat-island index, urban cover, mean NDVI, hottest season and the change
    in day temperature from the first to the last year. Every input is one
    small row per area, joined on aid."""
    aids = monthly.select("aid").distinct()
    peak = extremes.where(F.col("kind") == "hottest").select(
        "aid", period_key(F.col("year"), F.col("month")).alias("peak_period"), F.col("avg_lst_day").alias("peak_temp")
    )
    day_change = changes.where(F.col("metric") == "day_temp").select("aid", F.col("change").alias("day_temp_change"))
    out = (
        aids.join(peak, "aid", "left")
        .join(index.select("aid", "uhi_index"), "aid", "left")
        .join(coverage.select("aid", "urban_pct"), "aid", "left")
        .join(overview.select("aid", "mean_ndvi"), "aid", "left")
        .join(groups.select("aid", "hottest_season"), "aid", "left")
        .join(day_change, "aid", "left")
    )
    return out.select("aid", "peak_period", "peak_temp", "uhi_index", "urban_pct", "mean_ndvi", "hottest_season", "day_temp_change")


def formatted_kpis(kpis: DataFrame, coverage: DataFrame) -> DataFrame:
    """Report text: 27.9°C, -1.05°C, 56.97%, 60,500."""
    j = kpis.join(coverage.select("aid", "total_pixels"), "aid", "left")
    return j.select(
        "aid",
        format_measure(F.col("peak_temp"), 1, DEGREES_C).alias("peak_temp_text"),
        format_measure(F.col("uhi_index"), 2, DEGREES_C).alias("uhi_text"),
        format_measure(F.col("urban_pct"), 2, PERCENT).alias("urban_pct_text"),
        format_measure(F.col("total_pixels"), 0).alias("pixels_text"),
    )


#: Report headings of the zone summary.
ZONE_HEADINGS = {
    "aid": "Area",
    "zone": "Zone",
    "avg_day_temp_C": "Mean day temperature (°C)",
    "avg_night_temp_C": "Mean night temperature (°C)",
    "avg_ndvi": "Mean NDVI",
}


def display_columns(df: DataFrame, headings: dict[str, str]) -> DataFrame:
    """Keep the listed columns, in order, renamed to report headings."""
    return df.select(*[F.col(c).alias(h) for c, h in headings.items()])
