"""Satellite surface temperatures checked against weather stations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanheat.operators.ingest import DAY_BAND, NIGHT_BAND
from urbanheat.operators.statistics import line_fit_aggs, pearson

#: What a station's logger writes when a reading failed.
ERROR_CODE = -99.9
COMPOSITE_DAYS = 8


def daily_air(stations: DataFrame) -> DataFrame:
    """Per area, band and day, sum and number of the stations' readings: highest
    air temperatures for the day band, lowest for the night band. Repeated rows
    count once; failed and non-finite readings never."""
    once = stations.select("station_id", "aid", "day", "air_max", "air_min").distinct()
    by_band = F.create_map(F.lit(DAY_BAND), "air_max", F.lit(NIGHT_BAND), "air_min")
    readings = once.select("aid", "day", F.explode(by_band).alias("band", "air"))
    readings = readings.where((F.abs("air") < float("inf")) & (F.col("air") != ERROR_CODE))
    return readings.groupBy("aid", "band", "day").agg(F.sum("air").alias("air"), F.count("*").alias("n"))


def station_validation(clean_lst: DataFrame, stations: DataFrame) -> DataFrame:
    """Per area and band with a pair: pairs, mean and root-mean-square difference
    of surface and air temperature, and their correlation (null for fewer than
    two pairs or a constant series).

    A record covers eight days from its date, the last one of a year fewer."""
    start = F.col("date")
    last = F.least(F.date_add(start, COMPOSITE_DAYS - 1), F.make_date(F.year(start), F.lit(12), F.lit(31)))
    days = clean_lst.select("aid", "band", "date", "lst_celsius", F.explode(F.sequence(start, last)).alias("day"))
    pairs = (
        days.join(daily_air(stations), ["aid", "band", "day"])
        .groupBy("aid", "band", "date", "lst_celsius")
        .agg((F.sum("air") / F.sum("n")).alias("air"))
    )
    gap: Column = F.col("lst_celsius") - F.col("air")
    fit = pairs.groupBy("aid", "band").agg(
        F.count("*").alias("pairs"),
        F.avg(gap).alias("bias_C"),
        F.sqrt(F.avg(gap * gap)).alias("rms"),
        *line_fit_aggs(F.col("lst_celsius"), F.col("air")),
    )
    # Rounding errors must not push the root mean square below the mean.
    rmse = F.greatest("rms", F.abs("bias_C"))
    return fit.select("aid", "band", "pairs", "bias_C", rmse.alias("rmse_C"), pearson().alias("r"))
