"""Temperature records paired with the vegetation record nearest in date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def nearest_ndvi(lst: DataFrame, ndvi: DataFrame, tolerance: int = 16) -> DataFrame:
    """Every row of ``lst`` (clean records) with ``ndvi_date``, the nearest date of the
    area's vegetation records at most ``tolerance`` days before or after it, the earlier
    of two equally near; ``days_apart`` from the record to it; and the mean ``ndvi`` of
    that date. The three are null where there is none.

    Dates are cut into spans of ``tolerance`` days. The vegetation dates of a span and its
    two neighbours form one short list, which an equality join brings to the records of
    that span: no record meets all dates of its area, however long its history.
    """
    span = F.floor(F.unix_date("date") / max(tolerance, 1))
    daily = ndvi.groupBy("aid", "date").agg(F.avg(F.col("ndvi_mean").cast("double")).alias("ndvi"))
    spread = daily.select("aid", F.struct("date", "ndvi").alias("dated"), F.explode(F.array(span - 1, span, span + 1)).alias("span"))
    near = spread.groupBy("aid", "span").agg(F.collect_list("dated").alias("near"))
    joined = lst.select("aid", "band", "date", "lst_celsius", span.alias("span")).join(near, ["aid", "span"], "left")
    apart = F.transform("near", lambda x: F.struct(F.abs(F.date_diff(x["date"], "date")).alias("days"), x["date"].alias("date"), x["ndvi"].alias("ndvi")))
    nearest = F.array_min(F.filter(apart, lambda x: x["days"] <= tolerance))
    paired = joined.select("aid", "band", "date", "lst_celsius", nearest.alias("nearest"))
    return paired.select(
        "aid",
        "band",
        "date",
        "lst_celsius",
        F.col("nearest.date").alias("ndvi_date"),
        F.date_diff("nearest.date", "date").alias("days_apart"),
        F.col("nearest.ndvi").alias("ndvi"),
    )
