"""Monthly series per area: gaps filled, and day temperature split into parts.

An area's series has one row per calendar month, so windows over it stay small
however many readings the area has.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanheat.functions.classify import classify_zone
from urbanheat.functions.dates import period_key
from urbanheat.operators.monthly import MONTH_KEY

#: Measure of the gapless record, its flag, and the monthly mean it comes from.
MEASURES = (
    ("day_temp_C", "day_filled", "avg_lst_day"),
    ("night_temp_C", "night_filled", "avg_lst_night"),
    ("ndvi", "ndvi_filled", "avg_ndvi"),
)


def _on_line(k: Column, before: Column, after: Column) -> Column:
    """Value at month ``k`` of the straight line between two known months."""
    step = (after["value"] - before["value"]) / (after["k"] - before["k"])
    return before["value"] + step * (k - before["k"])


def gap_filled(lst_monthly: DataFrame, ndvi_monthly: DataFrame) -> DataFrame:
    """Every calendar month from an area's first to its last daytime month.

    A missing measure lies on the line between the nearest months that have it,
    also outside that period; it stays null without one on either side. Each
    known month carries its neighbours and fills the gap up to the next row, so
    no calendar has to be joined."""
    known = lst_monthly.join(ndvi_monthly, list(MONTH_KEY), "full").withColumn("k", F.expr("year * 12 + month - 1"))
    area = Window.partitionBy("aid")
    in_order = area.orderBy("k")
    past = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    future = in_order.rowsBetween(1, Window.unboundedFollowing)
    daytime = F.when(F.col("day_records") > 0, F.col("k"))
    neighbours = []
    for name, _, mean in MEASURES:
        point = F.when(F.col(mean).isNotNull(), F.struct("k", F.col(mean).alias("value")))
        neighbours.append(F.last(point, ignorenulls=True).over(past).alias(f"{name}_before"))
        neighbours.append(F.first(point, ignorenulls=True).over(future).alias(f"{name}_after"))
    rows = known.select(
        "aid",
        "k",
        F.coalesce(F.lead("k").over(in_order) - 1, "k").alias("until"),
        F.min(daytime).over(area).alias("first"),
        F.max(daytime).over(area).alias("last"),
        *neighbours,
    )
    months = rows.withColumn("k", F.explode(F.sequence("k", "until"))).where("k BETWEEN first AND last")
    k = F.col("k")
    for name, flag, _ in MEASURES:
        before, after = F.col(f"{name}_before"), F.col(f"{name}_after")
        given = F.coalesce(before["k"] == k, F.lit(False))
        months = months.withColumn(name, F.when(given, before["value"]).otherwise(_on_line(k, before, after)))
        months = months.withColumn(flag, ~given & F.col(name).isNotNull())
    return months.select(
        "aid",
        F.floor(k / 12).cast("int").alias("year"),
        (k % 12 + 1).cast("int").alias("month"),
        *[name for name, _, _ in MEASURES],
        *[flag for _, flag, _ in MEASURES],
        classify_zone(F.col("ndvi"), missing=None).alias("zone"),
    )


def decomposition(filled: DataFrame) -> DataFrame:
    """Day temperature of a gapless record as trend, season and remainder.

    The trend is the centred mean over a year, its two end months counting half;
    the season is each calendar month's mean departure from it, centred on 0.
    Areas in which a calendar month never has a trend get no season."""
    area = Window.partitionBy("aid")
    in_order = area.orderBy("year", "month")
    temp = F.col("day_temp_C")
    year = F.sum(temp).over(in_order.rowsBetween(-5, 5))
    ends = F.lag(temp, 6).over(in_order) + F.lead(temp, 6).over(in_order)
    rows = filled.select("aid", "year", "month", "day_temp_C", ((ends / 2 + year) / 12).alias("trend_C"))
    same_month = Window.partitionBy("aid", "month")
    rows = rows.withColumn("raw", F.avg(temp - F.col("trend_C")).over(same_month))
    once = F.when(F.row_number().over(same_month.orderBy("year")) == 1, F.col("raw"))
    rows = rows.withColumn("once", once)
    mean = F.when(F.count("once").over(area) == 12, F.avg("once").over(area))
    rows = rows.withColumn("seasonal_C", F.col("raw") - mean)
    return rows.select(
        "aid", "year", "month", "day_temp_C", "trend_C", "seasonal_C", (temp - F.col("trend_C") - F.col("seasonal_C")).alias("remainder_C")
    )


def _segment_starts(x: np.ndarray, least: int) -> list[int]:
    """Where the segments of the cheapest division of ``x`` start (see ``level_breaks``).

    Worked out from the end: the best division from month i on is a first segment
    up to some month j and the best division from j on."""
    n = len(x)
    penalty = 3 * np.log(n) * np.sum(np.diff(x) ** 2) / (2 * max(n - 1, 1))
    centred = x - x.mean()
    total, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (centred, centred**2))
    cost, cuts, following = np.zeros(n + 1), np.zeros(n + 1, dtype=int), np.full(n + 1, n)
    for i in range(n - least, -1, -1):
        ends = np.array([*range(i + least, n - least + 1), n])
        deviations = squares[ends] - squares[i] - (total[ends] - total[i]) ** 2 / (ends - i)
        costs, number = deviations + cost[ends] + penalty * (ends < n), cuts[ends] + (ends < n)
        level = np.flatnonzero(costs <= costs.min() + 1e-9)
        best = min(level, key=lambda e: (number[e], ends[e]))
        cost[i], cuts[i], following[i] = costs[best], number[best], ends[best]
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def level_breaks(decomposed: DataFrame, least: int = 12) -> DataFrame:
    """Segments of at least ``least`` months between which an area's temperature level
    shifted, apart from season: one row per segment.

    Of all divisions the one with the least squared deviations from the segments'
    means wins, each cut costing a penalty that grows with the noise between
    successive months. Of equal costs the one with fewer, then earlier cuts wins.
    An area is one group: its months are few."""

    def segments(area: pd.DataFrame) -> pd.DataFrame:
        area = area.sort_values("month").reset_index(drop=True)
        starts = _segment_starts(area["x"].to_numpy(), least)
        area["segment"] = np.searchsorted(starts, area.index, side="right")
        found = area.groupby("segment").agg(
            aid=("aid", "first"), first_month=("month", "first"), last_month=("month", "last"), months=("x", "size"), level_C=("x", "mean")
        )
        return found.assign(shift_C=found["level_C"].diff()).reset_index()

    level = (F.col("day_temp_C") - F.col("seasonal_C")).alias("x")
    months = decomposed.where("seasonal_C IS NOT NULL").select("aid", period_key(F.col("year"), F.col("month")).alias("month"), level)
    schema = "aid string, segment int, first_month string, last_month string, months bigint, level_C double, shift_C double"
    return months.groupBy("aid").applyInPandas(segments, schema)
