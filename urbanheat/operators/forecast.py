"""Forecast of monthly day temperatures for a coming year, learned from all areas.

The starting point for an area's month is the region's usual temperature of that
calendar month plus the area's usual distance from the region. Least squares
over all earlier years then learn how far to follow the area's own usual value
of the month, the region's last year, the area's last year, and a steady drift.
Whatever describes a year is taken from the years before it, in training as in
the forecast, so nothing of the forecast year or later can reach it.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIGNALS = ("own_month", "region_last_year", "area_last_year")
#: Followed when no earlier year can be learned from: the area's own usual value.
UNTRAINED = (0.0, (1.0, 0.0, 0.0))


def _years(window, first: int | None = None):
    """``window`` over the years before a row's own, or from ``first`` years before."""
    start = Window.unboundedPreceding if first is None else -first
    return window.orderBy("year").rangeBetween(start, -1)


def region_by_month(history: DataFrame, year: int) -> DataFrame:
    """Per (year, month) up to ``year``: the region's mean of that month
    (``region_now``), of the same month in earlier years (``region``; of all
    earlier months where there is none) and in the year before. At most twelve
    rows a year, whatever the number of areas."""
    sums = history.groupBy("year", "month").agg(F.sum("temp").alias("total"), F.count("*").alias("n"))
    years = history.select("year").union(history.sparkSession.range(1).select(F.lit(year))).distinct()
    calendar = years.select("year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    sums = calendar.join(sums, ["year", "month"], "left")
    month, every = Window.partitionBy("month"), Window.partitionBy(F.lit(0))

    def mean(window) -> Column:
        return F.try_divide(F.sum("total").over(window), F.sum("n").over(window))

    return sums.select(
        "year",
        "month",
        F.try_divide("total", "n").alias("region_now"),
        F.coalesce(mean(_years(month)), mean(_years(every))).alias("region"),
        mean(_years(month, 1)).alias("region_last"),
    )


def with_signals(rows: DataFrame, region: DataFrame) -> DataFrame:
    """``rows`` (aid, year, month, temp) with ``usual``, ``start`` and the signals,
    all from earlier years; a signal without data is 0."""
    rows = rows.join(region, ["year", "month"])
    rows = rows.withColumn("distance", F.col("temp") - F.col("region_now"))
    area, month = Window.partitionBy("aid"), Window.partitionBy("aid", "month")
    level = F.coalesce(F.avg("distance").over(_years(area)), F.lit(0.0))
    rows = rows.withColumn("usual", F.avg("temp").over(_years(month)))
    rows = rows.withColumn("level", level).withColumn("start", F.col("region") + F.col("level"))
    signals = (
        F.col("usual") - F.col("start"),
        F.col("region_last") - F.col("region"),
        F.avg("distance").over(_years(area, 1)) - F.col("level"),
    )
    return rows.select("*", *[F.coalesce(s, F.lit(0.0)).alias(name) for s, name in zip(signals, SIGNALS)])


def learn(training: DataFrame) -> tuple:
    """Drift and the signals' weights by least squares; ``UNTRAINED`` without rows."""
    if training.isEmpty():
        return UNTRAINED
    data = VectorAssembler(inputCols=list(SIGNALS), outputCol="signals").transform(training)
    model = LinearRegression(featuresCol="signals", labelCol="departure", solver="normal", regParam=1e-3).fit(data)
    return float(model.intercept), tuple(float(w) for w in model.coefficients)


def day_temp_forecast(monthly: DataFrame, year: int) -> DataFrame:
    """Per monthly row of ``year``: the actual day temperature, the area's usual
    one of that calendar month (null without history) and the forecast (null only
    when no area has any history)."""
    rows = monthly.where(F.col("year") <= year).select("aid", "year", "month", F.col("avg_lst_day").alias("temp"))
    history = rows.where(F.col("year") < year)
    known = with_signals(rows, region_by_month(history, year))
    past = known.where((F.col("year") < year) & F.col("start").isNotNull())
    drift, weights = learn(past.select(*SIGNALS, (F.col("temp") - F.col("start")).alias("departure")))
    predicted = F.col("start") + F.lit(drift)
    for name, weight in zip(SIGNALS, weights):
        predicted = predicted + F.col(name) * F.lit(weight)
    return known.where(F.col("year") == year).select(
        "aid", "month", F.col("temp").alias("actual"), F.col("usual").alias("baseline"), predicted.alias("predicted")
    )


def mean_errors(forecast: DataFrame) -> DataFrame:
    """One row: the mean absolute errors of forecast and baseline over the rows that have a baseline."""
    both = forecast.where("baseline IS NOT NULL")
    return both.agg(
        F.count("*").alias("rows"),
        F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("forecast_error"),
        F.avg(F.abs(F.col("baseline") - F.col("actual"))).alias("baseline_error"),
    )
