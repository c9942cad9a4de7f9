"""Hot spots told from chance, with the share of false alarms held down over all areas."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from urbanheat.operators.heat_cells import CELL, area_temperatures, task_count
from urbanheat.session import ensure_checkpoint_dir


@F.pandas_udf(T.DoubleType())
def upper_tail(z: pd.Series) -> pd.Series:
    """Probability that a standard normal value is ``z`` or more; Spark has no error function."""
    return z.map(lambda v: math.erfc(v / math.sqrt(2)) / 2, na_action="ignore")


def neighbourhoods(temps: DataFrame, tasks: int) -> DataFrame:
    """Cells of each area (aid, row, col, value) with the number ``w`` and the sum ``total``
    of the area's cells at most one row and one column away.

    Each cell is first added to its own column in the rows above and below, which
    also makes a place where the area lacks a cell; then three columns are summed.
    Both are done where an area's row of cells was dealt to, one of ``tasks`` tasks."""
    value = F.when(F.col("step") == 0, F.col("value"))
    steps = temps.select("aid", *CELL, "value", F.explode(F.array(*map(F.lit, (-1, 0, 1)))).alias("step"))
    columns = (
        steps.withColumn("row", F.col("row") + F.col("step"))
        .repartition(tasks, "aid", "row")
        .groupBy("aid", *CELL)
        .agg(F.max(value).alias("own"), F.count("*").alias("w"), F.sum("value").alias("total"))
    )
    beside = Window.partitionBy("aid", "row").orderBy("col").rangeBetween(-1, 1)
    summed = columns.select("aid", *CELL, F.col("own").alias("value"), F.sum("w").over(beside).alias("w"), F.sum("total").over(beside).alias("total"))
    return summed.where("value IS NOT NULL")


def discovery_limit(p_values: DataFrame, rate: float):
    """The greatest ``p_value`` that is at most ``rate`` times its place in ascending order
    over the number of all, as a scalar; null when there is none.

    Equal values are counted first. Places are found within narrow bands of values,
    at most 75,000 however many rows there are, so no task sorts all of them."""
    number = p_values.agg(F.count("p_value")).scalar()
    band = F.coalesce(F.floor(-100 * F.log("p_value")), F.lit(100_000)).alias("band")
    counted = p_values.where(F.col("p_value") <= rate).groupBy(band, "p_value").agg(F.count("*").alias("n"))
    bands = counted.groupBy("band").agg(F.sum("n").alias("n"))
    smaller = Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    bands = bands.select("band", F.coalesce(F.sum("n").over(smaller), F.lit(0)).alias("before"))
    place = F.col("before") + F.sum("n").over(Window.partitionBy("band").orderBy("p_value"))
    placed = counted.join(bands, "band").select("p_value", place.alias("place"))
    return placed.where(F.col("p_value") <= rate * F.col("place") / number).agg(F.max("p_value")).scalar()


def heat_significance(heat_cells: DataFrame, areas: DataFrame, rate: float = 0.05) -> DataFrame:
    """Every lattice cell of each area with a day reading: how far its surroundings are
    hotter than a random choice of the area's cells would be (``z``), the probability
    of that by chance, and whether it counts as hot when at most ``rate`` of all hot
    cells may be false alarms. Null where the area has nothing to compare with."""
    ensure_checkpoint_dir(areas.sparkSession)
    temps = area_temperatures(heat_cells, areas).select("aid", *CELL, "day_temp_C").checkpoint()
    spread = temps.groupBy("aid").agg(
        F.count("*").alias("n"),
        F.avg("day_temp_C").alias("mean"),
        F.stddev_pop("day_temp_C").alias("s"),
        (F.min("day_temp_C") < F.max("day_temp_C")).alias("varied"),
    )
    spread = F.broadcast(spread)  # one row for each area
    departures = temps.join(spread, "aid").select("aid", *CELL, (F.col("day_temp_C") - F.col("mean")).alias("value"))
    n, w = F.col("n"), F.col("w")
    z = F.when(F.col("varied") & (w < n), F.col("total") / (F.col("s") * F.sqrt(w * (n - w) / (n - 1))))
    scored = neighbourhoods(departures, task_count(temps)).join(spread, "aid").select("aid", *CELL, z.alias("z"))
    scored = scored.withColumn("p_value", F.when(F.col("z").isNotNull(), upper_tail("z"))).checkpoint()
    hot = F.coalesce(F.col("p_value") <= discovery_limit(scored, rate), F.lit(False))
    return scored.withColumn("is_hot", hot)
