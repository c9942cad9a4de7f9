"""The urban heat island index and rankings of areas.

The index of a group of months is the mean day temperature of its low-
vegetation months (High Urban, Urban-Suburban) minus that of its vegetated
months (Vegetated, Dense Vegetation; months without NDVI count here). The
monthly values carry two decimals, so both means and their difference are
computed from exact integer sums and rounded half up once, at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanheat.functions.classify import is_rural_zone, is_urban_zone
from urbanheat.functions.numeric import strip_ws
from urbanheat.operators.summaries import with_season
from urbanheat.session import ensure_checkpoint_dir


def _index_aggs(value: str = "avg_lst_day") -> list:
    units = F.round(F.col(value) * F.lit(100.0)).cast("bigint")
    urban = is_urban_zone(F.col("zone"))
    rural = is_rural_zone(F.col("zone"))
    return [
        F.sum(F.when(urban, units)).alias("_su"),
        F.count(F.when(urban, units)).alias("urban_months"),
        F.sum(F.when(rural, units)).alias("_sr"),
        F.count(F.when(rural, units)).alias("rural_months"),
    ]


def _index_columns() -> list:
    su, nu, sr, nr = F.col("_su"), F.col("urban_months"), F.col("_sr"), F.col("rural_months")
    urban_temp = F.try_divide(su.cast("double"), F.when(nu > 0, nu)) / F.lit(100.0)
    rural_temp = F.try_divide(sr.cast("double"), F.when(nr > 0, nr)) / F.lit(100.0)
    # (su/nu - sr/nr) in hundredths, as one exact fraction, rounded half up.
    num = su * nr - sr * nu
    den = nu * nr
    index = F.round(F.try_divide(num.cast("double"), F.when(den > 0, den)), 0) / F.lit(100.0)
    index = index + F.lit(0.0)  # a rounded -0.0 becomes 0.0, so it is not shown as negative
    return [urban_temp.alias("urban_temp"), rural_temp.alias("rural_temp"), index.alias("uhi_index")]


def uhi_index(monthly: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per area (and ``by`` columns): urban_temp, rural_temp, uhi_index,
    urban_months, rural_months; the index is null when a group is empty."""
    agg = monthly.groupBy("aid", *by).agg(*_index_aggs())
    return agg.select("aid", *by, *_index_columns(), "urban_months", "rural_months")


def night_uhi_index(monthly: DataFrame) -> DataFrame:
    """The heat-island index from night temperatures: urban nights stay warm
    when built surfaces release stored heat, so the night gap is often the
    clearer signal. Months without a night value are left out of both groups."""
    agg = monthly.groupBy("aid").agg(*_index_aggs("avg_lst_night"))
    return agg.select("aid", *_index_columns(), "urban_months", "rural_months")


def uhi_index_by_year(monthly: DataFrame) -> DataFrame:
    return uhi_index(monthly, ("year",))


def uhi_index_by_season(monthly: DataFrame) -> DataFrame:
    out = uhi_index(with_season(monthly), ("season",))
    return out.select("aid", "season", "urban_temp", "rural_temp", "uhi_index")


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Consecutive ranks 1..n over the whole table in ``order`` (which must be
    a total order), without moving all rows into one task.

    The table is range-partitioned and sorted by Spark; each row's position
    within its partition is read from its monotonically increasing id and
    offset by the sizes of the partitions before it (a table with one row per
    partition). The sorted table is checkpointed so partition ids are stable.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint()
    )
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    ranked = tagged.join(F.broadcast(offsets), "_pid")
    pos = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return ranked.withColumn(name, (F.col("_off") + pos + 1).cast("int")).drop("_pid", "_mid", "_off")


def area_uhi_ranking(index: DataFrame, areas: DataFrame) -> DataFrame:
    """Areas with an index, strongest first, ties by aid; names trimmed."""
    names = areas.select("aid", strip_ws(F.col("area_name")).alias("area_name"))
    rows = index.where(F.col("uhi_index").isNotNull()).select("aid", "uhi_index").join(names, "aid", "left")
    ranked = global_rank(rows, [F.col("uhi_index").desc(), F.col("aid").asc()])
    return ranked.select("rank", "aid", "area_name", "uhi_index")


def vegetation_loss_ranking(changes: DataFrame, areas: DataFrame) -> DataFrame:
    """Areas by relative NDVI change between first and last year, largest
    loss first, ties by aid; only areas with two distinct years."""
    names = areas.select("aid", strip_ws(F.col("area_name")).alias("area_name"))
    ndvi = changes.where(
        (F.col("metric") == "ndvi") & F.col("pct_change").isNotNull() & (F.col("first_year") != F.col("last_year"))
    )
    rows = ndvi.select("aid", "first_value", "last_value", "pct_change").join(names, "aid", "left")
    ranked = global_rank(rows, [F.col("pct_change").asc(), F.col("aid").asc()])
    return ranked.select("rank", "aid", "area_name", "first_value", "last_value", "pct_change")
