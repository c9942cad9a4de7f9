"""Statistics over the monthly and yearly tables: least-squares lines,
correlations, extremes, the heat calendar and first-to-last-year changes.

Lines and correlations use Spark's numerically stable co-moment aggregates
(``regr_sxx``, ``regr_syy``, ``regr_sxy``), which skip incomplete pairs and
merge partially across tasks. Degenerate input (fewer than two pairs, or a
constant series) gives null, never NaN or an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONTH_COLUMNS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")


def varies(value: Column, other: Column) -> Column:
    """Whether ``value`` takes two values at least where ``other`` is present too.

    Sums of squares cannot tell: merging partial means leaves them just above 0
    for a constant series."""
    paired = F.when(other.isNotNull(), value)
    return F.min(paired) < F.max(paired)


def line_fit_aggs(y: Column, x: Column) -> list:
    """Aggregates for a least-squares fit y = intercept + slope * x."""
    return [
        F.regr_count(y, x).alias("_n"),
        F.regr_sxx(y, x).alias("_sxx"),
        F.regr_syy(y, x).alias("_syy"),
        F.regr_sxy(y, x).alias("_sxy"),
        F.regr_avgx(y, x).alias("_ax"),
        F.regr_avgy(y, x).alias("_ay"),
        varies(x, y).alias("_x_varies"),
        varies(y, x).alias("_y_varies"),
    ]


def _slope() -> Column:
    ok = F.col("_x_varies") & (F.col("_sxx") > 0)
    return F.when(ok, F.col("_sxy") / F.col("_sxx"))


def _intercept() -> Column:
    return F.col("_ay") - _slope() * F.col("_ax")


def pearson() -> Column:
    ok = F.col("_x_varies") & F.col("_y_varies") & (F.col("_sxx") > 0) & (F.col("_syy") > 0)
    r = F.col("_sxy") / F.sqrt(F.col("_sxx") * F.col("_syy"))
    return F.when(ok, F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def temp_ndvi_regression(monthly: DataFrame) -> DataFrame:
    """Per area: slope and intercept of day temperature on NDVI, and pairs."""
    fit = monthly.groupBy("aid").agg(*line_fit_aggs(F.col("avg_lst_day"), F.col("avg_ndvi")))
    return fit.select("aid", _slope().alias("slope"), _intercept().alias("intercept"), F.col("_n").alias("n_pairs"))


def temp_ndvi_fitted(monthly: DataFrame, regression: DataFrame) -> DataFrame:
    """The per-area line evaluated at each complete month, with residuals."""
    pairs = monthly.where(F.col("avg_lst_day").isNotNull() & F.col("avg_ndvi").isNotNull())
    j = pairs.join(regression.select("aid", "slope", "intercept"), "aid", "left")
    fitted = F.col("intercept") + F.col("slope") * F.col("avg_ndvi")
    return j.select(
        "aid",
        "year",
        "month",
        "avg_ndvi",
        "avg_lst_day",
        fitted.alias("fitted"),
        (F.col("avg_lst_day") - fitted).alias("residual"),
    )


def temp_ndvi_correlation(monthly: DataFrame) -> DataFrame:
    fit = monthly.groupBy("aid").agg(*line_fit_aggs(F.col("avg_lst_day"), F.col("avg_ndvi")))
    return fit.select("aid", pearson().alias("r"), F.col("_n").alias("n_pairs"))


def extreme_months(monthly: DataFrame) -> DataFrame:
    """The hottest and coolest month of each area as whole rows; earlier
    months win ties. One aggregate per area (no window)."""
    row = F.struct("year", "month", "avg_lst_day", "avg_lst_night", "avg_ndvi", "zone")
    hot = F.min_by(row, F.struct(-F.col("avg_lst_day"), F.col("year"), F.col("month")))
    cool = F.min_by(row, F.struct(F.col("avg_lst_day"), F.col("year"), F.col("month")))
    valid = monthly.where(F.col("avg_lst_day").isNotNull())
    per_area = valid.groupBy("aid").agg(hot.alias("hottest"), cool.alias("coolest"))
    both = per_area.select(
        "aid",
        F.explode(
            F.array(
                F.struct(F.lit("hottest").alias("kind"), F.col("hottest").alias("m")),
                F.struct(F.lit("coolest").alias("kind"), F.col("coolest").alias("m")),
            )
        ).alias("e"),
    )
    return both.select("aid", "e.kind", "e.m.*")


def heat_calendar(monthly: DataFrame) -> DataFrame:
    """Year × month matrix of day temperature per area; always 12 columns."""
    cols = [F.max(F.when(F.col("month") == i + 1, F.col("avg_lst_day"))).alias(name) for i, name in enumerate(MONTH_COLUMNS)]
    return monthly.groupBy("aid", "year").agg(*cols)


def diurnal_range(yearly: DataFrame) -> DataFrame:
    """Day minus night yearly mean; a difference of rounded means, not rounded."""
    return yearly.select(
        "aid",
        "year",
        "avg_day_temp_C",
        "avg_night_temp_C",
        (F.col("avg_day_temp_C") - F.col("avg_night_temp_C")).alias("spread"),
    )


ENDPOINT_METRICS = (("day_temp", "avg_day_temp_C"), ("ndvi", "avg_ndvi"), ("spread", "spread"))


def endpoint_change(yearly: DataFrame) -> DataFrame:
    """Per area and metric: first and last year with a value, the values,
    their difference and the difference as a percentage of the first."""
    d = yearly.withColumn("spread", F.col("avg_day_temp_C") - F.col("avg_night_temp_C"))
    long = d.select(
        "aid",
        "year",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(c).cast("double").alias("value")) for m, c in ENDPOINT_METRICS])
        ).alias("kv"),
    ).select("aid", "year", "kv.metric", "kv.value")
    long = long.where(F.col("value").isNotNull())
    out = long.groupBy("aid", "metric").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.min_by("value", "year").alias("first_value"),
        F.max_by("value", "year").alias("last_value"),
    )
    change = F.col("last_value") - F.col("first_value")
    return out.select(
        "aid",
        "metric",
        "first_year",
        "last_year",
        "first_value",
        "last_value",
        change.alias("change"),
        (F.try_divide(change, F.when(F.col("first_value") != 0, F.col("first_value"))) * F.lit(100.0)).alias("pct_change"),
    )


def extreme_groups(seasonal: DataFrame, yearly: DataFrame) -> DataFrame:
    """Per area: hottest and coolest season (ties to the first name), and the
    years of lowest NDVI and lowest night temperature (ties to the earlier)."""
    s = seasonal.groupBy("aid").agg(
        F.min_by("season", F.struct(-F.col("avg_day_temp_C"), F.col("season"))).alias("hottest_season"),
        F.min_by("season", F.struct(F.col("avg_day_temp_C"), F.col("season"))).alias("coolest_season"),
    )
    ndvi_key = F.when(F.col("avg_ndvi").isNotNull(), F.struct(F.col("avg_ndvi"), F.col("year")))
    night_key = F.when(F.col("avg_night_temp_C").isNotNull(), F.struct(F.col("avg_night_temp_C"), F.col("year")))
    y = yearly.groupBy("aid").agg(
        F.min_by("year", ndvi_key).alias("lowest_ndvi_year"),
        F.min_by("year", night_key).alias("lowest_night_year"),
    )
    return s.join(y, "aid", "full").select("aid", "hottest_season", "coolest_season", "lowest_ndvi_year", "lowest_night_year")


def day_temp_trend(yearly: DataFrame) -> DataFrame:
    """Per area: least-squares slopes of yearly day temperature and NDVI on year."""
    yr = F.col("year").cast("double")
    agg = yearly.groupBy("aid").agg(
        F.count(F.lit(1)).alias("years"),
        F.regr_count("avg_day_temp_C", yr).alias("_n"),
        F.regr_sxx("avg_day_temp_C", yr).alias("_sxx"),
        F.regr_sxy("avg_day_temp_C", yr).alias("_sxy"),
        F.regr_count("avg_ndvi", yr).alias("_nn"),
        F.regr_sxx("avg_ndvi", yr).alias("_nsxx"),
        F.regr_sxy("avg_ndvi", yr).alias("_nsxy"),
    )
    return agg.select(
        "aid",
        "years",
        F.when((F.col("_n") >= 2) & (F.col("_sxx") > 0), F.col("_sxy") / F.col("_sxx")).alias("slope_per_year"),
        F.when((F.col("_nn") >= 2) & (F.col("_nsxx") > 0), F.col("_nsxy") / F.col("_nsxx")).alias("ndvi_slope_per_year"),
    )


def coverage_vs_heat(coverage: DataFrame, overview: DataFrame) -> DataFrame:
    """One row across areas: correlation and line of mean day temperature on
    urban cover, over areas that have both."""
    j = coverage.select("aid", "urban_pct").join(overview.select("aid", "mean_day_temp"), "aid")
    fit = j.agg(*line_fit_aggs(F.col("mean_day_temp"), F.col("urban_pct")))
    return fit.select(
        F.col("_n").alias("n_areas"),
        pearson().alias("r"),
        _slope().alias("slope"),
        _intercept().alias("intercept"),
    )


def day_temp_percentiles_approx(clean_lst: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per area: record count and approximate median and 90th percentile of
    daytime record temperatures (rank error at most 1/accuracy of n)."""
    day = clean_lst.where(F.col("band") == "LST_Day_1km")
    out = day.groupBy("aid").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.percentile_approx("lst_celsius", [0.5, 0.9], accuracy).alias("q"),
    )
    return out.select("aid", "n_records", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
