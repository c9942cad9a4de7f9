"""Months whose published figures have changed since, through late or revised deliveries."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanheat.functions.dates import utc_month_end
from urbanheat.operators.monthly import MONTH_KEY

#: Compared measures of the monthly table and their names in the result.
FIGURES = {"avg_lst_day": "day_C", "avg_lst_night": "night_C", "avg_ndvi": "ndvi", "zone": "zone"}


def restatements(published: DataFrame, current: DataFrame, published_at: str) -> DataFrame:
    """Months that ended by ``published_at`` (a UTC timestamp as text) and differ between
    two monthly tables, with the figures of both. A null differs from a value only."""

    def version(monthly: DataFrame, name: str) -> DataFrame:
        ended = monthly.where(utc_month_end(F.col("year"), F.col("month")) <= F.to_timestamp(F.lit(f"{published_at} UTC")))
        figures = [F.col(c).alias(f"{name}_{out}") for c, out in FIGURES.items()]
        return ended.select(*MONTH_KEY, *figures, F.lit(True).alias(f"in_{name}"))

    both = version(published, "published").join(version(current, "current"), list(MONTH_KEY), "full")
    pairs = [(f"published_{out}", f"current_{out}") for out in FIGURES.values()]
    differs = reduce(or_, (~F.col(before).eqNullSafe(F.col(now)) for before, now in pairs))
    status = F.when(F.col("in_published").isNull(), "added").when(F.col("in_current").isNull(), "removed").when(differs, "changed")
    return both.withColumn("status", status).where("status IS NOT NULL").select(*MONTH_KEY, "status", *(c for pair in pairs for c in pair))
