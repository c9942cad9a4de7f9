"""Keeping the monthly table (and tables built on it) current as deliveries land.

A ``MonthlyMaintainer`` owns a folder with two current-composite stores (LST
and NDVI) and the stored monthly table. Applying a batch of deliveries:

1. merges the batch into the stores (idempotent: replaying a batch after a
   failure changes nothing);
2. recomputes the monthly rows of only the months the batch touched, from the
   current composites of those months, so late deliveries and revisions change
   their month, a month can appear, change zone, gain night or NDVI values, or
   disappear when its only day record becomes invalid;
3. overwrites these months of the monthly table, and ranks the hottest months of
   the areas that the batch touched anew.

Applying a batch again after a stop completes all of this. Batch runs record each
committed batch with a marker file, so a run stopped between batches resumes where
it stopped; streaming runs get the same from the stream's checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanheat.operators import ingest, monthly, summaries
from urbanheat.operators.composites import CompositeStore
from urbanheat.session import ensure_checkpoint_dir, list_names, path_exists, write_marker
from urbanheat.sources.months import read_months, replace_months
from urbanheat.sources.results import RESULT_SCHEMAS

MONTHLY_WITH_COVERAGE = monthly.MONTHLY_COLUMNS + ("ghsl_urban_pct",)


def month_of(year: str = "year", month: str = "month") -> F.Column:
    """The ``yyyy-MM`` text of a year and a month column."""
    return F.format_string("%04d-%02d", year, month)


class MonthlyMaintainer:
    def __init__(self, spark: SparkSession, root: str, coverage: DataFrame | None = None, hotspots: bool = False):
        ensure_checkpoint_dir(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self.lst = CompositeStore(spark, f"{self.root}/lst_current")
        self.ndvi = CompositeStore(spark, f"{self.root}/ndvi_current")
        self.coverage = coverage
        self.hotspots = hotspots

    def apply(self, lst_batch: DataFrame, ndvi_batch: DataFrame, number: int = 0) -> list[str]:
        """Merge batch ``number`` of deliveries and renew the months it touched."""
        months = sorted({*self.lst.merge(lst_batch), *self.ndvi.merge(ndvi_batch)} - {"none"})
        if not months:
            return months
        lst = monthly.monthly_lst(ingest.clean_lst(self.lst.current(months)))
        ndvi = monthly.monthly_ndvi(ingest.clean_ndvi(self.ndvi.current(months)))
        rows = monthly.monthly_table(lst, ndvi, self.coverage)
        replace_months(rows.withColumn("part", month_of()), f"{self.root}/monthly", months)
        if self.hotspots:
            self._rank(lst_batch.select("aid").union(ndvi_batch.select("aid")).distinct(), number)
        return months

    def _rank(self, touched: DataFrame, number: int) -> None:
        """Add the hottest months of the ``touched`` areas; an area left without months
        gets one row without a rank. Rows of a later batch take the place of earlier ones."""
        top = summaries.top_hotspots(self._months().join(touched, "aid", "left_semi"))
        ranked = touched.join(top, "aid", "left").withColumn("batch", F.lit(number))
        ranked.write.mode("append").parquet(f"{self.root}/hotspots")

    def _months(self) -> DataFrame:
        return read_months(self.spark, f"{self.root}/monthly", RESULT_SCHEMAS["monthly"])

    def monthly(self) -> DataFrame:
        cols = MONTHLY_WITH_COVERAGE if self.coverage is not None else monthly.MONTHLY_COLUMNS
        return self._months().select(*cols)

    def top_hotspots(self) -> DataFrame:
        schema = RESULT_SCHEMAS["hotspots"]
        if not path_exists(self.spark, f"{self.root}/hotspots"):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.parquet(f"{self.root}/hotspots")
        newest = rows.groupBy("aid").agg(F.max("batch").alias("batch"))
        return rows.join(newest, ["aid", "batch"]).where("rank IS NOT NULL").select(*schema.names).distinct()

    # Batch runs with resume ----------------------------------------------------
    def committed(self) -> set[str]:
        return set(list_names(self.spark, f"{self.root}/_committed"))

    def apply_batches(self, batches: list[tuple[str, DataFrame, DataFrame]]) -> None:
        """Apply named batches in order, skipping those already committed."""
        done = self.committed()
        for number, (name, lst_batch, ndvi_batch) in enumerate(batches):
            if name in done:
                continue
            self.apply(lst_batch, ndvi_batch, number)
            write_marker(self.spark, f"{self.root}/_committed/{name}")


def split_at(df: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Deliveries before the cutoff instant, and those at or after it."""
    t = F.to_timestamp(F.lit(cutoff))
    return df.where(F.col("received_at") < t), df.where(F.col("received_at") >= t)
