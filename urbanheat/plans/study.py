"""A study: the input tables of one data folder and the lazy plans built on them.

Every derived table is a lazy DataFrame built once per ``Study`` object, so a
job that needs several of them composes one plan and Spark reuses the shared
exchanges it can.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from urbanheat.operators import composites, ingest, monthly, pixels, summaries
from urbanheat.session import ensure_checkpoint_dir, new_run_dir
from urbanheat.sources.results import write_parquet
from urbanheat.sources.tables import read_table


class Study:
    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    @classmethod
    def of_deliveries(cls, spark: SparkSession, lst: DataFrame, ndvi: DataFrame) -> "Study":
        """A study of statistics deliveries read elsewhere, without areas and rasters."""
        study = cls(spark, "")
        study.lst_landing, study.ndvi_landing = lst, ndvi
        return study

    def store_current(self, *names: str) -> "Study":
        """Write current-composite tables (``lst_current``, ``ndvi_current``) to the
        shared folder and go on from there, for jobs that read them more than once:
        the landing tables are then scanned and shuffled only once."""
        folder = new_run_dir(self.spark, "current_composites")
        for name in names or ("lst_current", "ndvi_current"):
            write_parquet(getattr(self, name), f"{folder}/{name}")
            setattr(self, name, self.spark.read.parquet(f"{folder}/{name}"))
        return self

    # Inputs -----------------------------------------------------------------
    @cached_property
    def lst_landing(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "lst_stats")

    @cached_property
    def ndvi_landing(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "ndvi_stats")

    @cached_property
    def areas(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "areas")

    @cached_property
    def grids(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "raster_grids")

    @cached_property
    def cells(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "raster_cells")

    @cached_property
    def later_cells(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "later_raster_cells")

    @cached_property
    def heat_cells(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "heat_cells")

    @cached_property
    def stations(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "stations")

    # Statistics ---------------------------------------------------------------
    @cached_property
    def lst_current(self) -> DataFrame:
        return composites.current_composites(self.lst_landing)

    @cached_property
    def ndvi_current(self) -> DataFrame:
        return composites.current_composites(self.ndvi_landing)

    @cached_property
    def clean_lst(self) -> DataFrame:
        return ingest.clean_lst(self.lst_current)

    @cached_property
    def clean_ndvi(self) -> DataFrame:
        return ingest.clean_ndvi(self.ndvi_current)

    @cached_property
    def lst_monthly(self) -> DataFrame:
        return monthly.monthly_lst(self.clean_lst)

    @cached_property
    def ndvi_monthly(self) -> DataFrame:
        return monthly.monthly_ndvi(self.clean_ndvi)

    # Pixels -------------------------------------------------------------------
    @cached_property
    def pixels(self) -> DataFrame:
        return pixels.built_up_pixels(self.cells, self.grids, self.areas)

    @cached_property
    def source_pixels(self) -> DataFrame:
        return pixels.source_pixels(self.cells, self.grids, self.areas)

    @cached_property
    def coverage(self) -> DataFrame:
        return pixels.urban_coverage(self.pixels, self.areas)

    # Monthly table and its summaries -------------------------------------------
    @cached_property
    def monthly_core(self) -> DataFrame:
        """The zoned monthly table without coverage (all summaries need only this)."""
        return monthly.monthly_table(self.lst_monthly, self.ndvi_monthly)

    @cached_property
    def monthly(self) -> DataFrame:
        return monthly.monthly_table(self.lst_monthly, self.ndvi_monthly, self.coverage)

    @cached_property
    def yearly(self) -> DataFrame:
        return summaries.yearly_trend(self.monthly_core)

    @cached_property
    def seasonal(self) -> DataFrame:
        return summaries.seasonal_summary(self.monthly_core)

    def materialize(self) -> "Study":
        """Checkpoint the monthly table and coverage to the shared folder, for
        jobs that branch on them many times (one row per area-month or area,
        so this is small next to the inputs), and cut their lineage."""
        ensure_checkpoint_dir(self.spark)
        self.__dict__["monthly_core"] = self.monthly_core.checkpoint()
        self.__dict__["coverage"] = self.coverage.checkpoint()
        self.__dict__["monthly"] = monthly.monthly_table(self.lst_monthly, self.ndvi_monthly, self.coverage)
        for name in ("yearly", "seasonal"):
            self.__dict__.pop(name, None)
        return self
