"""Jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables as Parquet (``lst_stats``, ``ndvi_stats``,
``areas``, ``raster_grids``, ``raster_cells``; some jobs also read
``later_raster_cells``, ``heat_cells`` or ``stations``). Jobs whose purpose includes
persisting a table (current composites, clean records and their quarantine,
the monthly table, the pixel table) write it to a fresh folder under the
session's shared checkpoint folder and return the table read back. Those that
keep state take a ``root``: a later run on the same root continues from it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanheat.operators import (
    change,
    forecast,
    heat_cells,
    heat_index,
    hot_spots,
    ingest,
    kpis,
    monthly,
    pairing,
    pixels,
    quality,
    raster,
    restatements,
    series,
    stations,
    statistics,
    summaries,
    urban_form,
)
from urbanheat.operators.composites import CompositeStore
from urbanheat.plans import incremental, report
from urbanheat.plans.study import Study
from urbanheat.session import ensure_checkpoint_dir, new_run_dir
from urbanheat.sources.results import write_parquet, write_pixels, write_stats_csv
from urbanheat.streaming import deliveries, heatwaves

# ---------------------------------------------------------------------------
# Landing, current composites and ingest


def current_lst_composites(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Upsert all LST deliveries into a persisted current-composite table."""
    ensure_checkpoint_dir(spark)
    store = CompositeStore(spark, root or new_run_dir(spark, "current_lst_composites"))
    store.merge(Study(spark, data_dir).lst_landing)
    return store.current()


def current_ndvi_composites(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Upsert all NDVI deliveries into a persisted current-composite table."""
    ensure_checkpoint_dir(spark)
    store = CompositeStore(spark, root or new_run_dir(spark, "current_ndvi_composites"))
    store.merge(Study(spark, data_dir).ndvi_landing)
    return store.current()


def _write_ingest(spark, current: DataFrame, clean: DataFrame, measures, source: str, job: str) -> DataFrame:
    run = new_run_dir(spark, job)
    write_parquet(ingest.quarantine_records(current, measures, source), f"{run}/quarantine")
    write_parquet(clean, f"{run}/clean")
    return spark.read.parquet(f"{run}/clean")


def ingest_lst_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean Celsius day/night records; invalid current records quarantined."""
    s = Study(spark, data_dir).store_current("lst_current")
    return _write_ingest(spark, s.lst_current, s.clean_lst, ingest.LST_MEASURES, "lst", "ingest_lst_stats")


def ingest_ndvi_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean 32-bit NDVI records; invalid current records quarantined."""
    s = Study(spark, data_dir).store_current("ndvi_current")
    return _write_ingest(spark, s.ndvi_current, s.clean_ndvi, ingest.NDVI_MEASURES, "ndvi", "ingest_ndvi_stats")


def stats_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current records of both statistics tables that fail validation."""
    s = Study(spark, data_dir)
    cols = ["source", "aid", "dataset", "date", "file_name", "received_at", "reason"]
    lst = ingest.quarantine_records(s.lst_current, ingest.LST_MEASURES, "lst").select(*cols)
    ndvi = ingest.quarantine_records(s.ndvi_current, ingest.NDVI_MEASURES, "ndvi").select(*cols)
    return lst.unionByName(ndvi)


def ingest_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows per (source, aid, reason) they were kept or lost for."""
    s = Study(spark, data_dir)
    lst = quality.ingest_quality(s.lst_landing, "lst", s.areas, ingest.LST_MEASURES, band_filter=True)
    ndvi = quality.ingest_quality(s.ndvi_landing, "ndvi", s.areas, ingest.NDVI_MEASURES, band_filter=False)
    return lst.unionByName(ndvi)


# ---------------------------------------------------------------------------
# Monthly table


def monthly_day_lst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly means of daytime temperature and of per-record minima and maxima, per area."""
    return monthly.monthly_day_lst(Study(spark, data_dir).clean_lst)


def monthly_night_lst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean of night-time temperature per area."""
    return monthly.monthly_night_lst(Study(spark, data_dir).clean_lst)


def monthly_ndvi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly means of NDVI and of per-composite minima and maxima, per area."""
    return Study(spark, data_dir).ndvi_monthly


def monthly_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: the zoned monthly table of every area with its urban coverage.

    Quarantines invalid current records of both statistics tables and writes
    the monthly table ordered by aid, year and month.
    """
    s = Study(spark, data_dir).store_current()
    run = new_run_dir(spark, "monthly_analysis")
    write_parquet(_quarantine(s), f"{run}/quarantine", ("source",))
    write_parquet(s.monthly.orderBy("aid", "year", "month"), f"{run}/monthly")
    return spark.read.parquet(f"{run}/monthly")


def _quarantine(s: Study) -> DataFrame:
    """Invalid current records of both statistics tables, as one table."""
    lst = ingest.quarantine_records(s.lst_current, ingest.LST_MEASURES, "lst")
    return lst.unionByName(ingest.quarantine_records(s.ndvi_current, ingest.NDVI_MEASURES, "ndvi"))


def monthly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area, monthly rows lacking a night temperature or NDVI, and the period covered."""
    return summaries.monthly_gaps(Study(spark, data_dir).monthly_core)


def seasonal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean day and night temperature and NDVI per season, all years pooled, per area."""
    return Study(spark, data_dir).seasonal


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean day and night temperature and NDVI per calendar year, per area."""
    return Study(spark, data_dir).yearly


def zone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean day and night temperature and NDVI per vegetation zone, per area."""
    return summaries.zone_summary(Study(spark, data_dir).monthly_core)


def distinct_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vegetation zones occurring in each area's record, with month counts."""
    return summaries.distinct_zones(Study(spark, data_dir).monthly_core)


def top_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten hottest months of each area, ranked (earlier month first on ties)."""
    return summaries.top_hotspots(Study(spark, data_dir).monthly_core)


def hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area and year, hottest-ten months in that year and how many reach 30 °C."""
    return summaries.hotspot_clusters(summaries.top_hotspots(Study(spark, data_dir).monthly_core))


def hot_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months at or above 30 °C, flagged when NDVI is below the 0.4 guide."""
    return summaries.hot_months(Study(spark, data_dir).monthly_core)


def period_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month start, yyyy-MM key and English labels for every monthly row."""
    return summaries.period_labels(Study(spark, data_dir).monthly_core)


def filter_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly rows of the chosen years (2020-2022 by default), as a year selector does."""
    return summaries.filter_years(Study(spark, data_dir).yearly)


def study_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area, the period covered and headline day temperature and NDVI statistics."""
    return summaries.study_overview(Study(spark, data_dir).monthly_core)


def regional_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Across all areas, monthly mean day temperature and NDVI and High Urban areas."""
    return summaries.regional_monthly_means(Study(spark, data_dir).monthly_core)


# ---------------------------------------------------------------------------
# Statistics and heat-island index


def temp_ndvi_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area, least-squares line of day temperature on NDVI over complete months."""
    return statistics.temp_ndvi_regression(Study(spark, data_dir).monthly_core)


def temp_ndvi_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-area temperature-on-NDVI line at each complete month, with residuals."""
    m = Study(spark, data_dir).monthly_core
    return statistics.temp_ndvi_fitted(m, statistics.temp_ndvi_regression(m))


def temp_ndvi_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area, Pearson correlation of day temperature and NDVI (null when degenerate)."""
    return statistics.temp_ndvi_correlation(Study(spark, data_dir).monthly_core)


def extreme_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hottest and coolest month of each area as whole monthly rows."""
    return statistics.extreme_months(Study(spark, data_dir).monthly_core)


def heat_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year × month matrix of day temperature per area, always twelve month columns."""
    return statistics.heat_calendar(Study(spark, data_dir).monthly_core)


def diurnal_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area and year, yearly mean day minus night temperature."""
    return statistics.diurnal_range(Study(spark, data_dir).yearly)


def endpoint_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area, first-to-last-year change in day temperature, NDVI and day-night spread."""
    return statistics.endpoint_change(Study(spark, data_dir).yearly)


def extreme_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area, hottest and coolest season and the years of lowest NDVI and night temperature."""
    s = Study(spark, data_dir)
    return statistics.extreme_groups(s.seasonal, s.yearly)


def day_temp_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area, least-squares trend of yearly day temperature and NDVI, per year."""
    return statistics.day_temp_trend(Study(spark, data_dir).yearly)


def day_temp_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area, approximate median and 90th percentile of daytime records."""
    return statistics.day_temp_percentiles_approx(Study(spark, data_dir).clean_lst)


def station_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area and band, how far satellite temperatures lie from weather stations' air temperatures."""
    s = Study(spark, data_dir)
    return stations.station_validation(s.clean_lst, s.stations)


def ndvi_at_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every temperature record with the area's vegetation record nearest in date."""
    s = Study(spark, data_dir)
    return pairing.nearest_ndvi(s.clean_lst, s.clean_ndvi)


def monthly_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """A monthly record per area without gaps: missing measures are interpolated."""
    s = Study(spark, data_dir)
    return series.gap_filled(s.lst_monthly, s.ndvi_monthly)


def day_temp_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's monthly day temperature split into trend, season and remainder."""
    s = Study(spark, data_dir)
    return series.decomposition(series.gap_filled(s.lst_monthly, s.ndvi_monthly))


def day_temp_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which an area's temperature level shifted for good, apart from season and noise."""
    return series.level_breaks(day_temp_decomposition(spark, data_dir))


def report_restatements(spark: SparkSession, data_dir: str, published_at: str = "2024-01-01 00:00:00") -> DataFrame:
    """Monthly figures published at a given time (UTC) that later deliveries have changed."""
    now = Study(spark, data_dir)
    known = F.col("received_at") < F.to_timestamp(F.lit(f"{published_at} UTC"))
    then = Study.of_deliveries(spark, now.lst_landing.where(known), now.ndvi_landing.where(known))
    return restatements.restatements(then.monthly_core, now.monthly_core, published_at)


def zone_report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone summary under the headings that readers of the report see."""
    return kpis.display_columns(summaries.zone_summary(Study(spark, data_dir).monthly_core), kpis.ZONE_HEADINGS)


def day_temp_forecast(spark: SparkSession, data_dir: str, year: int = 2024, out_dir: str | None = None) -> DataFrame:
    """Day temperatures of ``year`` predicted from earlier years, next to the usual value.

    The forecast and the mean absolute errors of both (``errors``) are written to
    ``out_dir`` (a fresh folder under the shared checkpoint folder when not given)."""
    run = (out_dir or new_run_dir(spark, "day_temp_forecast")).rstrip("/")
    ensure_checkpoint_dir(spark)
    write_parquet(forecast.day_temp_forecast(Study(spark, data_dir).monthly_core.checkpoint(), year), f"{run}/forecast")
    predicted = spark.read.parquet(f"{run}/forecast")
    write_parquet(forecast.mean_errors(predicted), f"{run}/errors")
    return predicted


def uhi_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat-island index per area: low-vegetation minus vegetated months' mean day temperature."""
    return heat_index.uhi_index(Study(spark, data_dir).monthly_core)


def night_uhi_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat-island index per area from night temperatures."""
    return heat_index.night_uhi_index(Study(spark, data_dir).monthly_core)


def monthly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's day temperature and NDVI against the area's calendar-month mean."""
    return summaries.monthly_anomalies(Study(spark, data_dir).monthly_core)


def zone_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months whose vegetation zone differs from the area's previous recorded month."""
    return summaries.zone_transitions(Study(spark, data_dir).monthly_core)


def zone_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area and zone, runs of consecutive months in that zone and the longest run."""
    return summaries.zone_persistence(Study(spark, data_dir).monthly_core)


def uhi_index_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat-island index per area and calendar year."""
    return heat_index.uhi_index_by_year(Study(spark, data_dir).monthly_core)


def uhi_index_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat-island index per area and season, all years pooled."""
    return heat_index.uhi_index_by_season(Study(spark, data_dir).monthly_core)


def area_uhi_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """All areas ranked by heat-island index, strongest first."""
    s = Study(spark, data_dir)
    return heat_index.area_uhi_ranking(heat_index.uhi_index(s.monthly_core), s.areas)


def vegetation_loss_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """All areas ranked by relative NDVI loss between their first and last year."""
    s = Study(spark, data_dir)
    return heat_index.vegetation_loss_ranking(statistics.endpoint_change(s.yearly), s.areas)


def coverage_vs_heat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Across areas, correlation and line of mean day temperature on urban cover."""
    s = Study(spark, data_dir)
    return statistics.coverage_vs_heat(s.coverage, summaries.study_overview(s.monthly_core))


def _headline(s: Study) -> DataFrame:
    m = s.monthly_core
    return kpis.headline_kpis(
        m,
        statistics.extreme_months(m),
        heat_index.uhi_index(m),
        s.coverage,
        summaries.study_overview(m),
        statistics.extreme_groups(s.seasonal, s.yearly),
        statistics.endpoint_change(s.yearly),
    )


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """One dashboard row per area: peak month, index, urban cover, NDVI, hottest season, change."""
    return _headline(Study(spark, data_dir).materialize())


def formatted_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report text of each area's headline figures, with units and thousands separators."""
    s = Study(spark, data_dir).materialize()
    return kpis.formatted_kpis(_headline(s), s.coverage)


# ---------------------------------------------------------------------------
# Rasters and pixels


def pixel_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected and geographic centre of every delivered raster cell."""
    s = Study(spark, data_dir)
    return raster.pixel_centres(s.cells, s.grids)


def target_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tile, the lon/lat grid that covers it, as the resampling target."""
    return raster.target_grid(Study(spark, data_dir).grids)


def reproject_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tile resampled onto its lon/lat grid by the source cell under each centre."""
    s = Study(spark, data_dir)
    return raster.reproject_nearest(s.cells, s.grids)


def source_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classified built-up pixels of every area straight from source cell centres."""
    return Study(spark, data_dir).source_pixels


def built_up_pixels(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Resampled pixel table per area, written for later runs, with a report
    of cropped and valid target cells per area; both go to ``out_dir`` (a fresh
    folder under the shared checkpoint folder when not given)."""
    s = Study(spark, data_dir)
    run = (out_dir or new_run_dir(spark, "built_up_pixels")).rstrip("/")
    cropped = raster.target_pixels_in_areas(s.cells, s.grids, s.areas, keep_invalid=True)
    cropped = cropped.persist(StorageLevel.DISK_ONLY)  # feeds both the report and the table
    report = cropped.groupBy("aid").agg(
        F.count(F.lit(1)).alias("rows_cropped"), F.count(F.when(F.col("valid"), F.lit(1))).alias("rows_valid")
    )
    write_parquet(report, f"{run}/report")
    table = pixels.classify_pixels(cropped.where(F.col("valid"))).select(
        "aid", "raster_id", "trow", "tcol", *pixels.PIXEL_COLUMNS
    )
    write_pixels(table, f"{run}/pixels")
    cropped.unpersist()
    return spark.read.parquet(f"{run}/pixels")


def urban_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area and built-up class, pixel count and mean built-up surface."""
    return pixels.urban_structure(Study(spark, data_dir).pixels)


def urban_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area, the share of pixels carrying any built-up surface."""
    return Study(spark, data_dir).coverage


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area, pixel count of each of the four built-up classes, empty classes as 0."""
    s = Study(spark, data_dir)
    return pixels.class_counts(s.pixels, s.areas)


def class_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area, each built-up class's percentage of the area's pixels."""
    return pixels.class_share(pixels.urban_structure(Study(spark, data_dir).pixels))


def preview_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten pixels of each area in map reading order."""
    return pixels.preview_pixels(Study(spark, data_dir).pixels)


def tile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tile, delivered, repeated, missing, no-data and built cells and built area."""
    s = Study(spark, data_dir)
    return raster.tile_summary(s.cells, s.grids)


def distinct_cells_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tile, approximate distinct delivered and built cells (HyperLogLog)."""
    s = Study(spark, data_dir)
    return raster.distinct_cells_approx(s.cells, s.grids)


def area_built_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area, built-up surface in km² from source cells and its mean per cell."""
    s = Study(spark, data_dir)
    return pixels.area_built_area(s.source_pixels, s.areas)


def built_up_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area, approximate quartiles and 90th percentile of built-up surface."""
    return pixels.built_up_quantiles_approx(Study(spark, data_dir).pixels)


def coverage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area, change of urban coverage between two releases of the built-up raster."""
    s = Study(spark, data_dir)
    return change.coverage_trend(s.cells, s.later_cells, s.grids, s.areas)


def built_up_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area, pixels that went from one built-up class to another and the surface gained."""
    s = Study(spark, data_dir)
    return change.built_up_transitions(s.cells, s.later_cells, s.grids, s.areas)


def pixel_heat_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area and built-up class, mean day temperature of its pixels from temperature rasters."""
    s = Study(spark, data_dir)
    return heat_cells.pixel_heat(s.heat_cells, s.cells, s.grids, s.areas)


def heat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 1 km cell of each area: temperatures, departure from the area's mean, built-up share."""
    s = Study(spark, data_dir)
    return heat_cells.heat_map(s.heat_cells, s.cells, s.grids, s.areas)


def sharpened_day_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day temperature at 100 m: each 1 km cell's temperature spread over its ground by built-up surface."""
    s = Study(spark, data_dir)
    return heat_cells.sharpened_day_temp(s.heat_cells, s.cells, s.grids, s.areas)


def built_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Built-up share of the ground around every raster cell."""
    s = Study(spark, data_dir)
    return urban_form.built_density(s.cells, s.grids)


def built_up_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Built-up share of every square of a web map, from the whole world to city blocks."""
    s = Study(spark, data_dir)
    return urban_form.built_up_pyramid(s.cells, s.grids)


def heat_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells whose surroundings are hotter than chance explains, with false alarms held to 5%."""
    s = Study(spark, data_dir)
    return hot_spots.heat_significance(s.heat_cells, s.areas)


def raster_statistics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Area statistics made from temperature rasters, for areas without a statistics download.

    They are written to ``out_dir`` (a fresh folder under the shared checkpoint folder
    when not given), as Parquet and as a CSV export that the report run reads."""
    run = (out_dir or new_run_dir(spark, "raster_statistics")).rstrip("/")
    s = Study(spark, data_dir)
    write_parquet(heat_cells.raster_statistics(s.heat_cells, s.areas), f"{run}/statistics")
    stats = spark.read.parquet(f"{run}/statistics")
    write_stats_csv(stats, f"{run}/csv")
    return stats


def heat_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected patches of ground at or above 30 °C per area and composite."""
    s = Study(spark, data_dir)
    return heat_cells.heat_patches(s.heat_cells, s.areas)


def area_catalog_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registered area, whether it has usable temperature, NDVI and raster data."""
    s = Study(spark, data_dir)
    return quality.area_catalog_status(s.areas, s.clean_lst, s.clean_ndvi, s.pixels)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts at each stage of the run, for the run log."""
    s = Study(spark, data_dir)
    return quality.row_counts(s.lst_landing, s.ndvi_landing, s.cells, s.pixels)


# ---------------------------------------------------------------------------
# Report runs


def export_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all result files to a fresh folder; returns (table, rows)."""
    return report.export_report(spark, data_dir)


def export_report_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    """The older four-folder report run; returns (table, rows)."""
    return report.export_report_v1(spark, data_dir)


def reload_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report, read its files back typed; (table, rows, columns)."""
    return report.reload_results_job(spark, data_dir)


# ---------------------------------------------------------------------------
# Incremental maintenance

DEFAULT_CUTOFF = "2022-07-01T00:00:00Z"


def monthly_incremental_merge(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, root: str | None = None
) -> DataFrame:
    """Build the monthly table from deliveries before ``cutoff``, then merge the
    rest as a second batch; a rerun on the same ``root`` resumes after the last
    committed batch. The result equals ``monthly_analysis`` for any cutoff."""
    s = Study(spark, data_dir)
    root = root or new_run_dir(spark, "monthly_incremental_merge")
    ensure_checkpoint_dir(spark)
    keeper = incremental.MonthlyMaintainer(spark, root, coverage=s.coverage.checkpoint())
    lst_before, lst_after = incremental.split_at(s.lst_landing, cutoff)
    ndvi_before, ndvi_after = incremental.split_at(s.ndvi_landing, cutoff)
    keeper.apply_batches([("batch-0001", lst_before, ndvi_before), ("batch-0002", lst_after, ndvi_after)])
    return keeper.monthly()


# ---------------------------------------------------------------------------
# Streams of deliveries


def monthly_from_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Maintain the monthly table from both statistics tables read as streams."""
    s = Study(spark, data_dir)
    ensure_checkpoint_dir(spark)
    root = root or new_run_dir(spark, "monthly_from_stream")
    keeper = deliveries.maintain_monthly(
        spark,
        deliveries.table_files(data_dir, "lst_stats"),
        deliveries.table_files(data_dir, "ndvi_stats"),
        root,
        coverage=s.coverage.checkpoint(),
    )
    return keeper.monthly()


def hotspots_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Keep each area's ten hottest months current from the statistics streams."""
    root = root or new_run_dir(spark, "hotspots_stream")
    keeper = deliveries.maintain_monthly(
        spark, deliveries.table_files(data_dir, "lst_stats"), deliveries.table_files(data_dir, "ndvi_stats"), root, hotspots=True
    )
    return keeper.top_hotspots()


def late_composites_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Closed monthly day means from the LST stream; late records set aside."""
    root = root or new_run_dir(spark, "late_composites_stream")
    keeper = deliveries.late_composites(spark, deliveries.table_files(data_dir, "lst_stats"), root)
    return keeper.closed_means()


def heatwave_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Runs of three or more hot days at a weather station, from its readings as a stream."""
    root = (root or new_run_dir(spark, "heatwave_stream")).rstrip("/")
    return heatwaves.heat_waves(heatwaves.keep_hot_days(spark, deliveries.table_files(data_dir, "stations"), root))
