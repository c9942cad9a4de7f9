"""Surface temperature rasters delivered as cells, on the ground of areas and pixels.

All readings share one worldwide lattice of 1/128 degree: cell (row, col) covers
longitudes from -180 + col/128 and latitudes down from 90 - row/128. Scaling by
128 is exact in binary, so a point finds its cell by integer arithmetic alone.
Readings, built-up cells and areas then meet in equi-joins on (row, col).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanheat.functions.classify import HOT_THRESHOLD_C, classify_built_up
from urbanheat.functions.numeric import round_half_even
from urbanheat.operators.components import connected_components
from urbanheat.operators.ingest import DAY_BAND, KELVIN_OFFSET, NIGHT_BAND
from urbanheat.operators.raster import (
    boxed_areas,
    cells_around_areas,
    deal_cells,
    explode_columns,
    in_box,
    parallelism,
    source_pixels_in_areas,
    valid_centres,
)
from urbanheat.session import ensure_checkpoint_dir

PER_DEGREE = 128
COLUMNS = 360 * PER_DEGREE
ROWS = 180 * PER_DEGREE
CELL = ("row", "col")
#: Rows and columns of cells in a block; the globe has 360 by 720 blocks.
BLOCK = 64
#: Readings for one task after a shuffle; more readings make more tasks, not larger ones.
TASK_READINGS = 500_000


def lattice_cell(lon: Column, lat: Column) -> list[Column]:
    """``row`` and ``col`` of the cell that covers a point; its north and west edges belong to it."""
    row = F.lit(ROWS // 2) - F.ceil(lat * PER_DEGREE)
    col = F.floor(lon * PER_DEGREE) + F.lit(COLUMNS // 2)
    return [row.cast("int").alias("row"), col.cast("int").alias("col")]


def centre_lon(col: Column) -> Column:
    return (col + F.lit(0.5)) / PER_DEGREE - 180


def centre_lat(row: Column) -> Column:
    return F.lit(90) - (row + F.lit(0.5)) / PER_DEGREE


def _cell_ranges(areas: DataFrame) -> DataFrame:
    """Areas with the rows ``_r0`` to ``_r1`` and columns ``_c0`` to ``_c1`` of the
    cells under their box, with one cell of margin."""

    def clip(c: Column, last: int) -> Column:
        return F.least(F.greatest(c, F.lit(0)), F.lit(last)).cast("int")

    top, left = lattice_cell(F.col("a_lon_min"), F.col("a_lat_max"))
    bottom, right = lattice_cell(F.col("a_lon_max"), F.col("a_lat_min"))
    return boxed_areas(areas).select(
        "*",
        clip(top - 1, ROWS - 1).alias("_r0"),
        clip(bottom + 1, ROWS - 1).alias("_r1"),
        clip(left - 1, COLUMNS - 1).alias("_c0"),
        clip(right + 1, COLUMNS - 1).alias("_c1"),
    )


def cells_in_areas(areas: DataFrame) -> DataFrame:
    """(aid, row, col) of every lattice cell whose centre lies in the area's box."""
    every = explode_columns(explode_columns(_cell_ranges(areas), "_r0", "_r1", "row"), "_c0", "_c1", "col")
    return every.where(in_box(centre_lon(F.col("col")), centre_lat(F.col("row")))).select("aid", *CELL)


def near_areas(df: DataFrame, areas: DataFrame) -> DataFrame:
    """Rows of ``df`` whose lattice cell lies in a block that an area's box touches.

    There are at most 259,200 blocks, however many areas, so they are copied to
    every task and ground without areas is dropped before any shuffle."""
    ends = ("_r0", "_r1", "_c0", "_c1")
    touched = _cell_ranges(areas).select(*(F.floor(F.col(c) / BLOCK).cast("int").alias(c) for c in ends)).distinct()
    blocks = explode_columns(explode_columns(touched, "_r0", "_r1", "_row"), "_c0", "_c1", "_col").select("_row", "_col")
    row, col = (F.floor(F.col(c) / BLOCK).cast("int") for c in CELL)
    here = (row == F.col("_row")) & (col == F.col("_col"))
    return df.join(F.broadcast(blocks.distinct()), here, "left_semi")


def task_count(heat_cells: DataFrame) -> int:
    """Tasks to deal readings to, so that the memory of one does not grow with their number."""
    return max(parallelism(heat_cells), math.ceil(heat_cells.count() / TASK_READINGS))


def finite_readings(heat_cells: DataFrame, areas: DataFrame) -> DataFrame:
    """Readings near areas with a finite ``kelvin`` (double), repeated rows once.

    Rows are dealt out by cell, so that the means per cell need no further shuffle."""
    kelvin = F.col("kelvin").cast("double")
    finite = near_areas(heat_cells, areas).where(F.abs(kelvin) < float("inf"))
    finite = finite.select("granule", "dataset", "date", *CELL, kelvin.alias("kelvin"))
    return finite.repartition(task_count(heat_cells), *CELL).distinct()


def clean_readings(heat_cells: DataFrame, areas: DataFrame, *bands: str) -> DataFrame:
    """Finite readings of ``bands`` near areas in Celsius (``temp``), repeated rows once."""
    once = finite_readings(heat_cells.where(F.col("dataset").isin(*bands)), areas)
    return once.select("dataset", "date", *CELL, F.round(F.col("kelvin") - KELVIN_OFFSET, 2).alias("temp"))


def pixel_heat(heat_cells: DataFrame, cells: DataFrame, grids: DataFrame, areas: DataFrame) -> DataFrame:
    """Per area and built-up class, its pixels, those with a day reading above
    them, and their mean day temperature.

    Pixels are counted per class and lattice cell before they meet the
    temperatures: about a hundred of them lie in one cell."""
    px = source_pixels_in_areas(cells, grids, areas)
    built = classify_built_up(round_half_even(F.col("value").cast("double"), 2))
    counted = px.groupBy("aid", built.alias("urban_class"), *lattice_cell(F.col("lon"), F.col("lat"))).agg(
        F.count("*").alias("n")
    )
    temps = clean_readings(heat_cells, areas, DAY_BAND).groupBy(*CELL).agg(F.avg("temp").alias("temp"))
    with_temp = F.sum(F.when(F.col("temp").isNotNull(), F.col("n")).otherwise(0))
    return (
        counted.join(temps, list(CELL), "left")
        .groupBy("aid", "urban_class")
        .agg(
            F.sum("n").alias("pixels"),
            with_temp.alias("pixels_with_temp"),
            F.try_divide(F.sum(F.col("temp") * F.col("n")), with_temp).alias("avg_day_temp_C"),
        )
    )


def built_ground(cells: DataFrame, grids: DataFrame, areas: DataFrame, *by: str) -> DataFrame:
    """Valid raster cells near areas, each once: the lattice cell that holds their
    centre (``row``, ``col``), their own place (``raster_id``, ``raster_row``,
    ``raster_col``) and the built-up ``share`` of their ground. They are dealt out
    to tasks by the columns ``by``."""
    placed = valid_centres(cells_around_areas(cells, grids, areas, 1 / PER_DEGREE), grids).select(
        *lattice_cell(F.col("lon"), F.col("lat")),
        "raster_id",
        F.col("row").alias("raster_row"),
        F.col("col").alias("raster_col"),
        "share",
    )
    return deal_cells(placed, cells, *by).distinct()


def area_temperatures(heat_cells: DataFrame, areas: DataFrame) -> DataFrame:
    """Per area and lattice cell with a day reading, the mean day and night temperature."""
    day, night = (F.avg(F.when(F.col("dataset") == band, F.col("temp"))) for band in (DAY_BAND, NIGHT_BAND))
    temps = clean_readings(heat_cells, areas, DAY_BAND, NIGHT_BAND).groupBy(*CELL)
    temps = temps.agg(day.alias("day_temp_C"), night.alias("night_temp_C")).where("day_temp_C IS NOT NULL")
    return temps.join(cells_in_areas(areas), list(CELL))


def heat_map(heat_cells: DataFrame, cells: DataFrame, grids: DataFrame, areas: DataFrame) -> DataFrame:
    """Every lattice cell of each area with a day reading: its mean day and night
    temperature, departure from the area's mean, and built-up share."""
    ground = built_ground(cells, grids, areas, "raster_id", "raster_row")
    shares = ground.groupBy(*CELL).agg(F.avg("share").alias("built_share"))
    here = area_temperatures(heat_cells, areas).join(shares, list(CELL), "left")
    means = here.groupBy("aid").agg(F.avg("day_temp_C").alias("area_mean"))
    return here.join(means, "aid").select(
        "aid",
        *CELL,
        centre_lon(F.col("col")).alias("lon"),
        centre_lat(F.col("row")).alias("lat"),
        "day_temp_C",
        "night_temp_C",
        (F.col("day_temp_C") - F.col("area_mean")).alias("day_anomaly_C"),
        "built_share",
    )


def sharpened_day_temp(heat_cells: DataFrame, cells: DataFrame, grids: DataFrame, areas: DataFrame) -> DataFrame:
    """Day temperature of every raster cell: that of its lattice cell, shifted by how
    much more or less built-up its own ground is.

    The shift per share of built ground is one slope for all areas, fitted on the
    departures from each area's means. A lattice cell keeps its mean temperature."""
    ensure_checkpoint_dir(areas.sparkSession)
    coarse = heat_map(heat_cells, cells, grids, areas).where("built_share IS NOT NULL")
    coarse = coarse.select("aid", *CELL, "day_temp_C", "built_share").checkpoint()
    fits = coarse.groupBy("aid").agg(
        F.regr_sxy("day_temp_C", "built_share").alias("sxy"), F.regr_sxx("day_temp_C", "built_share").alias("sxx")
    )
    slope = fits.agg(F.coalesce(F.try_divide(F.sum("sxy"), F.sum("sxx")), F.lit(0.0))).scalar()
    return (
        built_ground(cells, grids, areas, *CELL)
        .join(coarse, list(CELL))
        .select(
            "aid",
            "raster_id",
            F.col("raster_row").alias("row"),
            F.col("raster_col").alias("col"),
            F.col("row").alias("heat_row"),
            F.col("col").alias("heat_col"),
            "day_temp_C",
            (F.col("day_temp_C") + slope * (F.col("share") - F.col("built_share"))).alias("sharp_temp_C"),
        )
    )


def raster_statistics(heat_cells: DataFrame, areas: DataFrame) -> DataFrame:
    """Statistics in kelvin of each area's cells per dataset and date, as a statistics
    download holds them: moments, quartiles between the nearest two values, and the
    outermost values within one and a half quartile ranges of the quartiles.

    Quartiles are exact, so the cells under one box and date meet in one task."""
    values = finite_readings(heat_cells, areas).groupBy("dataset", "date", *CELL).agg(F.avg("kelvin").alias("v"))
    group = ("aid", "dataset", "date")
    quartiles = F.percentile("v", F.array(*map(F.lit, (0.25, 0.5, 0.75)))).over(Window.partitionBy(*group))
    values = values.join(cells_in_areas(areas), list(CELL)).select(*group, "v").repartition(task_count(heat_cells), *group)
    values = values.select(*group, "v", quartiles.alias("q"))
    lower, median, upper = (F.col("q")[i] for i in range(3))
    reach = (upper - lower) * 1.5
    return values.groupBy(*group).agg(
        F.count("*").alias("count"),
        F.min("v").alias("minimum"),
        F.max("v").alias("maximum"),
        F.avg("v").alias("mean"),
        F.stddev_pop("v").alias("standard_deviation"),
        F.var_pop("v").alias("variance"),
        F.max(upper).alias("upper_quartile"),
        F.max(F.when(F.col("v") <= upper + reach, F.col("v"))).alias("upper_1_5_iqr"),
        F.max(median).alias("median"),
        F.min(F.when(F.col("v") >= lower - reach, F.col("v"))).alias("lower_1_5_iqr"),
        F.max(lower).alias("lower_quartile"),
    )


def heat_patches(heat_cells: DataFrame, areas: DataFrame, threshold: float = HOT_THRESHOLD_C) -> DataFrame:
    """Connected patches of cells at or above ``threshold`` per area and date:
    first cell, size, peak temperature and centre. Neighbours share an edge.

    Hot cells side by side in a row form a run, known by its first cell. Runs
    that touch a run of the row above are linked, and linked runs are one patch,
    so the graph is far smaller than the cells."""
    ensure_checkpoint_dir(areas.sparkSession)
    hot = clean_readings(heat_cells, areas, DAY_BAND).where(F.col("temp") >= threshold)
    hot = hot.groupBy("date", *CELL).agg(F.max("temp").alias("temp")).join(cells_in_areas(areas), list(CELL))
    patch = ("aid", "date")
    along = Window.partitionBy(*patch, "row").orderBy("col")
    hot = hot.withColumn("gap", F.col("col") - F.row_number().over(along))
    first = F.min("col").over(Window.partitionBy(*patch, "row", "gap"))
    hot = hot.withColumn("run", F.col("row").cast("long") * COLUMNS + first)
    down = Window.partitionBy(*patch, "col").orderBy("row")
    above = F.when(F.lag("row").over(down) == F.col("row") - 1, F.lag("run").over(down))
    hot = hot.select(*patch, *CELL, "temp", "run", above.alias("above")).checkpoint()
    roots = connected_components(hot.select(*patch, F.col("run").alias("a"), F.col("above").alias("b")), patch)
    runs = hot.groupBy(*patch, "run").agg(
        F.count("*").alias("n"), F.max("temp").alias("peak"), F.sum("row").alias("rows"), F.sum("col").alias("cols")
    )
    joined = runs.join(roots.withColumnRenamed("node", "run"), [*patch, "run"], "left")
    found = joined.groupBy(*patch, F.coalesce("root", "run").alias("start")).agg(
        F.sum("n").alias("cells"), F.max("peak").alias("peak"), F.sum("rows").alias("rows"), F.sum("cols").alias("cols")
    )
    return found.select(
        *patch,
        F.floor(F.col("start") / COLUMNS).cast("int").alias("patch_row"),
        (F.col("start") % COLUMNS).cast("int").alias("patch_col"),
        "cells",
        F.col("peak").alias("peak_temp_C"),
        centre_lon(F.col("cols") / F.col("cells")).alias("centre_lon"),
        centre_lat(F.col("rows") / F.col("cells")).alias("centre_lat"),
    )
