"""Raster geometry as table operators.

A raster arrives as a grid table (one row per tile: size, top-left corner,
cell size, no-data sentinel) and a cell table (raster_id, row, col, value).
Tiles are never gathered into an array: every step is a column expression, a
generator over index ranges, or an equi-join on ``(raster_id, row)``.

Cells are by far the largest table, so a whole raster row is shuffled to one task:
neighbours stay together and compress well. There, cells delivered twice (repeated
strips, identical copies) are reduced to one, and each cell finds the areas or target
cells above it from the rows these span. Wanted cells are never listed one by one.
Cells under areas are packed before that, some neighbours to a row, so that few rows
are shuffled, sorted and joined.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanheat.functions.mollweide import (
    WORLD_TOP_M,
    forward_theta,
    forward_x,
    forward_y,
    inverse_lat,
    inverse_lon,
    inverse_theta,
    x_per_degree_lon,
)

CELL_KEY = ("raster_id", "row", "col")
COLUMN_BLOCK = 512
#: Tables with one row per tile are copied to every executor up to this many tiles.
BROADCAST_TILES = 100_000
PAIR_BIN_DEG = 1.0
#: Raster rows that are told apart when ground without areas is dropped.
STRIP = 32
#: Cells for one task after a shuffle; more cells make more tasks, not larger ones.
TASK_CELLS = 4_000_000
#: The same where ground without areas is dropped first, which most ground is.
TASK_CELLS_BESIDE_AREAS = 27_000_000
#: Rows dealt to more tasks are sorted in memory before they are written, and spill.
UNSORTED_TASKS = 200
#: Neighbouring cells of a raster row that are packed into one row: two to this power.
PACK_BITS = 4


def parallelism(df: DataFrame) -> int:
    """The session's shuffle width, or the cluster's default parallelism when
    the setting is not a number."""
    value = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    return int(value) if str(value).isdigit() else df.sparkSession.sparkContext.defaultParallelism


def index_range(lo: Column, hi: Column) -> Column:
    """Integers lo..hi, empty when lo > hi (``sequence`` alone would count down)."""
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))


def explode_columns(df: DataFrame, lo: str, hi: str, out: str) -> DataFrame:
    """One row per integer in [lo, hi] of each row, spread over all tasks.

    Ranges are cut into blocks first; the blocks are repartitioned, then each
    block is expanded locally.
    """
    blocks = df.withColumn(
        "_blk",
        F.explode(index_range(F.floor(F.col(lo) / COLUMN_BLOCK).cast("int"), F.floor(F.col(hi) / COLUMN_BLOCK).cast("int"))),
    )
    blocks = blocks.repartition(parallelism(df))
    start = F.greatest(F.col(lo), F.col("_blk") * COLUMN_BLOCK)
    stop = F.least(F.col(hi), F.col("_blk") * COLUMN_BLOCK + (COLUMN_BLOCK - 1))
    return blocks.withColumn(out, F.explode(index_range(start.cast("int"), stop.cast("int")))).drop("_blk")


def deal_cells(cells: DataFrame, delivered: DataFrame, *by: str, task_cells: int = TASK_CELLS) -> DataFrame:
    """``cells`` shuffled by the columns ``by``, to more tasks the more rows ``delivered``
    has: the table they come from, which is counted without reading its columns."""
    usual = min(parallelism(cells), UNSORTED_TASKS)
    return cells.repartition(max(usual, math.ceil(delivered.count() / task_cells)), *by)


def pack_cells(cells: DataFrame) -> DataFrame:
    """Each of ``cells`` with a value once, neighbours of a raster row packed into one row:
    ``_values`` holds columns ``_pack`` * 2^PACK_BITS onwards, null where there is no cell.

    Cells are packed in the task that reads them, and copies meet in their place."""
    size = 2**PACK_BITS
    places = [F.max(F.when(F.col("col").bitwiseAND(size - 1) == i, F.col("value"))) for i in range(size)]
    pack = F.shiftright("col", PACK_BITS).alias("_pack")
    return cells.groupBy("raster_id", "row", pack).agg(F.array(*places).alias("_values"))


def distinct_cells(
    cells: DataFrame, delivered: DataFrame, values: tuple = (), task_cells: int = TASK_CELLS, packed: bool = False
) -> DataFrame:
    """Each of ``cells`` once, with the columns ``values`` (repeated deliveries are
    identical copies). Of two ``values``, see ``paired_cells``, a cell must have both.
    With ``packed``, cells with the single value ``value`` stay packed, see ``pack_cells``.

    Other cells are sorted along their raster row, where copies are neighbours. The join
    with the ground above needs that order too, so they are sorted only once."""
    if packed and values == ("value",):
        return deal_cells(pack_cells(cells), delivered, "raster_id", "row", task_cells=task_cells)
    dealt = deal_cells(cells.select(*CELL_KEY, *values), delivered, "raster_id", "row", task_cells=task_cells)
    along = Window.partitionBy("raster_id", "row").orderBy("col", *(F.desc(v) for v in values))
    dealt = dealt.withColumn("_before", F.lag("col").over(along))
    if len(values) < 2:
        return dealt.where(F.col("_before").isNull() | (F.col("_before") != F.col("col"))).drop("_before")
    # Rows of the earlier release come first, so the first row of the later one follows one of them.
    earlier, later = values
    dealt = dealt.withColumn("_earlier", F.lag(earlier).over(along))
    both = (F.col("_before") == F.col("col")) & F.col(earlier).isNull() & F.col("_earlier").isNotNull()
    return dealt.where(both).select(*CELL_KEY, F.col("_earlier").alias(earlier), later)


def broadcast_tiles(table: DataFrame, grids: DataFrame) -> DataFrame:
    """``table`` (at most one row per tile of ``grids``) marked for broadcast when
    the tiles are few. A shuffle join on raster_id would send a tile that holds
    a large share of all cells to one task; beyond the limit the planner
    chooses, and adaptive execution splits such tiles."""
    few = grids.select("raster_id").limit(BROADCAST_TILES + 1).count() <= BROADCAST_TILES
    return F.broadcast(table) if few else table


def tile_table(grids: DataFrame, *cols: str) -> DataFrame:
    """Per-tile columns to join onto cells."""
    return broadcast_tiles(grids.select("raster_id", *cols), grids)


def cell_centres(cells: DataFrame, grids: DataFrame) -> DataFrame:
    """Projected (x, y) and geographic (lon, lat) centre of each cell row."""
    out = cells.join(tile_table(grids, "x0", "y0", "dx", "dy"), "raster_id")
    out = out.withColumn("x", F.col("x0") + (F.col("col") + F.lit(0.5)) * F.col("dx"))
    out = out.withColumn("y", F.col("y0") - (F.col("row") + F.lit(0.5)) * F.col("dy"))
    out = out.withColumn("_theta", inverse_theta(F.col("y")))
    out = out.withColumn("lon", inverse_lon(F.col("x"), F.col("_theta")))
    out = out.withColumn("lat", inverse_lat(F.col("_theta")))
    return out.drop("_theta", "x0", "y0", "dx", "dy")


def pixel_centres(cells: DataFrame, grids: DataFrame) -> DataFrame:
    """raster_id, row, col, x, y, lon, lat of every distinct delivered cell."""
    return cell_centres(distinct_cells(cells, cells), grids).select(
        "raster_id", "row", "col", "x", "y", "lon", "lat"
    )


def _inverse_point(x: Column, y: Column):
    theta = inverse_theta(y)
    return inverse_lon(x, theta), inverse_lat(theta)


def target_grid(grids: DataFrame) -> DataFrame:
    """Per tile, the lon/lat grid that covers its four outer corners.

    Square cells of ``cell_deg`` = diagonal of the lon/lat extent over the
    diagonal of the tile in cells; the grid's top-left corner is
    (lon_min, lat_max).
    """
    x1 = F.col("x0") + F.col("width") * F.col("dx")
    y1 = F.col("y0") - F.col("height") * F.col("dy")
    corners = [_inverse_point(x, y) for x in (F.col("x0"), x1) for y in (F.col("y0"), y1)]
    lons = [c[0] for c in corners]
    lats = [c[1] for c in corners]
    out = grids.select(
        "raster_id",
        F.least(*lons).alias("lon_min"),
        F.greatest(*lons).alias("lon_max"),
        F.least(*lats).alias("lat_min"),
        F.greatest(*lats).alias("lat_max"),
        "width",
        "height",
    )
    out = out.withColumn(
        "cell_deg",
        F.sqrt((F.col("lon_max") - F.col("lon_min")) ** 2 + (F.col("lat_max") - F.col("lat_min")) ** 2)
        / F.sqrt(F.col("width").cast("double") ** 2 + F.col("height").cast("double") ** 2),
    )
    out = out.withColumn("target_width", F.round((F.col("lon_max") - F.col("lon_min")) / F.col("cell_deg")).cast("int"))
    out = out.withColumn("target_height", F.round((F.col("lat_max") - F.col("lat_min")) / F.col("cell_deg")).cast("int"))
    return out.select("raster_id", "lon_min", "lon_max", "lat_min", "lat_max", "cell_deg", "target_width", "target_height")


def _target_frame(grids: DataFrame) -> DataFrame:
    """Target grid joined with the source geometry it samples."""
    src = grids.select("raster_id", "x0", "y0", "dx", "dy", "width", "height", "nodata")
    tgt = target_grid(grids).select(
        "raster_id",
        F.col("lon_min").alias("t_lon_min"),
        F.col("lat_max").alias("t_lat_max"),
        "cell_deg",
        "target_width",
        "target_height",
    )
    return tgt.join(src, "raster_id")


def _with_target_row(df: DataFrame) -> DataFrame:
    """Centre latitude of target row ``trow`` and the source row under it."""
    df = df.withColumn("lat", F.col("t_lat_max") - (F.col("trow") + F.lit(0.5)) * F.col("cell_deg"))
    # As the only element of a list, the angle is solved once and not again in every filter on the row.
    df = df.withColumn("_theta", F.explode(F.array(forward_theta(F.col("lat")))))
    return df.withColumn("row", F.floor((F.col("y0") - forward_y(F.col("_theta"))) / F.col("dy")).cast("int"))


def _target_cells(rows: DataFrame, cells: DataFrame, values: tuple = ("value",)) -> DataFrame:
    """Target cells in columns ``_c0`` to ``_c1`` of target ``rows`` (see ``_with_target_row``)
    whose source cell is one of the distinct ``cells``: ``tcol``, centre longitude and the source values.

    Each source cell finds the target columns with their centre above it."""

    def source_column(target: Column) -> Column:
        lon = F.col("t_lon_min") + (target + F.lit(0.5)) * F.col("cell_deg")
        return F.floor((lon * F.col("_per_degree") - F.col("x0")) / F.col("dx"))

    # Source columns under the wanted ones, with one column of margin.
    rows = rows.where((F.col("row") >= 0) & (F.col("row") < F.col("height")))
    rows = rows.withColumn("_per_degree", x_per_degree_lon(F.col("_theta")))
    rows = rows.withColumn("_s0", _clip(source_column(F.col("_c0")) - 1, F.lit(0), F.col("width") - 1))
    rows = rows.withColumn("_s1", _clip(source_column(F.col("_c1")) + 1, F.lit(0), F.col("width") - 1))
    found = join_rows(rows, cells, F.col("_s0"), F.col("_s1"))

    def column_at(edge: Column) -> Column:
        lon = (F.col("x0") + edge * F.col("dx")) / F.col("_per_degree")
        return (lon - F.col("t_lon_min")) / F.col("cell_deg") - F.lit(0.5)

    # A little more on both sides than lies above the cell; the exact test follows.
    first = _clip(F.ceil(column_at(F.col("col")) - F.lit(1e-4)), F.col("_c0"), F.col("_c1"))
    last = _clip(F.floor(column_at(F.col("col") + 1) + F.lit(1e-4)), F.col("_c0"), F.col("_c1"))
    found = found.withColumn("tcol", F.explode(index_range(first, last)))
    found = found.withColumn("lon", F.col("t_lon_min") + (F.col("tcol") + F.lit(0.5)) * F.col("cell_deg"))
    return found.where(F.floor((forward_x(F.col("lon"), F.col("_theta")) - F.col("x0")) / F.col("dx")) == F.col("col"))


def join_rows(rows: DataFrame, cells: DataFrame, first: Column, last: Column) -> DataFrame:
    """Cells of ``distinct_cells`` with each of ``rows`` for their row of their tile, from
    column ``first`` to ``last`` of it. Packed cells are unpacked.

    The cell side is shuffled, never broadcast: its compressed file size says nothing
    about its size in memory, and it grows with the data."""
    found = cells.hint("shuffle_merge").join(rows, ["raster_id", "row"])
    if "_pack" in cells.columns:
        found = found.where(F.col("_pack").between(F.shiftright(first, PACK_BITS), F.shiftright(last, PACK_BITS)))
        found = found.select("*", F.posexplode("_values").alias("_place", "value")).where("value IS NOT NULL")
        found = found.withColumn("col", F.shiftleft("_pack", PACK_BITS) + F.col("_place"))
    return found.where(F.col("col").between(first, last))


def cells_under(pairs: DataFrame, areas: DataFrame, grids: DataFrame, cells: DataFrame) -> DataFrame:
    """Rows of ``cells`` under the box of an area, with a small margin, so that other
    ground is dropped before any shuffle of the cells.

    ``pairs`` are areas with a tile and its rows ``_lo`` to ``_hi`` under their box. These are
    cut into strips of ``STRIP`` rows, each with the columns between the box's sides. Strips
    are also known by the blocks of columns they touch, so a cell is held against few.
    A strip is found by one number made of its tile, rows and block. Two strips with the
    same number only let a few more cells pass."""
    first, last = (_clip(F.col(c), F.lit(0), F.col("height") - 1) for c in ("_lo", "_hi"))
    strips = pairs.withColumn("_strip", F.explode(index_range(*(F.floor(r / STRIP).cast("int") for r in (first, last)))))
    # A meridian is farthest from x = 0 at the equator and nearest at the strip's edge towards a pole.
    top = F.col("y0") - F.col("_strip") * STRIP * F.col("dy")
    bottom = top - F.lit(STRIP) * F.col("dy")
    edges = [F.abs(top), F.abs(bottom)]
    nearest = F.when((top >= 0) & (bottom <= 0), F.lit(0.0)).otherwise(F.least(*edges))
    wide, narrow = (x_per_degree_lon(inverse_theta(F.least(y, F.lit(WORLD_TOP_M)))) for y in (nearest, F.greatest(*edges)))
    west = F.least(F.col("a_lon_min") * wide, F.col("a_lon_min") * narrow)
    east = F.greatest(F.col("a_lon_max") * wide, F.col("a_lon_max") * narrow)
    strips = strips.select(
        "raster_id",
        "_strip",
        first.alias("_first"),
        last.alias("_last"),
        _clip(F.floor((west - F.col("x0")) / F.col("dx")) - 1, F.lit(0), F.col("width") - 1).alias("_west"),
        _clip(F.floor((east - F.col("x0")) / F.col("dx")) + 1, F.lit(0), F.col("width") - 1).alias("_east"),
    )
    blocks = (F.floor(F.col(c) / COLUMN_BLOCK).cast("int") for c in ("_west", "_east"))
    strips = strips.withColumn("_block", F.explode(index_range(*blocks)))
    strips = strips.select(F.xxhash64("raster_id", "_strip", "_block").alias("_place"), "_first", "_last", "_west", "_east")
    if areas.limit(BROADCAST_TILES + 1).count() <= BROADCAST_TILES:
        strips = broadcast_tiles(strips, grids)
    strip, block = (F.floor(F.col(c) / size).cast("int") for c, size in (("row", STRIP), ("col", COLUMN_BLOCK)))
    here = F.xxhash64("raster_id", strip, block) == F.col("_place")
    here = here & F.col("row").between(F.col("_first"), F.col("_last")) & F.col("col").between(F.col("_west"), F.col("_east"))
    return cells.join(strips, here, "left_semi")


def reproject_nearest(cells: DataFrame, grids: DataFrame) -> DataFrame:
    """Every target cell of every tile whose source cell is delivered.

    raster_id, trow, tcol, lon, lat (target centre) and the source value,
    no-data values kept as they are.
    """
    frame = _target_frame(grids)
    rows = frame.withColumn("trow", F.explode(index_range(F.lit(0), F.col("target_height") - 1)))
    rows = _with_target_row(rows.repartition(parallelism(grids), "raster_id", "trow"))
    rows = rows.withColumn("_c0", F.lit(0)).withColumn("_c1", F.col("target_width") - 1)
    return _target_cells(rows, distinct_cells(cells, cells, ("value",))).select("raster_id", "trow", "tcol", "lon", "lat", "value")


def valid_value(value: Column, nodata: Column) -> Column:
    """Not NaN and not the tile's sentinel; a null sentinel removes only NaN."""
    return value.isNotNull() & ~F.isnan(value) & (nodata.isNull() | (value.cast("double") != nodata))


def valid_centres(cells: DataFrame, grids: DataFrame) -> DataFrame:
    """Delivered cells that hold data, repeated ones included, with their centre
    (``x``, ``y``, ``lon``, ``lat``) and the built-up ``share`` of their ground."""
    placed = cell_centres(cells.select(*CELL_KEY, "value"), grids).join(tile_table(grids, "dx", "dy", "nodata"), "raster_id")
    share = F.col("value").cast("double") / (F.col("dx") * F.col("dy"))
    return placed.where(valid_value(F.col("value"), F.col("nodata"))).withColumn("share", share).drop("nodata")


def all_valid(values: tuple, nodata: Column) -> Column:
    """Every one of the columns ``values`` holds data."""
    return reduce(and_, (valid_value(F.col(v), nodata) for v in values))


def paired_cells(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """The cells of two releases with their value in the column of their release
    (``value``, ``later_value``), else null. ``distinct_cells`` brings both together."""
    missing = F.lit(None).cast("float")
    return earlier.select(*CELL_KEY, "value", missing.alias("later_value")).unionByName(
        later.select(*CELL_KEY, missing.alias("value"), F.col("value").alias("later_value"))
    )


# ---------------------------------------------------------------------------
# Areas and tiles meet only in space.


def boxed_areas(areas: DataFrame) -> DataFrame:
    """Areas with a complete, well-ordered bounding box."""
    cols = ("lon_min", "lon_max", "lat_min", "lat_max")
    ok = None
    for c in cols:
        cond = F.col(c).isNotNull() & ~F.isnan(c)
        ok = cond if ok is None else ok & cond
    ok = ok & (F.col("lon_min") <= F.col("lon_max")) & (F.col("lat_min") <= F.col("lat_max"))
    return areas.where(ok).select(
        "aid",
        F.col("lon_min").alias("a_lon_min"),
        F.col("lon_max").alias("a_lon_max"),
        F.col("lat_min").alias("a_lat_min"),
        F.col("lat_max").alias("a_lat_max"),
    )


def _bins(lo: Column, hi: Column, size: float) -> Column:
    return index_range(F.floor(lo / size).cast("int"), F.floor(hi / size).cast("int"))


def area_tile_pairs(boxes: DataFrame, tiles: DataFrame, bin_deg: float = PAIR_BIN_DEG) -> DataFrame:
    """(area, tile) pairs whose boxes overlap, by an equi-join on coarse
    lon/lat bins (no cross product). ``tiles`` carries raster_id and its
    lon/lat bounds as g_lon_min, g_lon_max, g_lat_min, g_lat_max."""
    a = boxes.withColumn("_bx", F.explode(_bins(F.col("a_lon_min"), F.col("a_lon_max"), bin_deg)))
    a = a.withColumn("_by", F.explode(_bins(F.col("a_lat_min"), F.col("a_lat_max"), bin_deg)))
    t = tiles.withColumn("_bx", F.explode(_bins(F.col("g_lon_min"), F.col("g_lon_max"), bin_deg)))
    t = t.withColumn("_by", F.explode(_bins(F.col("g_lat_min"), F.col("g_lat_max"), bin_deg)))
    pairs = a.join(t, ["_bx", "_by"]).drop("_bx", "_by").dropDuplicates(["aid", "raster_id"])
    overlap = (
        (F.col("a_lon_min") <= F.col("g_lon_max"))
        & (F.col("a_lon_max") >= F.col("g_lon_min"))
        & (F.col("a_lat_min") <= F.col("g_lat_max"))
        & (F.col("a_lat_max") >= F.col("g_lat_min"))
    )
    return pairs.where(overlap)


def in_box(lon: Column, lat: Column) -> Column:
    return (
        (lon >= F.col("a_lon_min")) & (lon <= F.col("a_lon_max")) & (lat >= F.col("a_lat_min")) & (lat <= F.col("a_lat_max"))
    )


def source_tile_bounds(grids: DataFrame) -> DataFrame:
    """Lon/lat bounds that contain every cell centre of each tile.

    Latitude depends on y only; for a fixed x, |lon| grows with |y|, so the
    extremes lie at the corners or, for a tile that spans the equator, where
    its left and right edges cross it.
    """
    x1 = F.col("x0") + F.col("width") * F.col("dx")
    y1 = F.col("y0") - F.col("height") * F.col("dy")
    spans = (y1 <= 0) & (F.col("y0") >= 0)
    pts = [_inverse_point(x, y) for x in (F.col("x0"), x1) for y in (F.col("y0"), y1)]
    eq = [_inverse_point(x, F.lit(0.0)) for x in (F.col("x0"), x1)]
    lons = [p[0] for p in pts] + [F.when(spans, p[0]) for p in eq]
    lats = [p[1] for p in pts]
    return grids.select(
        "raster_id",
        "x0",
        "y0",
        "dx",
        "dy",
        "width",
        "height",
        "nodata",
        F.least(*lons).alias("g_lon_min"),
        F.greatest(*lons).alias("g_lon_max"),
        F.least(*lats).alias("g_lat_min"),
        F.greatest(*lats).alias("g_lat_max"),
    )


def _clip(c: Column, lo: Column, hi: Column) -> Column:
    return F.least(F.greatest(c, lo), hi).cast("int")


def source_rows(boxes: DataFrame, grids: DataFrame) -> DataFrame:
    """(area, tile) pairs with the rows ``_r0`` to ``_r1`` whose centre latitude can
    fall in the box (one row of margin)."""
    pairs = area_tile_pairs(boxes, source_tile_bounds(grids))
    y_lo = forward_y(forward_theta(F.col("a_lat_min")))
    y_hi = forward_y(forward_theta(F.col("a_lat_max")))
    r_lo = F.ceil((F.col("y0") - y_hi) / F.col("dy") - 0.5) - 1
    r_hi = F.floor((F.col("y0") - y_lo) / F.col("dy") - 0.5) + 1
    pairs = pairs.withColumn("_r0", _clip(r_lo, F.lit(0), F.col("height") - 1))
    return pairs.withColumn("_r1", _clip(r_hi, F.lit(0), F.col("height") - 1))


def cells_around_areas(cells: DataFrame, grids: DataFrame, areas: DataFrame, margin_deg: float) -> DataFrame:
    """Rows of ``cells`` in the box of an area or at most ``margin_deg`` beside it, and few others."""
    ends = {"min": -margin_deg, "max": margin_deg}
    sides = {f"a_{c}_{end}": F.col(f"a_{c}_{end}") + by for c in ("lon", "lat") for end, by in ends.items()}
    pairs = source_rows(boxed_areas(areas).withColumns(sides), grids)
    return cells_under(pairs.withColumns({"_lo": F.col("_r0"), "_hi": F.col("_r1")}), areas, grids, cells)


def source_pixels_in_areas(
    cells: DataFrame, grids: DataFrame, areas: DataFrame, values: tuple = ("value",)
) -> DataFrame:
    """Valid source cells whose centre lies in an area's box, one row per
    (aid, cell): aid, raster_id, row, col, lon, lat (unrounded) and the columns
    ``values``, all of which must hold data."""
    pairs = source_rows(boxed_areas(areas), grids)
    rows = explode_columns(pairs, "_r0", "_r1", "row")
    rows = rows.withColumn("y", F.col("y0") - (F.col("row") + F.lit(0.5)) * F.col("dy"))
    rows = rows.withColumn("_theta", inverse_theta(F.col("y")))
    rows = rows.withColumn("lat", inverse_lat(F.col("_theta")))
    rows = rows.where((F.col("lat") >= F.col("a_lat_min")) & (F.col("lat") <= F.col("a_lat_max")))
    # Columns whose centre longitude can fall in the box on this row.
    k = x_per_degree_lon(F.col("_theta"))
    c_lo = F.ceil((F.col("a_lon_min") * k - F.col("x0")) / F.col("dx") - 0.5) - 1
    c_hi = F.floor((F.col("a_lon_max") * k - F.col("x0")) / F.col("dx") - 0.5) + 1
    rows = rows.withColumn("_c0", _clip(c_lo, F.lit(0), F.col("width") - 1))
    rows = rows.withColumn("_c1", _clip(c_hi, F.lit(0), F.col("width") - 1))
    src = cells_under(pairs.withColumns({"_lo": F.col("_r0"), "_hi": F.col("_r1")}), areas, grids, cells)
    src = distinct_cells(src, cells, values, TASK_CELLS_BESIDE_AREAS, True)
    out = join_rows(rows, src, F.col("_c0"), F.col("_c1"))
    out = out.withColumn("x", F.col("x0") + (F.col("col") + F.lit(0.5)) * F.col("dx"))
    out = out.withColumn("lon", inverse_lon(F.col("x"), F.col("_theta")))
    out = out.where(in_box(F.col("lon"), F.col("lat")) & all_valid(values, F.col("nodata")))
    return out.select("aid", "raster_id", "row", "col", "lon", "lat", *values)


def target_pixels_in_areas(
    cells: DataFrame, grids: DataFrame, areas: DataFrame, keep_invalid: bool = False, values: tuple = ("value",)
) -> DataFrame:
    """Valid target cells (of ``reproject_nearest``) whose centre lies in an
    area's box, generated only inside the boxes: aid, raster_id, trow, tcol,
    lon, lat (unrounded) and the columns ``values``, all of which must hold
    data. With ``keep_invalid`` other cells stay, marked by a ``valid`` column."""
    frame = _target_frame(grids)
    tiles = frame.select(
        "*",
        F.col("t_lon_min").alias("g_lon_min"),
        (F.col("t_lon_min") + F.col("target_width") * F.col("cell_deg")).alias("g_lon_max"),
        (F.col("t_lat_max") - F.col("target_height") * F.col("cell_deg")).alias("g_lat_min"),
        F.col("t_lat_max").alias("g_lat_max"),
    )
    pairs = area_tile_pairs(boxed_areas(areas), tiles)
    tr_lo = F.ceil((F.col("t_lat_max") - F.col("a_lat_max")) / F.col("cell_deg") - 0.5) - 1
    tr_hi = F.floor((F.col("t_lat_max") - F.col("a_lat_min")) / F.col("cell_deg") - 0.5) + 1
    tc_lo = F.ceil((F.col("a_lon_min") - F.col("t_lon_min")) / F.col("cell_deg") - 0.5) - 1
    tc_hi = F.floor((F.col("a_lon_max") - F.col("t_lon_min")) / F.col("cell_deg") - 0.5) + 1
    pairs = pairs.withColumn("_r0", _clip(tr_lo, F.lit(0), F.col("target_height") - 1))
    pairs = pairs.withColumn("_r1", _clip(tr_hi, F.lit(0), F.col("target_height") - 1))
    pairs = pairs.withColumn("_c0", _clip(tc_lo, F.lit(0), F.col("target_width") - 1))
    pairs = pairs.withColumn("_c1", _clip(tc_hi, F.lit(0), F.col("target_width") - 1))
    # Source rows under the box (one row of margin), for pruning the cells.
    src_lo = F.floor((F.col("y0") - forward_y(forward_theta(F.col("a_lat_max")))) / F.col("dy")) - 1
    src_hi = F.floor((F.col("y0") - forward_y(forward_theta(F.col("a_lat_min")))) / F.col("dy")) + 1
    src = cells_under(pairs.withColumns({"_lo": src_lo, "_hi": src_hi}), areas, grids, cells)
    rows = explode_columns(pairs, "_r0", "_r1", "trow")
    rows = _with_target_row(rows)
    rows = rows.where((F.col("lat") >= F.col("a_lat_min")) & (F.col("lat") <= F.col("a_lat_max")))
    out = _target_cells(rows, distinct_cells(src, cells, values, TASK_CELLS_BESIDE_AREAS, True), values)
    out = out.where(in_box(F.col("lon"), F.col("lat")))
    out = out.withColumn("valid", all_valid(values, F.col("nodata")))
    if keep_invalid:
        return out.select("aid", "raster_id", "trow", "tcol", "lon", "lat", *values, "valid")
    return out.where(F.col("valid")).select("aid", "raster_id", "trow", "tcol", "lon", "lat", *values)


def tile_summary(cells: DataFrame, grids: DataFrame) -> DataFrame:
    """Per tile: delivered rows, distinct, missing, no-data and built cells,
    and built-up area in km² over distinct valid cells."""
    per_cell = cells.groupBy(*CELL_KEY).agg(F.count(F.lit(1)).alias("copies"), F.first("value").alias("value"))
    per_cell = per_cell.join(tile_table(grids, "nodata"), "raster_id")
    valid = valid_value(F.col("value"), F.col("nodata"))
    per_tile = per_cell.groupBy("raster_id").agg(
        F.sum("copies").alias("delivered_rows"),
        F.count(F.lit(1)).alias("distinct_cells"),
        F.count(F.when(~valid, F.lit(1))).alias("nodata_cells"),
        F.count(F.when(valid & (F.col("value") > 0), F.lit(1))).alias("built_cells"),
        F.sum(F.when(valid, F.col("value").cast("double"))).alias("_built_m2"),
    )
    out = grids.select("raster_id", "width", "height").join(per_tile, "raster_id", "left")
    return out.select(
        "raster_id",
        F.coalesce(F.col("delivered_rows"), F.lit(0)).cast("bigint").alias("delivered_rows"),
        F.coalesce(F.col("distinct_cells"), F.lit(0)).cast("bigint").alias("distinct_cells"),
        (F.col("width").cast("bigint") * F.col("height") - F.coalesce(F.col("distinct_cells"), F.lit(0))).alias("missing_cells"),
        F.coalesce(F.col("nodata_cells"), F.lit(0)).cast("bigint").alias("nodata_cells"),
        F.coalesce(F.col("built_cells"), F.lit(0)).cast("bigint").alias("built_cells"),
        (F.coalesce(F.col("_built_m2"), F.lit(0.0)) / F.lit(1e6)).alias("built_km2"),
    )


def distinct_cells_approx(cells: DataFrame, grids: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per tile, HyperLogLog estimates of distinct delivered and built cells,
    in one pass without de-duplicating the cell table."""
    j = cells.join(tile_table(grids, "nodata"), "raster_id")
    cell_id = F.xxhash64(F.col("row"), F.col("col"))
    built = valid_value(F.col("value"), F.col("nodata")) & (F.col("value") > 0)
    per_tile = j.groupBy("raster_id").agg(
        F.approx_count_distinct(cell_id, rsd).alias("approx_cells"),
        F.approx_count_distinct(F.when(built, cell_id), rsd).alias("approx_built_cells"),
    )
    out = grids.select("raster_id").join(per_tile, "raster_id", "left")
    return out.select(
        "raster_id",
        F.coalesce(F.col("approx_cells"), F.lit(0)).cast("bigint").alias("approx_cells"),
        F.coalesce(F.col("approx_built_cells"), F.lit(0)).cast("bigint").alias("approx_built_cells"),
    )

