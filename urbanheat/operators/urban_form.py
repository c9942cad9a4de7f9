"""How densely ground is built: around every raster cell, and at every zoom of a web map."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanheat.operators.raster import CELL_KEY, deal_cells, tile_table, valid_centres, valid_value

#: Side of the squares of ground that are worked on at a time, in metres.
BLOCK_M = 25_600.0
MAX_ZOOM = 16
MAX_LATITUDE = 85.0511
DENSITY_SCHEMA = "raster_id string, row int, col int, cells bigint, built_share double"


def _block(position):
    return np.floor(position / BLOCK_M)


class _TileSums:
    """Running sums over one tile's cells in a block: any rectangle costs four lookups."""

    def __init__(self, cells: pd.DataFrame):
        self.x0, self.y0, self.dx, self.dy = (float(cells[c].iloc[0]) for c in ("x0", "y0", "dx", "dy"))
        self.row, self.col = int(cells["row"].min()), int(cells["col"].min())
        rows, cols = cells["row"].to_numpy() - self.row, cells["col"].to_numpy() - self.col
        shape = (rows.max() + 1, cols.max() + 1)
        self.known, built = np.zeros(shape, dtype=np.int64), np.zeros(shape)
        # A cell delivered twice is written twice to the same place.
        self.known[rows, cols] = 1
        built[rows, cols] = cells["value"]
        self.sums = [np.pad(a.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for a in (self.known, built)]

    def centres(self):
        """Row, column, x and y of every known cell."""
        rows, cols = np.nonzero(self.known)
        rows, cols = rows + self.row, cols + self.col
        return rows, cols, self.x0 + (cols + 0.5) * self.dx, self.y0 - (rows + 0.5) * self.dy

    def within(self, x, y, reach: float):
        """Number of cells and built surface at most ``reach`` away from each point, both ways."""

        def ends(low, high, first, size):
            return (np.clip(v, 0, size).astype(int) for v in (np.ceil(low - 0.5) - first, np.floor(high - 0.5) + 1 - first))

        left, right = ends((x - reach - self.x0) / self.dx, (x + reach - self.x0) / self.dx, self.col, self.known.shape[1])
        top, bottom = ends((self.y0 - y - reach) / self.dy, (self.y0 - y + reach) / self.dy, self.row, self.known.shape[0])
        some = (right > left) & (bottom > top)
        return [np.where(some, s[bottom, right] - s[top, right] - s[bottom, left] + s[top, left], 0) for s in self.sums]


def built_density(cells: DataFrame, grids: DataFrame, reach: float = 550.0) -> DataFrame:
    """Per valid cell, the number of valid cells of any tile at most ``reach`` metres
    away both in x and in y, itself included, and the built-up share of their ground.

    The ground is cut into squares that also get the cells within reach of their
    edges, so all cells are shuffled once and a task holds one square at a time,
    however large a tile is. The surroundings of a cell then cost the same at any
    reach. Missing cells count neither as built nor as open."""

    def blocks(position: str) -> Column:
        low, high = (F.floor((F.col(position) + d) / BLOCK_M) for d in (-reach, reach))
        return F.explode(F.sequence(low, high))

    def densities(block: pd.DataFrame) -> pd.DataFrame:
        bx, by = block["bx"].iloc[0], block["by"].iloc[0]
        tiles = {tile: _TileSums(rows) for tile, rows in block.groupby("raster_id")}
        found = []
        for tile, sums in tiles.items():
            rows, cols, x, y = sums.centres()
            own = (_block(x) == bx) & (_block(y) == by)
            rows, cols, x, y = rows[own], cols[own], x[own], y[own]
            number, built, ground = np.zeros(len(x), dtype=np.int64), np.zeros(len(x)), np.zeros(len(x))
            for other in tiles.values():
                n, surface = other.within(x, y, reach)
                number, built, ground = number + n, built + surface, ground + n * (other.dx * other.dy)
            found.append(pd.DataFrame({"raster_id": tile, "row": rows, "col": cols, "cells": number, "built_share": built / ground}))
        return pd.concat(found)

    geometry = ("x0", "y0", "dx", "dy")
    placed = cells.select(*CELL_KEY, "value").join(tile_table(grids, *geometry, "nodata"), "raster_id")
    placed = placed.where(valid_value(F.col("value"), F.col("nodata")))
    placed = placed.withColumn("x", F.col("x0") + (F.col("col") + F.lit(0.5)) * F.col("dx"))
    placed = placed.withColumn("y", F.col("y0") - (F.col("row") + F.lit(0.5)) * F.col("dy"))
    placed = placed.withColumn("bx", blocks("x")).withColumn("by", blocks("y"))
    return placed.select("bx", "by", *CELL_KEY, "value", *geometry).groupBy("bx", "by").applyInPandas(densities, DENSITY_SCHEMA)


def built_up_pyramid(cells: DataFrame, grids: DataFrame) -> DataFrame:
    """Per square of the web map at zooms 0 to 16: its valid cells, their built
    surface (km²) and the built-up share of their ground.

    Cells are shuffled once, by raster row, and each row is summed to the finest
    squares. These sums meet by the zoom-10 square they lie in, where all coarser
    squares follow, so only the few that reach beyond are merged in a last shuffle."""
    placed = valid_centres(cells, grids).where(F.abs("lat") <= MAX_LATITUDE)
    lat, size = F.radians("lat"), F.lit(2.0**MAX_ZOOM)
    placed = placed.select(
        *CELL_KEY,
        F.floor((F.col("lon") + 180) / 360 * size).cast("int").alias("tile_x"),
        F.floor((1 - F.log(F.tan(lat) + 1 / F.cos(lat)) / F.pi()) / 2 * size).cast("int").alias("tile_y"),
        F.col("value").cast("double").alias("value"),
        (F.col("dx") * F.col("dy")).alias("ground"),
    )
    region = [F.shiftright(c, MAX_ZOOM - 10).alias(f"region_{c}") for c in ("tile_x", "tile_y")]

    def sums(number: Column) -> list[Column]:
        return [number.alias("cells"), F.sum("value").alias("value"), F.sum("ground").alias("ground")]

    strips = deal_cells(placed, cells, "raster_id", "row").distinct().groupBy("raster_id", "row", "tile_x", "tile_y").agg(*sums(F.count("*")))
    regions = strips.select("*", *region).repartition("region_tile_x", "region_tile_y")
    finest = regions.groupBy("region_tile_x", "region_tile_y", "tile_x", "tile_y").agg(*sums(F.sum("cells")))
    zoomed = finest.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(MAX_ZOOM))))
    square = [F.expr(f"shiftright({c}, {MAX_ZOOM} - zoom)").alias(c) for c in ("tile_x", "tile_y")]
    return (
        zoomed.select("zoom", *square, "cells", "value", "ground")
        .groupBy("zoom", "tile_x", "tile_y")
        .agg(*sums(F.sum("cells")))
        .select(
            "zoom",
            "tile_x",
            "tile_y",
            "cells",
            (F.col("value") / 1e6).alias("built_km2"),
            (F.col("value") / F.col("ground")).alias("built_share"),
        )
    )
