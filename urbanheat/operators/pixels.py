"""Classified built-up pixels per study area and their summaries.

A pixel is a valid raster cell whose centre lies in the area's box. It carries
lon/lat rounded half to even to 6 decimals, ``built_up`` (m²) rounded half to
even to 2, a built-up class and an urban flag (any built surface).
All summaries aggregate with map-side partial aggregation, so an area holding
a large share of all pixels does not concentrate work in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanheat.functions.classify import BUILT_UP_CLASSES, classify_built_up, flag_urban
from urbanheat.functions.numeric import round_half_even
from urbanheat.operators.raster import source_pixels_in_areas, target_pixels_in_areas

PIXEL_COLUMNS = ("lon", "lat", "built_up", "urban_class", "is_urban")


def classify_pixels(df: DataFrame) -> DataFrame:
    """Rounded coordinates and built-up value, class and urban flag."""
    built = round_half_even(F.col("value").cast("double"), 2)
    return (
        df.withColumn("lon", round_half_even(F.col("lon"), 6))
        .withColumn("lat", round_half_even(F.col("lat"), 6))
        .withColumn("built_up", built)
        .withColumn("urban_class", classify_built_up(F.col("built_up")))
        .withColumn("is_urban", flag_urban(F.col("built_up")))
    )


def source_pixels(cells: DataFrame, grids: DataFrame, areas: DataFrame) -> DataFrame:
    """Pixels straight from source cell centres, without resampling."""
    px = classify_pixels(source_pixels_in_areas(cells, grids, areas))
    return px.select("aid", "raster_id", "row", "col", *PIXEL_COLUMNS)


def built_up_pixels(cells: DataFrame, grids: DataFrame, areas: DataFrame) -> DataFrame:
    """Pixels of the geographic (resampled) grid, per study area."""
    px = classify_pixels(target_pixels_in_areas(cells, grids, areas))
    return px.select("aid", "raster_id", "trow", "tcol", *PIXEL_COLUMNS)


def urban_structure(pixels: DataFrame) -> DataFrame:
    """Per (aid, urban_class): pixel_count and mean built_up (2 decimals)."""
    return pixels.groupBy("aid", "urban_class").agg(
        F.count(F.lit(1)).alias("pixel_count"),
        F.round(F.avg("built_up"), 2).alias("avg_built_up_m2"),
    )


def urban_coverage(pixels: DataFrame, areas: DataFrame) -> DataFrame:
    """Per area: total pixels, urban pixels and their share in percent
    (null without pixels). A share of pixels, not of built area."""
    per_area = pixels.groupBy("aid").agg(
        F.count(F.lit(1)).alias("total_pixels"),
        F.count(F.when(F.col("is_urban") == 1, F.lit(1))).alias("urban_pixels"),
    )
    out = areas.select("aid").join(per_area, "aid", "left")
    total = F.coalesce(F.col("total_pixels"), F.lit(0)).cast("bigint")
    urban = F.coalesce(F.col("urban_pixels"), F.lit(0)).cast("bigint")
    return out.select(
        "aid",
        total.alias("total_pixels"),
        urban.alias("urban_pixels"),
        F.round(F.try_divide(urban.cast("double"), F.when(total > 0, total)) * F.lit(100.0), 2).alias("urban_pct"),
    )


def class_counts(pixels: DataFrame, areas: DataFrame) -> DataFrame:
    """Four rows per area, one per built-up class; empty classes count 0."""
    counts = pixels.where(F.col("urban_class").isNotNull()).groupBy("aid", "urban_class").agg(
        F.count(F.lit(1)).alias("n")
    )
    grid = areas.select("aid", F.explode(F.array(*[F.lit(c) for c in BUILT_UP_CLASSES])).alias("urban_class"))
    out = grid.join(counts, ["aid", "urban_class"], "left")
    return out.select("aid", "urban_class", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("pixels"))


def class_share(structure: DataFrame) -> DataFrame:
    """Each class's percentage of its area's pixels, half to even, 2 decimals.

    The window holds at most five rows per area (four classes and null)."""
    total = F.sum("pixel_count").over(Window.partitionBy("aid"))
    share = F.col("pixel_count").cast("double") / total * F.lit(100.0)
    return structure.select("aid", "urban_class", "pixel_count", round_half_even(share, 2).alias("percentage"))


def preview_pixels(pixels: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` pixels per area in map reading order (north to south, west
    to east). ``row_number() <= n`` lets Spark keep only n rows per area in
    each task before the shuffle."""
    order = Window.partitionBy("aid").orderBy(
        F.col("lat").desc(), F.col("lon").asc(), "raster_id", "trow", "tcol"
    )
    ranked = pixels.withColumn("position", F.row_number().over(order))
    return ranked.where(F.col("position") <= n).select(
        "aid", F.col("position").cast("int").alias("position"), *PIXEL_COLUMNS
    )


def area_built_area(pixels: DataFrame, areas: DataFrame) -> DataFrame:
    """Per area: pixel count, built-up area in km² and mean m² per cell."""
    per_area = pixels.groupBy("aid").agg(
        F.count(F.lit(1)).alias("cells"),
        F.sum("built_up").alias("_m2"),
        F.avg("built_up").alias("mean_m2_per_cell"),
    )
    out = areas.select("aid").join(per_area, "aid", "left")
    return out.select(
        "aid",
        F.coalesce(F.col("cells"), F.lit(0)).cast("bigint").alias("cells"),
        (F.coalesce(F.col("_m2"), F.lit(0.0)) / F.lit(1e6)).alias("built_km2"),
        "mean_m2_per_cell",
    )


def built_up_quantiles_approx(pixels: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of built_up per area
    (Greenwald-Khanna summaries, merged across tasks; rank error 1/accuracy)."""
    q = F.percentile_approx("built_up", [0.25, 0.5, 0.75, 0.9], accuracy)
    out = pixels.groupBy("aid").agg(q.alias("q"))
    return out.select(
        "aid",
        F.col("q")[0].alias("p25"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p75"),
        F.col("q")[3].alias("p90"),
    )
