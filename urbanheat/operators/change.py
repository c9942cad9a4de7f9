"""Built-up change between two releases of the same raster.

Both releases are paired cell by cell before they meet the areas, so areas,
tiles and grids are worked out once. Only pixels that hold data in both
releases count: missing data never looks like change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanheat.functions.classify import classify_built_up, flag_urban
from urbanheat.functions.numeric import round_half_even
from urbanheat.operators.raster import paired_cells, source_pixels_in_areas, target_pixels_in_areas

RELEASES = ("value", "later_value")


def _built_up(release: str):
    """A pixel's built-up surface in m², rounded as in the pixel tables."""
    return round_half_even(F.col(release).cast("double"), 2)


def coverage_trend(earlier: DataFrame, later: DataFrame, grids: DataFrame, areas: DataFrame) -> DataFrame:
    """Per area, the share of urban pixels in each release and the pixels that
    became urban or were cleared. Areas without a common pixel count 0."""
    px = target_pixels_in_areas(paired_cells(earlier, later), grids, areas, values=RELEASES)
    px = px.select("aid", *[(flag_urban(_built_up(r)) == 1).alias(name) for r, name in zip(RELEASES, ("was", "is"))])
    counts = px.groupBy("aid").agg(
        F.count("*").alias("common"),
        F.count_if("was").alias("was_urban"),
        F.count_if("is").alias("is_urban"),
        F.count_if(F.col("is") & ~F.col("was")).alias("new"),
        F.count_if(F.col("was") & ~F.col("is")).alias("gone"),
    )
    out = areas.select("aid").join(counts, "aid", "left").fillna(0, ["common", "new", "gone"])

    def percentage(part):
        return F.try_divide(part, F.col("common")) * 100.0

    return out.select(
        "aid",
        F.col("common").alias("common_pixels"),
        F.round(percentage(F.col("was_urban")), 2).alias("earlier_pct"),
        F.round(percentage(F.col("is_urban")), 2).alias("later_pct"),
        F.col("new").alias("newly_built"),
        F.col("gone").alias("cleared"),
        percentage(F.col("new") - F.col("gone")).alias("change_points"),
    )


def built_up_transitions(earlier: DataFrame, later: DataFrame, grids: DataFrame, areas: DataFrame) -> DataFrame:
    """Per area, how many pixels went from each built-up class to each other,
    unchanged ones included, and the built surface gained (km², negative where
    lost). Surfaces carry two decimals and are summed as whole hundredths, so
    the result does not depend on partitioning."""
    px = source_pixels_in_areas(paired_cells(earlier, later), grids, areas, RELEASES)
    before, after = (_built_up(r) for r in RELEASES)
    return (
        px.groupBy("aid", classify_built_up(before).alias("earlier_class"), classify_built_up(after).alias("later_class"))
        .agg(F.count("*").alias("pixels"), F.sum(F.round((after - before) * 100).cast("long")).alias("hundredths"))
        .select("aid", "earlier_class", "later_class", "pixels", (F.col("hundredths") / 1e8).alias("built_change_km2"))
    )
