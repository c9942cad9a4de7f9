"""Data-quality accounting: where landing rows go, stage counts, area status."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanheat.functions.numeric import collapse_ws, parse_iso_date
from urbanheat.operators.composites import composite_state
from urbanheat.operators.ingest import DAY_BAND, LST_BANDS, LST_MEASURES, NDVI_MEASURES, rejection_reason
from urbanheat.sources.tables import STATS_COLUMNS

REPEAT = "repeat"
SUPERSEDED = "superseded"
INVALID = "invalid"
OTHER_BAND = "other_band"
UNKNOWN_AREA = "unknown_area"
KEPT = "kept"


def ingest_quality(landing: DataFrame, source: str, areas: DataFrame, measures, band_filter: bool) -> DataFrame:
    """Rows lost per (source, aid, reason); each landing row gets exactly one
    reason, the first that applies: repeat, superseded, invalid, other_band
    (with ``band_filter``), unknown_area, kept.

    Rows are counted by composite, then by area and reason; only these few counts
    are looked up among the areas."""
    distinct = landing.groupBy(*STATS_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    counted = composite_state(distinct, F.count(F.lit(1)).alias("_records"), F.sum("copies").alias("_rows"))
    has_current = F.col("top.r") == F.col("bottom.r")
    composites = counted.select("top.r.*", has_current.cast("bigint").alias("_current"), "_records", "_rows")
    reason = F.when(rejection_reason(measures).isNotNull(), F.lit(INVALID))
    if band_filter:
        reason = reason.when(~F.coalesce(F.col("dataset").isin(*LST_BANDS), F.lit(False)), F.lit(OTHER_BAND))

    def part(name: F.Column, rows: F.Column) -> F.Column:
        return F.struct(name.alias("reason"), rows.alias("rows"))

    parts = F.inline(
        F.array(
            part(reason.otherwise(F.lit(KEPT)), F.col("_current")),
            part(F.lit(SUPERSEDED), F.col("_records") - F.col("_current")),
            part(F.lit(REPEAT), F.col("_rows") - F.col("_records")),
        )
    )
    totals = composites.select("aid", parts).groupBy("aid", "reason").agg(F.sum("rows").alias("rows")).where("rows > 0")
    known = areas.select("aid", F.lit(True).alias("known")).distinct()
    unknown = (F.col("reason") == KEPT) & F.col("known").isNull()
    return totals.join(known, "aid", "left").select(
        F.lit(source).alias("source"), "aid", F.when(unknown, F.lit(UNKNOWN_AREA)).otherwise(F.col("reason")).alias("reason"), "rows"
    )


def composite_counts(landing: DataFrame, measures, bands: tuple[str, ...] | None = None) -> DataFrame:
    """One row with the number of ``raw`` landing rows, their ``current`` composites, the
    ``clean`` ones among these (of ``bands``, if given), and the area-``months`` that a
    clean day record gives a row in the monthly table. The landing table is read once."""
    counted = composite_state(landing, F.count("*").alias("_rows"))
    has_current = F.col("top.r") == F.col("bottom.r")
    rows = counted.select("top.r.*", has_current.alias("_current"), "_rows")
    clean = F.col("_current") & rejection_reason(measures).isNull()
    if bands:
        clean = clean & F.coalesce(F.col("dataset").isin(*bands), F.lit(False))
    day = clean & (F.col("dataset") == DAY_BAND)
    by_month = rows.groupBy("aid", F.when(clean, F.trunc(parse_iso_date(F.col("date")), "month")).alias("month")).agg(
        F.sum("_rows").alias("raw"),
        F.count_if("_current").alias("current"),
        F.count_if(clean).alias("clean"),
        F.coalesce(F.bool_or(day), F.lit(False)).alias("has_day"),
    )
    return by_month.agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("raw", "current", "clean")), F.count_if("has_day").alias("months"))


def row_counts(lst: DataFrame, ndvi: DataFrame, cells: DataFrame, pixels: DataFrame) -> DataFrame:
    """One row per stage of the run with its row count, in a single Spark job."""

    def stages(counts: DataFrame, names: dict[str, str]) -> DataFrame:
        pairs = [F.struct(F.lit(stage).alias("stage"), F.col(name).alias("rows")) for name, stage in names.items()]
        return counts.select(F.inline(F.array(*pairs)))

    return reduce(
        DataFrame.unionByName,
        [
            stages(
                composite_counts(lst, LST_MEASURES, LST_BANDS),
                {"raw": "lst_raw", "current": "lst_current", "clean": "lst_clean", "months": "monthly"},
            ),
            stages(composite_counts(ndvi, NDVI_MEASURES), {"raw": "ndvi_raw", "current": "ndvi_current", "clean": "ndvi_clean"}),
            stages(cells.agg(F.count("*").alias("rows")), {"rows": "cells_raw"}),
            stages(pixels.agg(F.count("*").alias("rows")), {"rows": "pixels"}),
        ],
    )


def area_catalog_status(areas: DataFrame, clean_lst: DataFrame, clean_ndvi: DataFrame, pixels: DataFrame) -> DataFrame:
    """Per registered area: cleaned name, clean record counts per band, box
    presence, pixel count, and whether it is usable (day records and pixels)."""
    lst = clean_lst.groupBy("aid").agg(
        F.count(F.when(F.col("band") == "LST_Day_1km", F.lit(1))).alias("day_records"),
        F.count(F.when(F.col("band") == "LST_Night_1km", F.lit(1))).alias("night_records"),
    )
    ndvi = clean_ndvi.groupBy("aid").agg(F.count(F.lit(1)).alias("ndvi_records"))
    px = pixels.groupBy("aid").agg(F.count(F.lit(1)).alias("pixels"))
    has_box = (
        F.col("lon_min").isNotNull() & F.col("lon_max").isNotNull() & F.col("lat_min").isNotNull() & F.col("lat_max").isNotNull()
    )
    base = areas.select("aid", collapse_ws(F.col("area_name")).alias("name"), has_box.alias("has_box"))
    out = base.join(lst, "aid", "left").join(ndvi, "aid", "left").join(px, "aid", "left")
    z = F.lit(0).cast("bigint")
    day = F.coalesce(F.col("day_records"), z)
    pixels_n = F.coalesce(F.col("pixels"), z)
    return out.select(
        "aid",
        "name",
        day.alias("day_records"),
        F.coalesce(F.col("night_records"), z).alias("night_records"),
        F.coalesce(F.col("ndvi_records"), z).alias("ndvi_records"),
        "has_box",
        pixels_n.alias("pixels"),
        ((day > 0) & (pixels_n > 0)).alias("usable"),
    )
