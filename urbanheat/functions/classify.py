"""Labels: vegetation zones, seasons, built-up classes and report flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vegetation zones of a month, from its mean NDVI (left-closed bins).
HIGH_URBAN = "High Urban"
URBAN_SUBURBAN = "Urban-Suburban"
VEGETATED = "Vegetated"
DENSE_VEGETATION = "Dense Vegetation"
ZONE_EDGES = (0.2, 0.4, 0.6)
URBAN_ZONES = (HIGH_URBAN, URBAN_SUBURBAN)
RURAL_ZONES = (VEGETATED, DENSE_VEGETATION)

# Seasons of the study region, by calendar month.
SEASONS = (
    ("Dry Season (Dec-Feb)", (12, 1, 2)),
    ("Early Rains (Mar-May)", (3, 4, 5)),
    ("Peak Rains (Jun-Aug)", (6, 7, 8)),
    ("Late Rains (Sep-Nov)", (9, 10, 11)),
)

# Built-up classes by m² of built surface per cell (right-closed bins above -1).
RURAL = "Rural"
SUBURBAN = "Suburban"
URBAN = "Urban"
HIGH_URBAN_CLASS = "High Urban"
BUILT_UP_CLASSES = (RURAL, SUBURBAN, URBAN, HIGH_URBAN_CLASS)
BUILT_UP_EDGES = (-1.0, 0.0, 500.0, 2500.0)

HOT_THRESHOLD_C = 30.0
NDVI_GUIDE = 0.4
FOCUS_YEAR = 2020


def classify_zone(ndvi: Column, edges=ZONE_EDGES, missing: str | None = DENSE_VEGETATION) -> Column:
    """Zone of a month from its mean NDVI.

    Below the first edge High Urban, then Urban-Suburban, then Vegetated;
    anything else is Dense Vegetation. A month without NDVI gets ``missing``,
    which defaults to Dense Vegetation, so such months count as rural.
    """
    e1, e2, e3 = edges
    zone = (
        F.when(ndvi < e1, F.lit(HIGH_URBAN))
        .when(ndvi < e2, F.lit(URBAN_SUBURBAN))
        .when(ndvi < e3, F.lit(VEGETATED))
    )
    if missing == DENSE_VEGETATION:
        return zone.otherwise(F.lit(DENSE_VEGETATION))
    return zone.when(ndvi.isNotNull(), F.lit(DENSE_VEGETATION)).otherwise(F.lit(missing))


def classify_season(month: Column) -> Column:
    expr = None
    for name, months in SEASONS:
        cond = month.isin(*months)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def classify_built_up(m2: Column, edges=BUILT_UP_EDGES) -> Column:
    """Built-up class with right-closed bins: (-1, 0] Rural, (0, 500] Suburban,
    (500, 2500] Urban, above High Urban; null for NaN, null or at most -1."""
    lo, e1, e2, e3 = edges
    ok = m2.isNotNull() & ~F.isnan(m2) & (m2 > lo)
    return (
        F.when(~ok, F.lit(None).cast("string"))
        .when(m2 <= e1, F.lit(RURAL))
        .when(m2 <= e2, F.lit(SUBURBAN))
        .when(m2 <= e3, F.lit(URBAN))
        .otherwise(F.lit(HIGH_URBAN_CLASS))
    )


def flag_urban(m2: Column) -> Column:
    """1 when the cell carries any built-up surface, else 0 (NaN gives 0)."""
    return F.when(m2.isNotNull() & ~F.isnan(m2) & (m2 > 0), F.lit(1)).otherwise(F.lit(0))


def is_urban_zone(zone: Column) -> Column:
    return zone.isin(*URBAN_ZONES)


def is_rural_zone(zone: Column) -> Column:
    return zone.isin(*RURAL_ZONES)
