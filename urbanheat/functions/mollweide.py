"""Spherical Mollweide projection (ESRI:54009) as Column expressions.

Equations after Snyder, *Map Projections: A Working Manual* (USGS Professional
Paper 1395, 1987), on a sphere of radius 6,378,137 m:

- inverse: theta = asin(y / (sqrt(2) R)); lat = asin((2 theta + sin 2 theta) / pi);
  lon = pi x / (2 sqrt(2) R cos theta)
- forward: theta solves 2 theta + sin 2 theta = pi sin(lat);
  x = (2 sqrt(2) / pi) R lon cos theta; y = sqrt(2) R sin theta

The forward auxiliary angle depends on latitude only, so callers solve it once
per raster row and reuse it for every column.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6378137.0
SQRT2 = math.sqrt(2.0)
WORLD_TOP_M = SQRT2 * EARTH_RADIUS_M
NEWTON_STEPS = 40


def inverse_theta(y: Column, radius: float = EARTH_RADIUS_M) -> Column:
    return F.asin(y / F.lit(SQRT2 * radius))


def inverse_lat(theta: Column) -> Column:
    """Latitude in degrees from the auxiliary angle."""
    return F.degrees(F.asin((F.lit(2.0) * theta + F.sin(F.lit(2.0) * theta)) / F.lit(math.pi)))


def inverse_lon(x: Column, theta: Column, radius: float = EARTH_RADIUS_M) -> Column:
    """Longitude in degrees from projected x and the auxiliary angle."""
    return F.degrees(F.lit(math.pi) * x / (F.lit(2.0 * SQRT2 * radius) * F.cos(theta)))


def forward_theta(lat_deg: Column) -> Column:
    """Auxiliary angle for a latitude, by Newton steps on 2t + sin 2t = pi sin(lat).

    Runs a fixed number of steps inside one JVM expression; a step is skipped
    where the derivative vanishes (the poles, where theta equals lat).
    """
    phi = F.radians(lat_deg)
    target = F.lit(math.pi) * F.sin(phi)

    def step(t, _i):
        f = F.lit(2.0) * t + F.sin(F.lit(2.0) * t) - target
        d = F.lit(2.0) + F.lit(2.0) * F.cos(F.lit(2.0) * t)
        nxt = F.when(d > F.lit(1e-300), t - f / d).otherwise(t)
        return F.least(F.greatest(nxt, F.lit(-math.pi / 2)), F.lit(math.pi / 2))

    solved = F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), phi, step)
    return F.when(F.abs(phi) >= F.lit(math.pi / 2), phi).otherwise(solved)


def forward_x(lon_deg: Column, theta: Column, radius: float = EARTH_RADIUS_M) -> Column:
    return F.lit(2.0 * SQRT2 / math.pi * radius) * F.radians(lon_deg) * F.cos(theta)


def forward_y(theta: Column, radius: float = EARTH_RADIUS_M) -> Column:
    return F.lit(SQRT2 * radius) * F.sin(theta)


def x_per_degree_lon(theta: Column, radius: float = EARTH_RADIUS_M) -> Column:
    """Projected metres per degree of longitude on the parallel of ``theta``."""
    return F.lit(2.0 * SQRT2 / math.pi * radius * math.pi / 180.0) * F.cos(theta)
