"""Great-circle distance as a JVM-side column expression."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in miles used for every distance.
EARTH_RADIUS_MILES = 3959.0


def _col(c) -> Column:
    """A Column as given, a column name, or a number as a literal."""
    if isinstance(c, Column):
        return c
    return F.col(c) if isinstance(c, str) else F.lit(float(c))


def haversine_miles(lat1, lon1, lat2, lon2) -> Column:
    """Haversine distance in miles between two points given in degrees.

    ``a = sin^2(dlat/2) + cos(lat1) cos(lat2) sin^2(dlon/2)`` and
    ``d = 2 R atan2(sqrt(a), sqrt(1 - a))``. Rounding can push ``a`` just
    above 1, where ``sqrt(1 - a)`` would be NaN, so ``a`` is capped at 1. The
    cap uses ``when`` rather than ``least`` so that a NULL coordinate gives a
    NULL distance. Symmetric in the two points, and correct across the 180th
    meridian and near the poles because only sines and cosines of the
    differences are used.
    """
    p1 = F.radians(_col(lat1))
    p2 = F.radians(_col(lat2))
    dphi = F.radians(_col(lat2) - _col(lat1))
    dlmb = F.radians(_col(lon2) - _col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.when(a > 1, F.lit(1.0)).otherwise(a)
    return F.lit(2 * EARTH_RADIUS_MILES) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def latitude_margin_degrees(max_miles: float) -> float:
    """Largest latitude difference two points within ``max_miles`` can have.

    A great-circle path is never shorter than its change in latitude, so
    ``|lat2 - lat1| <= max_miles / R`` (in radians) holds for every match. A
    tiny slack covers rounding. The band is a plain range on ``latitude``,
    which Parquet can use to skip row groups.
    """
    return math.degrees(max(max_miles, 0.0) / EARTH_RADIUS_MILES) + 1e-9


def within_radius(lat_col: str, lon_col: str, lat: float, lon: float, max_miles: float) -> Column:
    """Rows within ``max_miles`` of (lat, lon), with a pushable latitude band first."""
    margin = latitude_margin_degrees(max_miles)
    band = F.col(lat_col).between(lat - margin, lat + margin) & F.col(lon_col).isNotNull()
    return band & (haversine_miles(lat, lon, F.col(lat_col), F.col(lon_col)) <= F.lit(max_miles))
