"""Geographic column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column, radius: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees; NULL if a coordinate is missing."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlng = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    # least() skips NULLs, so it must not see a missing coordinate.
    return F.when(a.isNotNull(), F.lit(2 * radius) * F.asin(F.sqrt(F.least(F.lit(1.0), a))))


def usable_point(lat: Column, lng: Column) -> Column:
    """A coordinate that can exist: latitude in [-90, 90], longitude in
    [-180, 180], and not the (0, 0) placeholder."""
    return (
        lat.between(-90.0, 90.0)
        & lng.between(-180.0, 180.0)
        & ~((lat == 0.0) & (lng == 0.0))
    )
