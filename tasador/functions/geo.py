"""Distances and map cells for listings with coordinates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tasador import config

EARTH_KM = 6371.0
#: Kilometres of one degree of latitude.
DEGREE_KM = 111.195


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance on a sphere (haversine, which stays exact for close points)."""
    half = lambda a, b: F.sin(F.radians(b - a) / 2)
    h = half(lat, other_lat) ** 2 + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(lon, other_lon) ** 2
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def cell(c: Column, bounds: tuple[float, float], degrees: float) -> Column:
    """Number of the grid row or column that holds a coordinate, counted from the lower bound."""
    return F.floor((c - bounds[0]) / degrees).cast("int")


def cells(degrees: float) -> dict[str, Column]:
    """Grid row ``x`` and column ``y`` of columns ``lat`` and ``lon``."""
    return {"x": cell(F.col("lat"), config.LAT_RANGE, degrees), "y": cell(F.col("lon"), config.LON_RANGE, degrees)}
