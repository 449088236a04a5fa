"""Great-circle distance and a spatial grid for proximity joins."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Point on the unit sphere. Straight-line (chord) distance between two
    such points never exceeds the great-circle distance divided by the radius,
    and the grid over them has no seam at the poles or the date line."""
    la, lo = F.radians(lat), F.radians(lon)
    return F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)


def cell_size(max_km: float) -> float:
    """Grid step on the unit sphere so that points within ``max_km`` lie in the
    same or a neighbouring cell (with a small margin for rounding)."""
    return 1.001 * 2 * math.sin(min(max_km / EARTH_RADIUS_KM, math.pi) / 2) + 1e-12
