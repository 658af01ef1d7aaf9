"""Geographic column expressions: distances, grid snapping, map tiles, projections.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from metrotrends.config import EARTH_RADIUS_KM, MERCATOR_MAX_LAT, WEB_MERCATOR_RADIUS_M


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km, in the atan2 form."""
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(EARTH_RADIUS_KM) * (2 * F.atan2(F.sqrt(a), F.sqrt(1 - a)))


def round_half_up(c: Column) -> Column:
    """floor(v + 0.5): rounds halves up, also for negative values."""
    return F.floor(c + F.lit(0.5))


def snap_cell(v: Column, cell_m: float = 1000.0) -> Column:
    """Snap a latitude or longitude to the centre line of a ~cell_m degree grid, 4 decimals."""
    step = cell_m / 111000.0
    return round_half_up(round_half_up(v / F.lit(step)) * F.lit(step) * F.lit(10000.0)) / F.lit(10000.0)


def tile_x(lon: Column, zoom: Column) -> Column:
    n = F.pow(F.lit(2.0), zoom)
    return F.pmod(F.floor((lon + 180.0) / 360.0 * n), n.cast("long")).cast("int")


def tile_y(lat: Column, zoom: Column) -> Column:
    n = F.pow(F.lit(2.0), zoom)
    raw = F.floor((1.0 - F.asinh(F.tan(F.radians(lat))) / F.lit(math.pi)) / 2.0 * n)
    return F.least(F.greatest(raw, F.lit(0)), (n - 1).cast("long")).cast("int")


def mercator_x(lon: Column) -> Column:
    return F.lit(WEB_MERCATOR_RADIUS_M) * F.radians(lon)


def mercator_y(lat: Column) -> Column:
    return F.lit(WEB_MERCATOR_RADIUS_M) * F.asinh(F.tan(F.radians(lat)))


def mercator_lon(x: Column) -> Column:
    return F.degrees(x / F.lit(WEB_MERCATOR_RADIUS_M))


def mercator_lat(y: Column) -> Column:
    return F.degrees(F.atan(F.sinh(y / F.lit(WEB_MERCATOR_RADIUS_M))))


MERCATOR_LIMIT_M = math.pi * WEB_MERCATOR_RADIUS_M
MAX_LAT = MERCATOR_MAX_LAT


def valid_lat_lon(lat: Column, lon: Column) -> Column:
    return lat.isNotNull() & lon.isNotNull() & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
