"""Nearest-metro lookup.

Up to 256 metros become one generated expression, so every message finds its
nearest centre with no shuffle and no join. More metros are dealt to cells of
5 degrees: a cell lists every metro that can be the nearest of any point in it,
and a message is compared with the list of its cell. Both give the same
result, and both work on a stream.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrotrends.config import EARTH_RADIUS_KM
from metrotrends.functions.geo import haversine_km
from metrotrends.session import materialize

# Up to this many metros the distances are unrolled into one generated expression.
MAX_UNROLLED_METROS = 256
CELL_DEG = 5
CELL_ROWS, CELL_COLS = 180 // CELL_DEG, 360 // CELL_DEG


def cell_of(lat: Column, lon: Column) -> Column:
    """The number of the 5-degree cell that holds a point."""
    row = F.least(F.floor((lat + 90) / CELL_DEG), F.lit(CELL_ROWS - 1))
    return row * CELL_COLS + F.least(F.floor((lon + 180) / CELL_DEG), F.lit(CELL_COLS - 1))


def metros_by_cell(metros: DataFrame) -> DataFrame:
    """Per cell (``_cell``) the metros that can be nearest to a point in it (``_centres``).

    No point of a cell is further than a reach r from its centre, so the
    nearest metro of any point is at most 2r further from the centre than the
    metro nearest to the centre.
    """
    cell = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(CELL_ROWS * CELL_COLS - 1).cast("long"))).alias("_cell")
    rows = metros.select("location_id", F.col("lat").cast("double").alias("lat"), F.col("lon").cast("double").alias("lon"), cell)
    mid_lat = (F.floor(F.col("_cell") / CELL_COLS) + 0.5) * CELL_DEG - 90
    mid_lon = (F.col("_cell") % CELL_COLS + 0.5) * CELL_DEG - 180
    rows = rows.withColumn("_km", haversine_km(mid_lat, mid_lon, F.col("lat"), F.col("lon")))
    half = math.radians(CELL_DEG / 2) * EARTH_RADIUS_KM
    # Along the middle parallel and then along a meridian; one more km covers rounding.
    limit = (F.min("_km") + 2 * half * (1 + F.cos(F.radians(mid_lat))) + 1).alias("_limit")
    near = F.broadcast(rows.groupBy("_cell").agg(limit))  # one row per cell
    return rows.join(near, "_cell").filter("_km <= _limit").groupBy("_cell").agg(
        F.collect_list(F.struct("location_id", "lat", "lon")).alias("_centres")).transform(materialize)


def nearest_metro(lat: Column, lon: Column, centres: Column) -> Column:
    """struct(km, location_id) of the nearest centre of an array; ties go to the lower id."""
    return F.array_min(F.transform(
        centres,
        lambda m: F.struct(haversine_km(lat, lon, m["lat"], m["lon"]).alias("km"),
                           m["location_id"].alias("location_id")),
    ))


def nearest_of(lat: Column, lon: Column, rows: list) -> Column:
    """struct(km, location_id) of the nearest of ``rows``, as one unrolled expression.

    ``least`` over the (km, id) structs compiles into whole-stage code; an
    array with a lambda would be interpreted per row.
    """
    cands = [F.struct(haversine_km(lat, lon, F.lit(float(r.lat)), F.lit(float(r.lon))).alias("km"),
                      F.lit(int(r.location_id)).alias("location_id")) for r in rows]
    return cands[0] if len(cands) == 1 else F.least(*cands)


def with_location(df: DataFrame, metros: DataFrame, max_km: float = 100.0,
                  lat: str = "lat", lon: str = "lon", keep_km: bool = False) -> DataFrame:
    """Adds ``location_id``: the nearest metro within ``max_km``, else 0."""
    rows = metros.select("location_id", "lat", "lon").limit(MAX_UNROLLED_METROS + 1).collect()
    if len(rows) <= MAX_UNROLLED_METROS:
        near = nearest_of(F.col(lat), F.col(lon), sorted(rows, key=lambda r: r.location_id))
    else:
        df = df.withColumn("_cell", cell_of(F.col(lat), F.col(lon))).join(metros_by_cell(metros), "_cell", "left")
        near = nearest_metro(F.col(lat), F.col(lon), F.col("_centres"))
    out = df.withColumn("_near", near).withColumn(
        "location_id",
        F.when(F.col("_near.km") <= max_km, F.col("_near.location_id")).otherwise(F.lit(0)).cast("int"),
    )
    if keep_km:
        out = out.withColumn("km", F.col("_near.km"))
    return out.drop("_near", "_cell", "_centres")
