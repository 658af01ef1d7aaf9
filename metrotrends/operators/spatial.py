"""City boundaries, metro grids and areal statistics.

Boundaries are rings of (x, y) points in Web Mercator metres, read with
even-odd fill. Points meet boundaries through an equi-join on a coarse grid
bucket followed by exact geometry, never a cross join. Grids are filled by one
sweep over each boundary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Side of the coarse buckets used to pair points with boundaries, metres.
BUCKET_M = 10000.0


def city_metro_join(metros: DataFrame, bounds: DataFrame) -> DataFrame:
    """Each listed city of a metro paired with the boundaries of that exact name and state."""
    listed = metros.select("location_id", F.explode("cities").alias("city"), "state")
    return listed.join(bounds, ["city", "state"]).select(
        "location_id", "city", "state", "population", F.size("rings").cast("int").alias("rings_n"), "rings")


def city_boxes(cities: DataFrame) -> DataFrame:
    """Adds each boundary's bounding box (minx, miny, maxx, maxy)."""
    pts = F.flatten("rings")
    return cities.withColumn("minx", F.array_min(F.transform(pts, lambda p: p["x"]))).withColumn(
        "maxx", F.array_max(F.transform(pts, lambda p: p["x"]))).withColumn(
        "miny", F.array_min(F.transform(pts, lambda p: p["y"]))).withColumn(
        "maxy", F.array_max(F.transform(pts, lambda p: p["y"])))


def grid_frames(cities: DataFrame, size: float = 1000.0) -> DataFrame:
    """Per metro the lower left corner (left, bottom) of its joint city box and its whole cells (nx, ny) each way, at least one."""
    boxes = city_boxes(cities).groupBy("location_id").agg(
        F.min("minx").alias("left"), F.min("miny").alias("bottom"), F.max("maxx").alias("_right"), F.max("maxy").alias("_top"))
    cells = lambda low, high: F.greatest(F.lit(1), F.floor((F.col(high) - F.col(low)) / size)).cast("int")
    return boxes.select("location_id", "left", "bottom", cells("left", "_right").alias("nx"), cells("bottom", "_top").alias("ny"))


def grid_cover(cities: DataFrame, size: float = 1000.0) -> DataFrame:
    """Square cells over each metro's joint city box; the partial last strip is left out."""
    g = grid_frames(cities, size).withColumn("i", F.explode(F.sequence(F.lit(0), F.col("nx") - 1)))
    g = g.withColumn("j", F.explode(F.sequence(F.lit(0), F.col("ny") - 1)))
    x0 = F.col("left") + F.col("i") * size
    y0 = F.col("bottom") + F.col("j") * size
    return g.select("location_id", "i", "j", x0.alias("x0"), y0.alias("y0"), (x0 + size).alias("x1"),
                    (y0 + size).alias("y1"), (x0 + size / 2).alias("center_x"), (y0 + size / 2).alias("center_y"))


def ring_edges(rings) -> np.ndarray:
    """All edges (x, y, x, y) of the rings that are not horizontal; open rings are closed."""
    edges = []
    for ring in rings:
        pts = np.array([(p["x"], p["y"]) for p in ring], dtype=np.float64).reshape(-1, 2)
        edges.append(np.column_stack([pts, np.roll(pts, -1, axis=0)]))
    edges = np.concatenate(edges) if edges else np.empty((0, 4))
    return edges[edges[:, 1] != edges[:, 3]]


def row_shares(edges: np.ndarray, xs: np.ndarray, y0: float, y1: float) -> np.ndarray:
    """Share of each cell of one grid row that lies in the edges' even-odd region.

    ``xs`` are the cells' sides from left to right. The row is cut into strips
    within which no edge ends or meets another, so the region there consists
    of trapezoids. A cell's part of them is its area right of their left edges
    less that right of their right edges, which is exact however rings overlap.
    """
    xa, ya, xb, yb = edges[(np.minimum(edges[:, 1], edges[:, 3]) < y1) & (np.maximum(edges[:, 1], edges[:, 3]) > y0)].T
    if not len(xa):
        return np.zeros(len(xs) - 1)
    slope = (xb - xa) / (yb - ya)
    with np.errstate(divide="ignore", invalid="ignore"):
        base = xa - slope * (ya - y0)
        meet = y0 + (base[None, :] - base[:, None]) / (slope[:, None] - slope[None, :])
    cuts = np.concatenate([ya, yb, meet.ravel(), [y0, y1]])
    cuts = np.unique(cuts[(cuts >= y0) & (cuts <= y1)])
    heights, middle = np.diff(cuts), (cuts[1:] + cuts[:-1])[:, None] / 2
    active = (np.minimum(ya, yb) < middle) & (np.maximum(ya, yb) > middle)
    order = np.argsort(np.where(active, xa + slope * (middle - ya), np.inf), axis=1)
    covered = np.zeros((len(heights), len(xs) - 1))
    for rank in range(int(active.sum(1).max())):
        strip = np.flatnonzero(active.sum(1) > rank)
        edge = order[strip, rank]
        ends = [xa[edge] + slope[edge] * (cuts[strip + k] - ya[edge]) for k in (0, 1)]
        covered[strip] += (-1) ** rank * _right_of(np.minimum(*ends)[:, None], np.maximum(*ends)[:, None], xs)
    whole = (covered == np.diff(xs)).all(0)
    return np.where(whole, 1.0, np.clip(heights @ covered / (np.diff(xs) * (y1 - y0)), 0, 1))


def _right_of(low: np.ndarray, high: np.ndarray, xs: np.ndarray) -> np.ndarray:
    """Mean width of each cell's part to the right of a straight edge that runs from ``low`` to ``high``."""
    with np.errstate(divide="ignore", invalid="ignore"):
        upto = np.where(xs <= low, 0, np.where(xs >= high, xs - (low + high) / 2, (xs - low) ** 2 / (2 * (high - low))))
    return np.where(xs[:-1] >= high, np.diff(xs), np.diff(upto, axis=1))


def _bucket_cells(df: DataFrame, minx: str, miny: str, maxx: str, maxy: str) -> DataFrame:
    bx = F.sequence(F.floor(F.col(minx) / BUCKET_M), F.floor(F.col(maxx) / BUCKET_M))
    by = F.sequence(F.floor(F.col(miny) / BUCKET_M), F.floor(F.col(maxy) / BUCKET_M))
    return df.select("*", F.explode(bx).alias("_bx")).select("*", F.explode(by).alias("_by"))


def city_cells(cities: DataFrame, frames: DataFrame, size: float = 1000.0) -> DataFrame:
    """The columns of ``cities`` but for the rings, their box, and (i, j, center_x, center_y, r) for each cell that a city covers in part.

    ``frames`` are the metros' grids. Each city's boundary is read once and
    swept row by row over the grid of its metro; r is the covered share.
    """
    boxes = city_boxes(cities).join(frames, "location_id")
    kept = [f for f in boxes.schema if f.name not in ("rings", *frames.columns[1:])]
    cells = [T.StructField("i", T.IntegerType()), T.StructField("j", T.IntegerType())]
    cells += [T.StructField(name, T.DoubleType()) for name in ("center_x", "center_y", "r")]

    def sweep(city) -> Iterator[pd.DataFrame]:
        first = max(0, int((city.minx - city.left) // size))
        xs = city.left + size * np.arange(first, min(city.nx, int((city.maxx - city.left) // size) + 1) + 1)
        edges = ring_edges(city.rings)
        for j in range(max(0, int((city.miny - city.bottom) // size)), min(city.ny, int((city.maxy - city.bottom) // size) + 1)):
            y0 = city.bottom + j * size
            shares = row_shares(edges, xs, y0, y0 + size) if len(xs) > 1 else np.empty(0)
            at = np.flatnonzero(shares > 0)
            yield pd.DataFrame({"i": at + first, "j": j, "center_x": xs[at] + size / 2, "center_y": y0 + size / 2, "r": shares[at]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for city in (c for batch in batches for c in batch.itertuples(index=False)):
            rows = list(sweep(city))
            if rows:
                yield pd.concat(rows).assign(**{f.name: getattr(city, f.name) for f in kept})

    # Few rows, much work in each: a fixed number of tasks keeps them apart.
    spread = boxes.dropna(subset=["minx"]).repartition(cities.sparkSession.sparkContext.defaultParallelism, "location_id", "city")
    return spread.mapInPandas(run, T.StructType(kept + cells))


def points_in_polygons(points: DataFrame, bounds: DataFrame) -> DataFrame:
    """Each point paired with every boundary whose even-odd region contains it (ray casting)."""
    boxes = city_boxes(bounds.select("city", "state", "rings"))
    edges = F.flatten(F.transform("rings", lambda ring: F.transform(
        F.sequence(F.lit(0), F.size(ring) - 2),
        lambda k: F.struct(ring[k]["x"].alias("x1"), ring[k]["y"].alias("y1"),
                           ring[k + 1]["x"].alias("x2"), ring[k + 1]["y"].alias("y2")))))
    cb = _bucket_cells(boxes.withColumn("_edges", edges).drop("rings"), "minx", "miny", "maxx", "maxy")
    pts = points.withColumn("_bx", F.floor(F.col("x_m") / BUCKET_M)).withColumn("_by", F.floor(F.col("y_m") / BUCKET_M))
    j = pts.join(cb, ["_bx", "_by"]).filter(
        F.col("x_m").between(F.col("minx"), F.col("maxx")) & F.col("y_m").between(F.col("miny"), F.col("maxy")))
    x, y = F.col("x_m"), F.col("y_m")

    def crossing(acc, e):
        straddles = (e["y1"] > y) != (e["y2"] > y)
        hit = straddles & (x < e["x1"] + F.try_divide((y - e["y1"]) * (e["x2"] - e["x1"]), e["y2"] - e["y1"]))
        return acc + F.when(hit, F.lit(1)).otherwise(F.lit(0))

    inside = F.aggregate("_edges", F.lit(0), crossing) % 2 == 1
    return j.filter(inside).drop("_bx", "_by", "_edges", "minx", "maxx", "miny", "maxy")
