"""Metro geography jobs: lookups, city boundaries, 1 km grids and areal surfaces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrotrends.operators import spatial as S
from metrotrends.operators.heat import planned_series
from metrotrends.plans.heat import valid_heat
from metrotrends.sources import tables


def metros_by_level(spark: SparkSession, root: str) -> DataFrame:
    """Metros grouped by state and by region, with member ids and names."""
    m = tables.metros(spark, root)

    def level(name: str, col: str) -> DataFrame:
        g = m.groupBy(F.col(col).alias("value")).agg(
            F.sort_array(F.collect_set(F.struct("location_id", "name"))).alias("_m"))
        return g.select(F.lit(name).alias("level"), "value",
                        F.transform("_m", lambda s: s["location_id"]).alias("location_ids"),
                        F.transform("_m", lambda s: s["name"]).alias("names"))

    return level("state", "state").unionByName(level("region", "region"))


def joined_cities(spark: SparkSession, root: str) -> DataFrame:
    return S.city_metro_join(tables.metros(spark, root), tables.city_bounds(spark, root))


def city_metro_join(spark: SparkSession, root: str) -> DataFrame:
    """City boundaries and populations attached to each metro through its city list."""
    return joined_cities(spark, root).drop("rings")


def grid_cover(spark: SparkSession, root: str) -> DataFrame:
    """1 km cells over each metro's joint city box."""
    return S.grid_cover(joined_cities(spark, root))


def weighted_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per (cell, populated city): covered share r and population weight w within the metro."""
    listed = joined_cities(spark, root)
    cities = listed.filter(F.col("population").isNotNull())
    totals = cities.groupBy("location_id").agg(F.sum("population").alias("_pop"))
    ov = S.city_cells(cities, S.grid_frames(listed))
    return ov.join(totals, "location_id").withColumn("w", F.col("population") / F.col("_pop"))


def _scaled(df: DataFrame, raw: str) -> DataFrame:
    top = df.groupBy("location_id").agg(F.max(raw).alias("_top"))
    return df.join(top, "location_id").withColumn("intensity", F.col(raw) / F.col("_top"))


def areal_grid_overlay(spark: SparkSession, root: str, total: int = 1000) -> DataFrame:
    """Each metro's population spread over its grid by areal overlap."""
    ov = weighted_overlap(spark, root)
    cells = ov.groupBy("location_id", "i", "j", "center_x", "center_y").agg(
        F.sum(F.col("w") * F.col("r")).alias("_raw"),
        F.sum(F.floor(F.lit(total) * F.col("w") * F.col("r"))).alias("count"))
    out = _scaled(cells.filter(F.col("_raw") > 0), "_raw")
    return out.select("location_id", "i", "j", "center_x", "center_y", "intensity", F.col("count").cast("long"))


def kernel_surface(spark: SparkSession, root: str, total: int = 1000) -> DataFrame:
    """Gaussian kernel surface from population-weighted city centres, scaled to a maximum of 1."""
    ov = weighted_overlap(spark, root)
    cx = (F.col("minx") + F.col("maxx")) / 2
    cy = (F.col("miny") + F.col("maxy")) / 2
    s = 0.2 * (F.col("maxx") - F.col("minx"))
    d2 = F.pow(F.col("center_x") - cx, 2) + F.pow(F.col("center_y") - cy, 2)
    k = F.col("w") * F.exp(-d2 / (2 * s * s))
    cells = ov.groupBy("location_id", "i", "j", "center_x", "center_y").agg(F.sum(k).alias("_raw"))
    out = _scaled(cells.filter(F.col("_raw") > 0), "_raw")
    return out.select("location_id", "i", "j", "center_x", "center_y", "intensity",
                      F.floor(F.lit(total) * F.col("_raw")).cast("long").alias("count"))


def allocate_quota(spark: SparkSession, root: str, total: int = 1000) -> DataFrame:
    """A fixed message quota split among each metro's cities by population, remainder dropped."""
    c = joined_cities(spark, root).filter(F.col("population").isNotNull())
    totals = c.groupBy("location_id").agg(F.sum("population").alias("_pop"))
    j = c.join(totals, "location_id")
    return j.select("location_id", "city", "state", "population",
                    F.floor(F.lit(total) * F.col("population") / F.col("_pop")).cast("long").alias("quota"))


def modulate_surface(spark: SparkSession, root: str, total: int = 1000) -> DataFrame:
    """Each story's surface per step, scaled by its planned volume curve."""
    series = planned_series(tables.story_curves(spark, root))
    vmax = series.groupBy("story_id", "location_id").agg(F.max("value").alias("_vmax"))
    series = series.join(vmax, ["story_id", "location_id"])
    surface = areal_grid_overlay(spark, root).select("location_id", "i", "j", F.col("intensity").alias("_cell"))
    j = series.join(surface, "location_id")
    scaled = F.col("_cell") * F.pow(F.try_divide(F.col("value"), F.col("_vmax")), 1.5)
    intensity = F.when((F.col("_vmax") == 0) | (scaled < 0.05) | scaled.isNull(), F.lit(0.0)).otherwise(scaled)
    return j.select("story_id", "location_id", "ts", "i", "j", intensity.alias("intensity")).withColumn(
        "count", F.floor(F.lit(total) * F.col("intensity")).cast("long"))


def points_in_cities(spark: SparkSession, root: str) -> DataFrame:
    """Every heatmap point tagged with each city boundary containing it."""
    pts = valid_heat(spark, root).select("story_id", "location_id", "ts", "x_m", "y_m")
    return S.points_in_polygons(pts, tables.city_bounds(spark, root)).select(
        "story_id", "location_id", "ts", "x_m", "y_m", "city", "state")


# Reference SQL (DuckDB dialect).
METROS_BY_LEVEL_SQL = r"""
WITH m AS (SELECT DISTINCT location_id, name, state, region FROM metros)
SELECT 'state' AS level, state AS value, list(location_id ORDER BY location_id) AS location_ids,
       list(name ORDER BY location_id) AS names FROM m GROUP BY state
UNION ALL
SELECT 'region', region, list(location_id ORDER BY location_id), list(name ORDER BY location_id) FROM m GROUP BY region
"""

_CITY_JOIN = r"""
j AS (SELECT m.location_id, c.city, c.state, c.population, CAST(len(c.rings) AS INTEGER) AS rings_n, c.rings
      FROM (SELECT location_id, state, unnest(cities) AS city FROM metros) m
      JOIN city_bounds c ON c.city = m.city AND c.state = m.state)
"""

CITY_METRO_JOIN_SQL = "WITH " + _CITY_JOIN + " SELECT location_id, city, state, population, rings_n FROM j"

ALLOCATE_QUOTA_SQL = "WITH " + _CITY_JOIN + r""",
p AS (SELECT * FROM j WHERE population IS NOT NULL),
tot AS (SELECT location_id, sum(population) AS s FROM p GROUP BY location_id)
SELECT p.location_id, p.city, p.state, p.population, CAST(floor(1000 * p.population / tot.s) AS BIGINT) AS quota
FROM p JOIN tot USING (location_id)
"""

GRID_COVER_SQL = "WITH " + _CITY_JOIN + r""",
pts AS (SELECT location_id, unnest(flatten(rings)) AS p FROM j),
b AS (SELECT location_id, min(p.x) AS minx, max(p.x) AS maxx, min(p.y) AS miny, max(p.y) AS maxy
      FROM pts GROUP BY location_id),
g AS (SELECT *, CAST(greatest(1, floor((maxx - minx) / 1000)) AS BIGINT) AS nx,
             CAST(greatest(1, floor((maxy - miny) / 1000)) AS BIGINT) AS ny FROM b),
gi AS (SELECT *, unnest(range(nx)) AS i FROM g),
gij AS (SELECT *, unnest(range(ny)) AS j FROM gi)
SELECT location_id, CAST(i AS INTEGER) AS i, CAST(j AS INTEGER) AS j, minx + i * 1000 AS x0, miny + j * 1000 AS y0,
       minx + i * 1000 + 1000 AS x1, miny + j * 1000 + 1000 AS y1, minx + i * 1000 + 500 AS center_x,
       miny + j * 1000 + 500 AS center_y
FROM gij
"""

POINTS_IN_CITIES_SQL = r"""
WITH h AS (SELECT *, abs(x) > 180 AS m FROM heat_points),
v AS (SELECT story_id, location_id, ts,
             CASE WHEN m THEN x ELSE 6378137 * radians(x) END AS x_m,
             CASE WHEN m THEN y ELSE 6378137 * asinh(tan(radians(y))) END AS y_m
      FROM h WHERE (m AND abs(x) <= pi() * 6378137 AND abs(y) <= pi() * 6378137)
                OR (NOT m AND abs(y) <= 85.0511287798)),
rings AS (SELECT city, state, unnest(rings) AS ring FROM city_bounds),
edges AS (SELECT city, state, ring[k].x AS x1, ring[k].y AS y1, ring[k + 1].x AS x2, ring[k + 1].y AS y2
          FROM (SELECT city, state, ring, unnest(range(1, len(ring))) AS k FROM rings)),
cities AS (SELECT DISTINCT city, state FROM city_bounds),
hits AS (SELECT v.story_id, v.location_id, v.ts, v.x_m, v.y_m, e.city, e.state,
                sum(CASE WHEN (e.y1 > v.y_m) <> (e.y2 > v.y_m)
                          AND v.x_m < e.x1 + (v.y_m - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) THEN 1 ELSE 0 END) AS c
         FROM (SELECT *, row_number() OVER () AS rid FROM v) v JOIN edges e ON true
         GROUP BY v.rid, v.story_id, v.location_id, v.ts, v.x_m, v.y_m, e.city, e.state)
SELECT story_id, location_id, ts, x_m, y_m, city, state FROM hits WHERE c % 2 = 1
"""
