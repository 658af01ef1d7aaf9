"""Catalog and map-viewer jobs over the detector's trend events and published statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrotrends.operators import catalog as C
from metrotrends.operators import tiles as TL
from metrotrends.sources import tables


def catalog(spark: SparkSession, root: str) -> DataFrame:
    return C.build_catalog(tables.detections(spark, root), tables.tile_stats(spark, root))


def build_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One row per trend: name, topic, locations, life span, tile index and time points."""
    return catalog(spark, root).select(*C.CATALOG_COLUMNS)


def export_catalog_json(spark: SparkSession, root: str) -> DataFrame:
    """Each catalog row as the viewer's JSON entry."""
    return C.catalog_entries(tables.detections(spark, root), tables.tile_stats(spark, root))


# The map's filter panel starts on local sport trends of the first metro.
DEFAULT_FILTER = {"topic": "SPORT", "location_id": 1, "is_global": False}


def filter_trends(spark: SparkSession, root: str, topic: str = DEFAULT_FILTER["topic"],
                  location_id: int = DEFAULT_FILTER["location_id"],
                  is_global: bool = DEFAULT_FILTER["is_global"]) -> DataFrame:
    """Catalog trends of one topic and location, local or global."""
    return C.filter_trends(catalog(spark, root), topic, location_id, is_global)


def topic_counts(spark: SparkSession, root: str, location_id: int | None = None) -> DataFrame:
    """Local and global trend counts per topic, overall or for one location."""
    return C.topic_counts(catalog(spark, root), location_id)


def trends_by_location(spark: SparkSession, root: str) -> DataFrame:
    return C.trends_by_location(catalog(spark, root), tables.metros(spark, root))


def trends_by_region(spark: SparkSession, root: str) -> DataFrame:
    return C.trends_by_region(catalog(spark, root), tables.metros(spark, root))


def default_trend(spark: SparkSession, root: str) -> DataFrame:
    return C.default_trend(catalog(spark, root))


def trend_volume(spark: SparkSession, root: str) -> DataFrame:
    """Messages per trend and window from the latest emission of each tile."""
    return TL.trend_volume(tables.tile_stats(spark, root))


def ordered_series(spark: SparkSession, root: str) -> DataFrame:
    return TL.ordered_series(trend_volume(spark, root))


def tile_index(spark: SparkSession, root: str) -> DataFrame:
    return TL.tile_index(tables.tile_stats(spark, root))


def viewport_tiles(spark: SparkSession, root: str) -> DataFrame:
    return TL.viewport_tiles(tables.map_requests(spark, root), tables.tile_stats(spark, root))


def stats_events(spark: SparkSession, root: str) -> DataFrame:
    return TL.stats_events(tables.tile_stats(spark, root), tables.detections(spark, root))


def metro_topic_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per metro and topic: trends, live trends, their published volume and the busiest one."""
    cat = catalog(spark, root)
    vol = trend_volume(spark, root).groupBy("trend_id").agg(F.sum("count").alias("volume"))
    t = cat.join(vol, "trend_id", "left").select(
        F.explode("location_ids").alias("location_id"), "topic", "trend_id", "is_active",
        F.coalesce("volume", F.lit(0)).cast("long").alias("volume"))
    agg = t.groupBy("location_id", "topic").agg(
        F.count(F.lit(1)).alias("trends"), F.count_if("is_active").alias("active"),
        F.sum("volume").alias("messages"),
        F.min_by("trend_id", F.struct((-F.col("volume")).alias("v"), F.col("trend_id").alias("t"))).alias("busiest"))
    return agg.select("location_id", "topic", "trends", "active", F.col("messages").cast("long"), "busiest")


# Reference SQL (DuckDB dialect) over the tables registered as views.
CATALOG_CTES = r"""
act AS (
  SELECT trend_id, arg_min(name, seq) AS name, arg_min(event_time, seq) AS t, arg_min(location_id, seq) AS loc
  FROM detections WHERE event_type = 'TREND_ACTIVATED' GROUP BY trend_id),
s AS (
  SELECT trend_id, arg_min(topic, seq) AS topic, list_sort(list_distinct(list(location_id))) AS location_ids,
         min(event_time) AS first_time,
         max(CASE WHEN event_type = 'TREND_DEACTIVATED' THEN event_time END) AS expired_at
  FROM detections GROUP BY trend_id),
cat AS (
  SELECT s.trend_id, regexp_replace(act.name, '\s+', '', 'g') AS name, s.topic, s.location_ids,
         false AS is_global, s.expired_at IS NULL AS is_active, coalesce(act.t, s.first_time) AS started_at,
         s.expired_at
  FROM s LEFT JOIN act USING (trend_id))
"""

BUILD_CATALOG_SQL = "WITH " + CATALOG_CTES + r""",
z AS (SELECT trend_id, zoom, list_sort(list_distinct(list(CAST(tile_x AS VARCHAR) || '_' || CAST(tile_y AS VARCHAR))))
        AS names FROM tile_stats GROUP BY trend_id, zoom),
idx AS (SELECT trend_id, map_from_entries(list(struct_pack(k := zoom, v := names))) AS tile_index
        FROM z GROUP BY trend_id),
pts AS (SELECT trend_id, list_sort(list_distinct(list(window_start))) AS timeseries_points
        FROM tile_stats GROUP BY trend_id)
SELECT cat.*, coalesce(idx.tile_index, MAP {}) AS tile_index, coalesce(pts.timeseries_points, []) AS timeseries_points
FROM cat LEFT JOIN idx USING (trend_id) LEFT JOIN pts USING (trend_id)
"""

TOPIC_COUNTS_SQL = "WITH " + CATALOG_CTES + r""",
topics AS (SELECT unnest(['SPORT', 'FINANCES', 'TECH', 'ENTERTAINMENT', 'POLITICS']) AS topic)
SELECT t.topic, count(c.trend_id) FILTER (WHERE NOT c.is_global) AS local,
       count(c.trend_id) FILTER (WHERE c.is_global) AS global
FROM topics t LEFT JOIN cat c ON c.topic = t.topic GROUP BY t.topic
"""

TRENDS_BY_LOCATION_SQL = "WITH " + CATALOG_CTES + r""",
per AS (SELECT unnest(location_ids) AS location_id, trend_id, is_global FROM cat)
SELECT m.location_id, m.name,
       coalesce(list_sort(list_distinct(list(p.trend_id) FILTER (WHERE NOT p.is_global))), []) AS local_trends,
       coalesce(list_sort(list_distinct(list(p.trend_id) FILTER (WHERE p.is_global))), []) AS global_trends
FROM metros m LEFT JOIN per p USING (location_id) GROUP BY m.location_id, m.name
"""

TRENDS_BY_REGION_SQL = "WITH " + CATALOG_CTES + r""",
per AS (SELECT unnest(location_ids) AS location_id, trend_id, is_global FROM cat),
r AS (SELECT region, CAST(count(*) AS INTEGER) AS metros, arg_min(name, location_id) AS first FROM metros GROUP BY region),
c AS (SELECT m.region, count(DISTINCT p.trend_id) FILTER (WHERE NOT p.is_global) AS local,
             count(DISTINCT p.trend_id) FILTER (WHERE p.is_global) AS global
      FROM per p JOIN metros m USING (location_id) GROUP BY m.region)
SELECT r.region, CASE WHEN r.metros > 1 THEN r.first || ' + ' || CAST(r.metros - 1 AS VARCHAR) ELSE r.first END
         AS label, r.metros, coalesce(c.local, 0) AS local, coalesce(c.global, 0) AS global
FROM r LEFT JOIN c USING (region)
"""

DEFAULT_TREND_SQL = "WITH " + CATALOG_CTES + r""",
per AS (SELECT unnest(location_ids) AS location_id, trend_id, is_global, started_at FROM cat)
SELECT location_id, trend_id, is_global FROM per
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY is_global DESC, started_at, trend_id) = 1
"""

LATEST_TILES_CTE = r"""
lt AS (SELECT * FROM tile_stats QUALIFY row_number() OVER (
         PARTITION BY trend_id, window_start, zoom, tile_x, tile_y ORDER BY emitted_at DESC, total_count DESC) = 1)
"""

TREND_VOLUME_SQL = "WITH " + LATEST_TILES_CTE + r"""
SELECT trend_id, window_start, window_start + INTERVAL 5 MINUTE AS window_end, sum(total_count) AS count
FROM lt WHERE zoom = 3 GROUP BY trend_id, window_start
"""

TILE_INDEX_SQL = r"""
WITH z AS (SELECT trend_id, window_start, zoom,
                  list_sort(list_distinct(list(CAST(tile_x AS VARCHAR) || '_' || CAST(tile_y AS VARCHAR)))) AS names
           FROM tile_stats GROUP BY ALL)
SELECT trend_id, window_start, map_from_entries(list(struct_pack(k := zoom, v := names))) AS tiles
FROM z GROUP BY trend_id, window_start
"""

VIEWPORT_TILES_SQL = "WITH " + LATEST_TILES_CTE + r""",
r AS (SELECT request_id, trend_id, window_start,
             CASE WHEN zoom >= 12 THEN 12 WHEN zoom >= 9 THEN 9 WHEN zoom >= 6 THEN 6 WHEN zoom >= 3 THEN 3 END AS z,
             nw_lat, nw_lon, se_lat, se_lon FROM map_requests),
c AS (SELECT *, CAST(pow(2, z) AS BIGINT) AS n FROM r WHERE z IS NOT NULL),
t AS (SELECT *,
        CAST(((floor((nw_lon + 180) / 360 * n) % n) + n) % n AS BIGINT) AS xa,
        CAST(((floor((se_lon + 180) / 360 * n) % n) + n) % n AS BIGINT) AS xb,
        CAST(least(greatest(floor((1 - asinh(tan(radians(nw_lat))) / pi()) / 2 * n), 0), n - 1) AS BIGINT) AS ya,
        CAST(least(greatest(floor((1 - asinh(tan(radians(se_lat))) / pi()) / 2 * n), 0), n - 1) AS BIGINT) AS yb
      FROM c)
SELECT t.request_id, CAST(t.z AS INTEGER) AS zoom, lt.tile_x, lt.tile_y, lt.total_count, lt.points_count
FROM t JOIN lt ON lt.trend_id = t.trend_id AND lt.window_start = t.window_start AND lt.zoom = t.z
WHERE lt.tile_x BETWEEN least(xa, xb) AND greatest(xa, xb) AND lt.tile_y BETWEEN least(ya, yb) AND greatest(ya, yb)
"""

METRO_TOPIC_SUMMARY_SQL = "WITH " + CATALOG_CTES + ", " + LATEST_TILES_CTE + r""",
vol AS (SELECT trend_id, sum(total_count) AS volume FROM lt WHERE zoom = 3 GROUP BY trend_id),
per AS (SELECT unnest(c.location_ids) AS location_id, c.topic, c.trend_id, c.is_active,
               coalesce(v.volume, 0) AS volume FROM cat c LEFT JOIN vol v USING (trend_id))
SELECT location_id, topic, count(*) AS trends, count(*) FILTER (WHERE is_active) AS active,
       CAST(sum(volume) AS BIGINT) AS messages, arg_min(trend_id, (-volume, trend_id)) AS busiest
FROM per GROUP BY location_id, topic
"""

FILTER_TRENDS_SQL = "WITH " + CATALOG_CTES + r"""
SELECT trend_id, name, started_at, is_active FROM cat
WHERE topic = 'SPORT' AND list_contains(location_ids, 1) AND NOT is_global
"""

ORDERED_SERIES_SQL = "WITH " + LATEST_TILES_CTE + r""",
v AS (SELECT trend_id, window_start, sum(total_count) AS count FROM lt WHERE zoom = 3 GROUP BY trend_id, window_start)
SELECT trend_id, list(struct_pack(ts := window_start, value := count) ORDER BY window_start) AS points,
       CAST(count(*) AS INTEGER) AS n, sum(count) AS total
FROM v GROUP BY trend_id
"""

WRITE_SERIES_FILES_SQL = "WITH " + LATEST_TILES_CTE + r""",
v AS (SELECT trend_id, window_start, sum(total_count) AS count FROM lt WHERE zoom = 3 GROUP BY trend_id, window_start),
pre AS (SELECT trend_id, arg_min(location_id, seq) AS prefix FROM detections
        WHERE event_type = 'TREND_ACTIVATED' GROUP BY trend_id)
SELECT v.trend_id, v.window_start, CAST(pre.prefix AS VARCHAR) || '__' || v.trend_id || '/timeseries.json' AS path,
       '{"timestamp":"' || strftime(v.window_start AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') || '","count":'
       || CAST(v.count AS VARCHAR) || '}' AS line, v.count
FROM v JOIN pre USING (trend_id)
"""
