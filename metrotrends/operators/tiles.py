"""Published window statistics: latest tile emissions, volume series, tile indexes,
viewport lookups and the nested statistics events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrotrends.config import EVENT_STATS, TREND_LOCAL
from metrotrends.functions.geo import tile_x, tile_y
from metrotrends.operators.catalog import activations, tile_name

TILE_KEY = ["trend_id", "window_start", "zoom", "tile_x", "tile_y"]


def latest_tiles(tiles: DataFrame) -> DataFrame:
    """Of the emissions of one tile, the one with the latest emitted_at, then the largest total."""
    cols = [c for c in tiles.columns if c not in TILE_KEY]
    agg = tiles.groupBy(*TILE_KEY).agg(
        F.max_by(F.struct(*cols), F.struct(F.col("emitted_at"), F.col("total_count"))).alias("_t"))
    return agg.select(*TILE_KEY, *[F.col(f"_t.{c}").alias(c) for c in cols])


def trend_volume(tiles: DataFrame, zoom: int = 3) -> DataFrame:
    """Messages per trend and 5-minute window: the sum of its latest tiles at one zoom."""
    lt = latest_tiles(tiles.select(*TILE_KEY, "total_count", "emitted_at")).filter(F.col("zoom") == zoom)
    return lt.groupBy("trend_id", "window_start").agg(F.sum("total_count").alias("count")).select(
        "trend_id", "window_start", (F.col("window_start") + F.expr("INTERVAL 5 MINUTES")).alias("window_end"),
        "count")


def ordered_series(volume: DataFrame) -> DataFrame:
    """One time-ordered (ts, value) array per trend, with its length and total."""
    agg = volume.groupBy("trend_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("window_start").alias("ts"),
                                             F.col("count").alias("value")))).alias("points"),
        F.sum("count").alias("total"))
    return agg.select("trend_id", "points", F.size("points").cast("int").alias("n"), "total")


def tile_index(tiles: DataFrame) -> DataFrame:
    """Per trend and window: zoom to the sorted distinct tile names holding statistics."""
    per_zoom = tiles.groupBy("trend_id", "window_start", "zoom").agg(
        F.sort_array(F.collect_set(tile_name(F.col("tile_x"), F.col("tile_y")))).alias("names"))
    return per_zoom.groupBy("trend_id", "window_start").agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("zoom", "names")))).alias("tiles"))


def stored_zoom(zoom, stored=(3, 6, 9, 12)):
    """The largest stored zoom not above the requested one; null below the smallest."""
    expr = F.lit(None).cast("int")
    for z in sorted(stored):
        expr = F.when(zoom >= z, F.lit(z)).otherwise(expr)
    return expr


def viewport_tiles(requests: DataFrame, tiles: DataFrame, stored=(3, 6, 9, 12)) -> DataFrame:
    """For each map request, the latest stored tiles of its trend and window inside the viewport."""
    z = stored_zoom(F.col("zoom"), stored)
    r = requests.select("request_id", "trend_id", "window_start", z.alias("zoom"), "nw_lat", "nw_lon", "se_lat",
                        "se_lon").filter(F.col("zoom").isNotNull())
    x1, x2 = tile_x(F.col("nw_lon"), F.col("zoom")), tile_x(F.col("se_lon"), F.col("zoom"))
    y1, y2 = tile_y(F.col("nw_lat"), F.col("zoom")), tile_y(F.col("se_lat"), F.col("zoom"))
    r = r.select("request_id", "trend_id", "window_start", "zoom",
                 F.least(x1, x2).alias("x_lo"), F.greatest(x1, x2).alias("x_hi"),
                 F.least(y1, y2).alias("y_lo"), F.greatest(y1, y2).alias("y_hi"))
    lt = latest_tiles(tiles.select(*TILE_KEY, "total_count", "points_count", "emitted_at"))
    j = r.join(lt, ["trend_id", "window_start", "zoom"]).filter(
        F.col("tile_x").between(F.col("x_lo"), F.col("x_hi")) & F.col("tile_y").between(F.col("y_lo"), F.col("y_hi")))
    return j.select("request_id", "zoom", "tile_x", "tile_y", "total_count", "points_count")


def stats_events(tiles: DataFrame, events: DataFrame) -> DataFrame:
    """Nested per-window statistics events of activated local trends."""
    act = activations(events, ["topic", "location_id"]).select("trend_id", "topic", "location_id")
    lt = latest_tiles(tiles).join(act.select("trend_id"), "trend_id", "left_semi")
    per_zoom = lt.groupBy("trend_id", "window_start", "zoom").agg(
        F.sort_array(F.collect_list(F.struct(
            F.col("tile_x").alias("tileX"), F.col("tile_y").alias("tileY"),
            F.col("total_count").alias("totalCount"), F.col("points_count").alias("pointsCount"),
            F.col("sampled_points").alias("sampledPoints")))).alias("stats"),
        F.sum("total_count").alias("_zsum"))
    per_window = per_zoom.groupBy("trend_id", "window_start").agg(
        F.sort_array(F.collect_list(F.struct(F.col("zoom"), F.col("stats")))).alias("geo_stats"),
        F.sum(F.when(F.col("zoom") == 3, F.col("_zsum"))).alias("count"))
    j = per_window.join(act, "trend_id")
    return j.select(
        F.lit(EVENT_STATS).alias("event_type"), "trend_id", F.lit(TREND_LOCAL).alias("trend_type"), "topic",
        "location_id", F.unix_seconds("window_start").alias("window_start_s"),
        (F.unix_seconds("window_start") + 300).alias("window_end_s"), "count", "geo_stats")
