"""The tagged trend-event table and its routing.

Activations, deactivations, window statistics and tile indexes share one
schema: a type tag plus one nullable struct per kind, so they can be unioned,
stored and routed with plain filters instead of side outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrotrends.config import EVENT_ACTIVATED, EVENT_DEACTIVATED, EVENT_STATS, EVENT_TILE_INDEX, TREND_LOCAL
from metrotrends.operators.catalog import activations
from metrotrends.operators.tiles import stats_events, tile_index

ACTIVATED_TYPE = "struct<name:string,keywords:array<string>,centroid:array<double>,sample_messages:array<string>>"
STATS_TYPE = ("struct<window_start_s:bigint,window_end_s:bigint,count:bigint,geo_stats:array<struct<zoom:int,"
              "stats:array<struct<tileX:int,tileY:int,totalCount:bigint,pointsCount:bigint,"
              "sampledPoints:array<struct<lat:double,lon:double,count:bigint>>>>>>>")
TILE_INDEX_TYPE = "array<struct<zoom:int,tiles:array<string>>>"


def _frame(df: DataFrame, event_type, event_time, location_ids, activated=None, stats=None, index=None) -> DataFrame:
    return df.select(
        F.lit(event_type).alias("event_type") if isinstance(event_type, str) else event_type.alias("event_type"),
        "trend_id", F.lit(TREND_LOCAL).alias("trend_type"), "topic", event_time.alias("event_time"),
        location_ids.alias("location_ids"),
        (activated if activated is not None else F.lit(None)).cast(ACTIVATED_TYPE).alias("activated"),
        (stats if stats is not None else F.lit(None)).cast(STATS_TYPE).alias("stats"),
        (index if index is not None else F.lit(None)).cast(TILE_INDEX_TYPE).alias("tile_index"))


def to_events(detections: DataFrame, tiles: DataFrame) -> DataFrame:
    """All events of local trends in the tagged schema, unioned by name."""
    life = detections.filter(F.col("event_type").isin(EVENT_ACTIVATED, EVENT_DEACTIVATED))
    lifecycle = _frame(
        life, F.col("event_type"), F.col("event_time"), F.array(F.col("location_id")),
        activated=F.when(F.col("event_type") == EVENT_ACTIVATED, F.struct(
            "name", "keywords", F.col("centroid").cast("array<double>").alias("centroid"), "sample_messages")))
    st = stats_events(tiles, detections)
    stats = _frame(st, EVENT_STATS, F.timestamp_seconds("window_end_s"), F.array(F.col("location_id")),
                   stats=F.struct("window_start_s", "window_end_s", "count", "geo_stats"))
    act = activations(detections, ["topic", "location_id"])
    idx = tile_index(tiles).join(act, "trend_id")
    index = _frame(idx, EVENT_TILE_INDEX, F.col("window_start") + F.expr("INTERVAL 5 MINUTES"),
                   F.array(F.col("location_id")),
                   index=F.transform(F.map_entries("tiles"), lambda e: F.struct(e["key"].alias("zoom"),
                                                                                e["value"].alias("tiles"))))
    return lifecycle.unionByName(stats).unionByName(index)


def route_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(statistics events for the series and tile writers, the rest for the catalog)."""
    is_stats = F.col("event_type") == EVENT_STATS
    return events.filter(is_stats), events.filter(~is_stats)
