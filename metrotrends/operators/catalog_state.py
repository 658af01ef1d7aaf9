"""Mergeable catalog state: partial aggregates per trend that fold in any order.

Every field merges with an idempotent, order-free function (min, max, set
union), so folding the same events and statistics in any batching, order or
with replays yields the same state, and therefore the same catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrotrends.config import EVENT_ACTIVATED, EVENT_DEACTIVATED
from metrotrends.operators.catalog import CATALOG_COLUMNS, tile_name

STATE_COLUMNS = ["trend_id", "first", "act", "locs", "first_time", "expired", "has_event", "names", "windows"]


def partial_state(events: DataFrame, tiles: DataFrame) -> DataFrame:
    is_act = F.col("event_type") == EVENT_ACTIVATED
    ev = events.groupBy("trend_id").agg(
        F.min(F.struct("seq", "topic")).alias("first"),
        F.min(F.when(is_act, F.struct("seq", "name", "event_time", "location_id"))).alias("act"),
        F.collect_set("location_id").alias("locs"),
        F.min("event_time").alias("first_time"),
        F.max(F.when(F.col("event_type") == EVENT_DEACTIVATED, F.col("event_time"))).alias("expired"),
        F.lit(True).alias("has_event"))
    tl = tiles.groupBy("trend_id").agg(
        F.collect_set(F.struct(F.col("zoom"), tile_name(F.col("tile_x"), F.col("tile_y")).alias("name"))).alias("names"),
        F.collect_set("window_start").alias("windows"))
    j = ev.join(tl, "trend_id", "full")
    return j.select(
        "trend_id", "first", "act", F.coalesce("locs", F.array().cast("array<int>")).alias("locs"), "first_time",
        "expired", F.coalesce("has_event", F.lit(False)).alias("has_event"),
        F.coalesce("names", F.array().cast("array<struct<zoom:int,name:string>>")).alias("names"),
        F.coalesce("windows", F.array().cast("array<timestamp>")).alias("windows"))


def merge_states(states: DataFrame) -> DataFrame:
    return states.groupBy("trend_id").agg(
        F.min("first").alias("first"), F.min("act").alias("act"),
        F.array_distinct(F.flatten(F.collect_list("locs"))).alias("locs"),
        F.min("first_time").alias("first_time"), F.max("expired").alias("expired"),
        F.max("has_event").alias("has_event"),
        F.array_distinct(F.flatten(F.collect_list("names"))).alias("names"),
        F.array_distinct(F.flatten(F.collect_list("windows"))).alias("windows")).select(*STATE_COLUMNS)


def catalog_from_state(state: DataFrame) -> DataFrame:
    """The catalog rows (as build_catalog) of trends that have at least one event."""
    s = state.filter(F.col("has_event"))
    zooms = F.array_sort(F.array_distinct(F.transform("names", lambda n: n["zoom"])))
    index = F.map_from_entries(F.transform(zooms, lambda z: F.struct(
        z.alias("zoom"), F.array_sort(F.transform(F.filter("names", lambda n: n["zoom"] == z),
                                                  lambda n: n["name"])).alias("names"))))
    return s.select(
        "trend_id", F.regexp_replace(F.col("act.name"), r"\s+", "").alias("name"),
        F.col("first.topic").alias("topic"), F.array_sort("locs").alias("location_ids"),
        F.lit(False).alias("is_global"), F.col("expired").isNull().alias("is_active"),
        F.coalesce(F.col("act.event_time"), F.col("first_time")).alias("started_at"),
        F.col("expired").alias("expired_at"), index.alias("tile_index"),
        F.array_sort("windows").alias("timeseries_points")).select(*CATALOG_COLUMNS)
