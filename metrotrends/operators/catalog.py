"""Trend catalog: one row per trend, folded from trend events and window statistics,
and the map viewer's queries over it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrotrends.config import EVENT_ACTIVATED, EVENT_DEACTIVATED, TOPICS

CATALOG_COLUMNS = ["trend_id", "name", "topic", "location_ids", "is_global", "is_active", "started_at",
                   "expired_at", "tile_index", "timeseries_points"]


def activations(events: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each trend id's lowest-seq activation: (trend_id, seq, topic, location_id, event_time, name,
    keywords, centroid, sample_messages), or only ``columns`` of them."""
    cols = [c for c in ["seq", "topic", "location_id", "event_time", "name", "keywords", "centroid",
                        "sample_messages"] if c in events.columns and (columns is None or c in columns)]
    act = events.filter(F.col("event_type") == EVENT_ACTIVATED)
    agg = act.groupBy("trend_id").agg(F.min_by(F.struct(*cols), F.col("seq")).alias("_a"))
    return agg.select("trend_id", *[F.col(f"_a.{c}").alias(c) for c in cols])


def tile_name(x: Column, y: Column) -> Column:
    return F.concat(x.cast("string"), F.lit("_"), y.cast("string"))


def tile_index_by_trend(tiles: DataFrame) -> DataFrame:
    """(trend_id, tile_index map<zoom, sorted distinct tile names>, timeseries_points)."""
    per_zoom = tiles.groupBy("trend_id", "zoom").agg(
        F.sort_array(F.collect_set(tile_name(F.col("tile_x"), F.col("tile_y")))).alias("names"))
    index = per_zoom.groupBy("trend_id").agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("zoom", "names")))).alias("tile_index"))
    points = tiles.groupBy("trend_id").agg(F.sort_array(F.collect_set("window_start")).alias("timeseries_points"))
    return index.join(points, "trend_id")


def trend_summary(events: DataFrame) -> DataFrame:
    """Per trend id: its activation fields, topic of the first event, all locations, start and end."""
    is_act = F.col("event_type") == EVENT_ACTIVATED
    ev = events.select("trend_id", "seq", "event_type", "topic", "location_id", "event_time", "name")
    agg = ev.groupBy("trend_id").agg(
        F.min_by(F.struct(F.col("topic")), F.col("seq")).alias("_first"),
        F.min_by(F.struct(F.col("name"), F.col("event_time"), F.col("location_id")),
                 F.when(is_act, F.col("seq"))).alias("_act"),
        F.count_if(is_act).alias("_n_act"),
        F.sort_array(F.collect_set("location_id")).alias("location_ids"),
        F.min("event_time").alias("_first_time"),
        F.max(F.when(F.col("event_type") == EVENT_DEACTIVATED, F.col("event_time"))).alias("expired_at"),
    )
    has_act = F.col("_n_act") > 0
    return agg.select(
        "trend_id",
        F.when(has_act, F.col("_act.name")).alias("raw_name"),
        F.col("_first.topic").alias("topic"),
        "location_ids",
        F.when(has_act, F.col("_act.event_time")).otherwise(F.col("_first_time")).alias("started_at"),
        "expired_at",
        F.when(has_act, F.col("_act.location_id")).alias("act_location_id"),
    )


def build_catalog(events: DataFrame, tiles: DataFrame) -> DataFrame:
    """One catalog row per trend id of ``events``; tiles of unknown ids are ignored."""
    s = trend_summary(events)
    idx = tile_index_by_trend(tiles.select("trend_id", "zoom", "tile_x", "tile_y", "window_start"))
    j = s.join(idx, "trend_id", "left")
    return j.select(
        "trend_id",
        F.regexp_replace(F.col("raw_name"), r"\s+", "").alias("name"),
        "topic", "location_ids",
        F.lit(False).alias("is_global"),
        F.col("expired_at").isNull().alias("is_active"),
        "started_at", "expired_at",
        F.coalesce("tile_index", F.create_map().cast("map<int,array<string>>")).alias("tile_index"),
        F.coalesce("timeseries_points", F.array().cast("array<timestamp>")).alias("timeseries_points"),
    )


def iso_utc(ts: Column) -> Column:
    """ISO 8601 UTC text ending in Z; milliseconds shown only when present."""
    from metrotrends.functions.text import utc_text

    whole = F.unix_micros(ts) % 1000000 == 0
    return F.when(ts.isNull(), F.lit(None).cast("string")).when(
        whole, utc_text(ts, "yyyy-MM-dd'T'HH:mm:ss'Z'")).otherwise(
        utc_text(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"))


def trend_prefix(events: DataFrame) -> DataFrame:
    """(trend_id, prefix): the activation's location, else the smallest location of the trend."""
    s = trend_summary(events)
    return s.select("trend_id", F.coalesce("act_location_id", F.array_min("location_ids")).alias("prefix"),
                    "raw_name")


def catalog_entries(events: DataFrame, tiles: DataFrame) -> DataFrame:
    """(trend_id, entry): the catalog row as the viewer's JSON object."""
    cat = build_catalog(events, tiles)
    pre = trend_prefix(events)
    j = cat.join(pre, "trend_id")
    tile_dir = F.concat(F.col("prefix").cast("string"), F.lit("__"), F.col("trend_id"))
    entry = F.struct(
        F.col("trend_id").alias("id"),
        F.col("name"),
        F.col("is_active"),
        iso_utc(F.col("started_at")).alias("started_at"),
        iso_utc(F.col("expired_at")).alias("expired_at"),
        F.col("is_global"),
        F.col("topic"),
        F.transform("location_ids", lambda l: F.struct(l.alias("locationId"))).alias("locations"),
        F.coalesce(F.regexp_replace(F.lower(F.col("raw_name")), r"\s+", "-"), F.col("trend_id")).alias(
            "heatmap_filename"),
        (tile_dir).alias("tile_dir"),
        F.concat(tile_dir, F.lit("/timeseries.json")).alias("timeseries_url"),
        F.col("tile_index"),
        F.transform("timeseries_points", lambda t: iso_utc(t)).alias("timeseries_points"),
    )
    return j.select("trend_id", F.to_json(entry, {"ignoreNullFields": "false"}).alias("entry"))


def filter_trends(catalog: DataFrame, topic: str, location_id: int, is_global: bool) -> DataFrame:
    return catalog.filter(
        (F.col("topic") == topic) & F.array_contains("location_ids", location_id)
        & (F.col("is_global") == F.lit(is_global))
    ).select("trend_id", "name", "started_at", "is_active")


def topic_counts(catalog: DataFrame, location_id: int | None = None) -> DataFrame:
    """Local and global trend counts for each of the five topics (zero rows included)."""
    c = catalog if location_id is None else catalog.filter(F.array_contains("location_ids", location_id))
    counts = c.filter(F.col("topic").isin(*TOPICS)).groupBy("topic").agg(
        F.count_if(~F.col("is_global")).alias("local"), F.count_if(F.col("is_global")).alias("global"))
    spark = catalog.sparkSession
    topics = spark.createDataFrame([(t,) for t in TOPICS], "topic string")
    return topics.join(counts, "topic", "left").select(
        "topic", F.coalesce("local", F.lit(0)).cast("long").alias("local"),
        F.coalesce("global", F.lit(0)).cast("long").alias("global"))


def catalog_by_location(catalog: DataFrame) -> DataFrame:
    """(location_id, trend_id, is_global, started_at, topic, is_active) for every catalog location."""
    return catalog.select(F.explode("location_ids").alias("location_id"), "trend_id", "is_global", "started_at",
                          "topic", "is_active")


def trends_by_location(catalog: DataFrame, metros: DataFrame) -> DataFrame:
    per = catalog_by_location(catalog).groupBy("location_id").agg(
        F.sort_array(F.collect_set(F.when(~F.col("is_global"), F.col("trend_id")))).alias("local_trends"),
        F.sort_array(F.collect_set(F.when(F.col("is_global"), F.col("trend_id")))).alias("global_trends"))
    empty = F.array().cast("array<string>")
    return metros.select("location_id", "name").join(per, "location_id", "left").select(
        "location_id", "name", F.coalesce("local_trends", empty).alias("local_trends"),
        F.coalesce("global_trends", empty).alias("global_trends"))


def trends_by_region(catalog: DataFrame, metros: DataFrame) -> DataFrame:
    regions = metros.groupBy("region").agg(
        F.count(F.lit(1)).cast("int").alias("metros"),
        F.min_by("name", "location_id").alias("_first"))
    label = F.when(F.col("metros") > 1, F.concat(F.col("_first"), F.lit(" + "), (F.col("metros") - 1).cast("string"))
                   ).otherwise(F.col("_first"))
    per = catalog_by_location(catalog).join(metros.select("location_id", "region"), "location_id").groupBy(
        "region").agg(
        F.count_distinct(F.when(~F.col("is_global"), F.col("trend_id"))).alias("local"),
        F.count_distinct(F.when(F.col("is_global"), F.col("trend_id"))).alias("global"))
    return regions.join(per, "region", "left").select(
        "region", label.alias("label"), "metros", F.coalesce("local", F.lit(0)).cast("long").alias("local"),
        F.coalesce("global", F.lit(0)).cast("long").alias("global"))


def default_trend(catalog: DataFrame) -> DataFrame:
    per = catalog_by_location(catalog)
    order = F.struct((~F.col("is_global")).alias("g"), F.col("started_at"), F.col("trend_id"))
    pick = per.groupBy("location_id").agg(F.min_by(F.struct("trend_id", "is_global"), order).alias("_p"))
    return pick.select("location_id", F.col("_p.trend_id").alias("trend_id"), F.col("_p.is_global").alias("is_global"))
