"""One catalog of local and global trends, kept current from the event and statistics streams.

Each batch folds its rows into the state of the trends they touch, promotes again in
the topics with new activations, and rewrites only the buckets of the catalog whose
trends changed. A local trend names its global trend by ``founded_seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metrotrends.config import DEFAULT, Params
from metrotrends.operators.catalog_state import catalog_from_state
from metrotrends.session import materialize
from metrotrends.streaming.buckets import bucket, buckets_of, read_buckets, write_buckets
from metrotrends.streaming.global_stats import event_or_tile, refresh_members
from metrotrends.streaming.jobs import _exists, _run, fold_catalog_state

COLUMNS = ["trend_id", "is_global", "founded_seq", "name", "topic", "location_ids", "is_active", "started_at", "expired_at",
           "tile_index", "timeseries_points"]


def global_rows(states: DataFrame) -> DataFrame:
    """Catalog rows of global trends from the states of their members, which also hold the columns of the membership."""
    earliest = F.struct("act.event_time", "trend_id")
    merged = states.groupBy("founded_seq", "topic", "created_at").agg(
        F.min_by("act", earliest).alias("a"), F.collect_set("act.location_id").alias("locs"),
        F.array_distinct(F.flatten(F.collect_list("names"))).alias("names"),
        F.array_distinct(F.flatten(F.collect_list("windows"))).alias("windows"))
    state = merged.select(
        F.col("founded_seq").cast("string").alias("trend_id"), F.struct("topic").alias("first"),
        F.struct(F.concat(F.lit("GLOBAL  -  "), F.col("a.name")).alias("name"), F.col("created_at").alias("event_time")).alias("act"),
        "locs", F.col("created_at").alias("first_time"), F.lit(None).cast("timestamp").alias("expired"),
        F.lit(True).alias("has_event"), "names", "windows")
    return catalog_from_state(state).withColumn("is_global", F.lit(True)).withColumn("founded_seq", F.col("trend_id").cast("long"))


def start_live_catalog(events: DataFrame, tiles: DataFrame, out_root: str, checkpoint: str, params: Params = DEFAULT,
                       available_now: bool = True) -> StreamingQuery:
    """Keeps ``out_root``'s catalog current; the streams may come in any order and be stopped at any time."""

    def batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        new_events = materialize(df.filter("event is not null").select("event.*"))
        new_tiles = materialize(df.filter("tile is not null").select("tile.*"))
        members, moved = refresh_members(new_events, out_root, batch_id, params)
        fold_catalog_state(new_events, new_tiles, f"{out_root}/state", batch_id)
        seen = new_events.select("trend_id").union(new_tiles.select("trend_id")).distinct()

        local = buckets_of(seen.union(moved.select("trend_id")))
        numbers = members.select("trend_id", "founded_seq")
        rows = catalog_from_state(read_buckets(spark, f"{out_root}/state", "trend_id", local)).join(numbers, "trend_id", "left")
        write_buckets(rows.select(COLUMNS), f"{out_root}/local", "trend_id", local, batch_id)

        number = F.col("founded_seq").cast("string")
        changed = buckets_of(moved.select(number).union(members.join(seen, "trend_id", "left_semi").select(number)))
        mine = materialize(members.withColumn("bucket", bucket(number)).join(F.broadcast(changed), "bucket").select(
            "trend_id", "founded_seq", "topic", "created_at"))
        states = read_buckets(spark, f"{out_root}/state", "trend_id", buckets_of(mine.select("trend_id"))).join(mine, "trend_id")
        write_buckets(global_rows(states).select(COLUMNS), f"{out_root}/global", "trend_id", changed, batch_id)

    return _run(event_or_tile(events, tiles), batch, checkpoint, available_now)


def read_live_catalog(spark: SparkSession, out_root: str) -> DataFrame:
    """The catalog after all batches so far: local trends, and global ones once there are any."""
    local = read_buckets(spark, f"{out_root}/local", "trend_id")
    if not _exists(spark, f"{out_root}/global"):
        return local
    return local.unionByName(read_buckets(spark, f"{out_root}/global", "trend_id"))
