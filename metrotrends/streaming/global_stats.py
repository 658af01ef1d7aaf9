"""Window statistics of global trends, kept current from the event and statistics streams.

Statistics of a local trend are held as long as it belongs to no global trend. When
one is founded, all windows of its members come out, merged; when another trend
joins or more statistics arrive, the windows that this changes come out again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from metrotrends.config import DEFAULT, Params
from metrotrends.operators.global_trends import founding_numbers, merged_volume
from metrotrends.operators.lifecycle import promote
from metrotrends.session import materialize
from metrotrends.streaming.jobs import _latest_version, _run, _write_batch
from metrotrends.streaming.ledger import emit, emitted

WINDOW_KEY = ["global_id", "window_start"]
MEMBER = ["founded_seq", "global_id", "trend_id"]


def event_or_tile(events: DataFrame, tiles: DataFrame) -> DataFrame:
    """Both streams as one, each row with either an ``event`` or a ``tile``."""
    one, other = F.struct(*events.columns), F.struct(*tiles.columns)
    event = events.select(one.alias("event"), F.lit(None).cast(tiles.schema).alias("tile"))
    return event.unionByName(tiles.select(F.lit(None).cast(events.schema).alias("event"), other.alias("tile")))


def refresh_members(events: DataFrame, out_root: str, batch_id: int, params: Params = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """Stages a batch of events and promotes again; returns all members, and (founded_seq, global_id, trend_id) of those that joined or left."""
    spark = events.sparkSession
    _write_batch(events, f"{out_root}/events", batch_id)
    new, known = _staged(spark, f"{out_root}/events", batch_id, events.schema)
    # An event of a trend can only change the global trends of the trend's topic.
    topics = known.join(new.select("trend_id").distinct(), "trend_id", "left_semi").select("topic").distinct()
    there = materialize(known.join(F.broadcast(topics), "topic", "left_semi"))
    again = promote(there, params, expire=False).transform(materialize)
    again = again.join(founding_numbers(again, there), "global_id")
    old = _latest_version(spark, f"{out_root}/members", before=batch_id)
    old = old if old is not None else again.limit(0)
    members = materialize(old.join(F.broadcast(topics), "topic", "left_anti").select(again.columns).unionByName(again))
    _write_batch(members, f"{out_root}/members", batch_id)
    before, after = old.select(*MEMBER), members.select(*MEMBER)
    return members, materialize(after.exceptAll(before).union(before.exceptAll(after)))


def start_global_stats(events: DataFrame, tiles: DataFrame, out_root: str, checkpoint: str, params: Params = DEFAULT,
                       available_now: bool = True) -> StreamingQuery:
    """Merged windows of global trends from streams of local trend events and of their tiles."""

    def batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        members, moved = refresh_members(df.filter("event is not null").select("event.*"), out_root, batch_id, params)
        _write_batch(df.filter("tile is not null").select("tile.*"), f"{out_root}/tiles", batch_id)
        new_tiles, all_tiles = _staged(spark, f"{out_root}/tiles", batch_id, tiles.schema)
        counted = members.join(new_tiles.select("trend_id").distinct(), "trend_id", "left_semi")
        changed = materialize(moved.select("global_id").union(counted.select("global_id")).distinct())
        mine = members.join(changed, "global_id", "left_semi")
        rows = merged_volume(mine, all_tiles.join(mine.select("trend_id"), "trend_id", "left_semi"))
        emit(rows, f"{out_root}/windows", WINDOW_KEY, batch_id, changed)

    return _run(event_or_tile(events, tiles), batch, checkpoint, available_now)


def _staged(spark: SparkSession, path: str, batch_id: int, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """The rows of one batch, and those of all up to it."""
    rows = spark.read.schema(T.StructType([*schema, T.StructField("batch_id", T.LongType())])).parquet(path)
    return rows.filter(F.col("batch_id") == batch_id).drop("batch_id"), rows.filter(F.col("batch_id") <= batch_id).drop("batch_id")


def read_global_stats(spark: SparkSession, out_root: str) -> DataFrame:
    """The merged windows that hold after all that was emitted."""
    return emitted(spark, f"{out_root}/windows", WINDOW_KEY, "global_id string, window_start timestamp, window_end timestamp, count long, members long")
