"""Readers for the engine's input tables.

Each table is one Parquet dataset ``<root>/<name>.parquet``. Timestamps are
read as instants under the session's UTC zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = (
    "metros", "city_bounds", "posts", "feed_records", "detections",
    "tile_stats", "map_requests", "story_curves", "heat_points",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def metros(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "metros")


def posts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "posts")


def detections(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "detections")


def tile_stats(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tile_stats")


def heat_points(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "heat_points")


def story_curves(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "story_curves")


def city_bounds(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "city_bounds")


def feed_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_records")


def map_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "map_requests")


def read_messages(spark: SparkSession, path: str, streaming: bool = False, limit: int | None = None) -> DataFrame:
    """Messages from JSON-lines files, as a table or a stream; ``limit`` keeps the first N of a table."""
    from metrotrends.plans.publish import MESSAGE_LINE_SCHEMA

    if streaming:
        return spark.readStream.schema(MESSAGE_LINE_SCHEMA).json(path)
    df = spark.read.schema(MESSAGE_LINE_SCHEMA).json(path)
    return df.limit(limit) if limit is not None else df


def read_series(spark: SparkSession, tree_root: str) -> DataFrame:
    """Published series files (one JSON line per window) as (prefix, trend_id, window_start, count); the prefix of global trends is null."""
    from metrotrends.functions.text import parse_utc_text

    df = (spark.read.schema("timestamp string, count long").option("recursiveFileLookup", "true")
          .option("pathGlobFilter", "timeseries.json").json(tree_root))
    path = F.url_decode(F.col("_metadata.file_path"))
    pattern = r"(\d+|global)__([^/]+)/timeseries\.json$"
    return df.select(F.regexp_extract(path, pattern, 1).try_cast("int").alias("prefix"),
                     F.regexp_extract(path, pattern, 2).alias("trend_id"),
                     parse_utc_text(F.col("timestamp"), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("window_start"), "count")


def read_catalog(spark: SparkSession, tree_root: str) -> DataFrame:
    """The published trends.json, one row per entry."""
    return spark.read.option("multiLine", "true").json(f"{tree_root.rstrip('/')}/trends.json")
