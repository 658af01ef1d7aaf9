"""Trend volume per 5-minute window, with zeros where the trend's key was active."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrotrends.config import DEFAULT, Params

WINDOW_S = 300


def _start(ts):
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / WINDOW_S) * WINDOW_S)


def trend_window_counts(clean: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Per planted trend (d_trend_id, location_id) and window of its life span plus the idle
    allowance: its post count, 0 included, for windows in which its metro and topic had posts.

    A trend meets the days on which its key had posts, and on those of its span
    their windows. So a post dated far ahead adds one window, not all before it.
    """
    planted = clean.filter(F.col("d_trend_id") > 0)
    trends = planted.groupBy("d_trend_id", "location_id").agg(
        F.min("ts").alias("created"), F.max("ts").alias("last"),
        F.min_by("topic", F.struct("ts", "id")).alias("topic"))
    key, day = ["location_id", "topic"], F.to_date("window_start").alias("_day")
    active = clean.select(*key, _start(F.col("ts")).alias("window_start")).distinct().select("*", day)
    first, last = _start(F.col("created")), _start(F.col("last") + F.expr(f"INTERVAL {params.idle_s} SECONDS"))
    spans = trends.select("d_trend_id", *key, first.alias("_first"), last.alias("_last"))
    days = spans.join(active.select(*key, "_day").distinct(), key).filter(
        F.col("_day").between(F.to_date("_first"), F.to_date("_last")))
    cand = days.join(active, [*key, "_day"]).filter(F.col("window_start").between(F.col("_first"), F.col("_last")))
    counts = planted.groupBy("d_trend_id", "location_id", _start(F.col("ts")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("count"))
    out = cand.join(counts, ["d_trend_id", "location_id", "window_start"], "left")
    return out.select("d_trend_id", "location_id", "window_start",
                      (F.col("window_start") + F.expr("INTERVAL 5 MINUTES")).alias("window_end"),
                      F.coalesce("count", F.lit(0)).cast("long").alias("count"))
