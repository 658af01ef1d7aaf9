"""Similarity jobs: posts and clusters against the detector's live trends, trend expiry,
and similar-trend pairs for promotion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrotrends.config import DEFAULT, EVENT_DEACTIVATED, Params
from metrotrends.operators.catalog import activations
from metrotrends.operators.keywords import centroids
from metrotrends.operators.similarity import match_to_live_trends, similar_pairs
from metrotrends.plans.posts import clean
from metrotrends.plans.stories import clustering_input, window_members
from metrotrends.sources import tables
from metrotrends.session import materialize


def trend_lifetimes(events: DataFrame) -> DataFrame:
    """(trend_id, location_id, topic, centroid, start, end) of every activated trend."""
    act = activations(events, ["location_id", "topic", "centroid", "event_time"]).select(
        "trend_id", "location_id", "topic", "centroid",
                                     F.col("event_time").alias("start"))
    ends = events.filter(F.col("event_type") == EVENT_DEACTIVATED).groupBy("trend_id").agg(
        F.min("event_time").alias("end"))
    return act.join(ends, "trend_id", "left")


def match_posts(spark: SparkSession, root: str, params: Params = DEFAULT) -> DataFrame:
    posts = clean(spark, root, params, ["location_id", "topic", "ts", "embedding"]).filter(
        F.col("embedding").isNotNull()).transform(materialize)
    trends = trend_lifetimes(tables.detections(spark, root))
    return match_to_live_trends(posts, trends, "id", "ts", "embedding", params), posts, trends


def match_posts_to_trends(spark: SparkSession, root: str, params: Params = DEFAULT) -> DataFrame:
    """Each post's best live trend of its metro and topic, when cosine exceeds 0.8."""
    return match_posts(spark, root, params)[0]


def match_clusters_to_trends(spark: SparkSession, root: str, params: Params = DEFAULT) -> DataFrame:
    """Whether a live trend absorbs each windowed cluster, or it becomes a new trend."""
    posts = clustering_input(spark, root, params)
    members = window_members(posts, params).transform(materialize)
    vecs = members.join(posts.select("id", "embedding"), "id")
    cents = centroids(vecs, ["location_id", "topic", "window_start", "cluster_id"]).withColumn(
        "window_end", F.col("window_start") + F.expr(f"INTERVAL {params.cluster_window_s} SECONDS"))
    trends = trend_lifetimes(tables.detections(spark, root))
    m = match_to_live_trends(cents, trends, "cluster_id", "window_end", "centroid", params)
    out = cents.select("cluster_id").join(m, "cluster_id", "left")
    return out.select("cluster_id", F.when(F.col("trend_id").isNotNull(), "absorbed").otherwise("new").alias("status"),
                      "trend_id", "cosine")


def trend_expiry(spark: SparkSession, root: str, params: Params = DEFAULT) -> DataFrame:
    """When each trend retires under the idle rule, given the posts matched to it."""
    matched, posts, trends = match_posts(spark, root, params)
    per = matched.join(posts.select("id", "ts"), "id").groupBy("trend_id").agg(
        F.count(F.lit(1)).alias("matched"), F.max("ts").alias("_last"))
    t = trends.join(per, "trend_id", "left")
    last = F.greatest(F.col("start"), F.coalesce(F.col("_last"), F.col("start")))
    return t.select(
        "trend_id", "start", F.coalesce("matched", F.lit(0)).cast("long").alias("matched"),
        last.alias("last_update"), (last + F.expr(f"INTERVAL {params.idle_s} SECONDS")).alias("expires_at"),
        F.col("end").alias("logged_end"))


def similar_trend_pairs(spark: SparkSession, root: str, params: Params = DEFAULT) -> DataFrame:
    """Pairs of activated trends of one topic with centroid cosine of at least 0.8."""
    act = activations(tables.detections(spark, root), ["topic", "location_id", "centroid"]).select(
        "trend_id", "topic", "location_id", "centroid")
    pairs = similar_pairs(act, ["topic"], "trend_id", "centroid", params.global_threshold, inclusive=True,
                          params=params)
    loc = act.select("trend_id", "location_id")
    la = loc.select(F.col("trend_id").alias("a"), F.col("location_id").alias("location_a"))
    lb = loc.select(F.col("trend_id").alias("b"), F.col("location_id").alias("location_b"))
    out = pairs.join(la, "a").join(lb, "b")
    return out.select(F.col("a").alias("trend_a"), F.col("b").alias("trend_b"), "topic", "location_a", "location_b",
                      "cosine", (F.col("cosine") > params.global_threshold).alias("strict"))


# Reference SQL (DuckDB dialect).
TRENDS_CTES = r"""
tr AS (SELECT trend_id, arg_min(location_id, seq) AS location_id, arg_min(topic, seq) AS topic,
              arg_min(centroid, seq) AS centroid, arg_min(event_time, seq) AS start
       FROM detections WHERE event_type = 'TREND_ACTIVATED' GROUP BY trend_id),
en AS (SELECT trend_id, min(event_time) AS stop FROM detections WHERE event_type = 'TREND_DEACTIVATED' GROUP BY trend_id),
t AS (SELECT tr.*, en.stop FROM tr LEFT JOIN en USING (trend_id))
"""


def _with_clean(body: str) -> str:
    from metrotrends.plans.posts import CLEAN_POSTS_CTES

    return "WITH " + CLEAN_POSTS_CTES + ", " + TRENDS_CTES + ", " + body


_MATCHES = r"""
c AS (SELECT p.id, p.ts, t.trend_id, t.start,
             list_inner_product(CAST(p.embedding AS DOUBLE[]), CAST(t.centroid AS DOUBLE[]))
             / (sqrt(list_inner_product(CAST(p.embedding AS DOUBLE[]), CAST(p.embedding AS DOUBLE[])))
                * sqrt(list_inner_product(CAST(t.centroid AS DOUBLE[]), CAST(t.centroid AS DOUBLE[])))) AS cosine
      FROM clean p JOIN t ON p.location_id = t.location_id AND p.topic = t.topic
                          AND t.start <= p.ts AND (t.stop IS NULL OR p.ts < t.stop)
      WHERE p.embedding IS NOT NULL),
m AS (SELECT id, ts, trend_id, cosine FROM c WHERE cosine > 0.8
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY start, trend_id) = 1)
"""

MATCH_POSTS_TO_TRENDS_SQL = _with_clean(_MATCHES + "SELECT id, trend_id, cosine FROM m")

TREND_EXPIRY_SQL = _with_clean(_MATCHES + r""",
agg AS (SELECT trend_id, count(*) AS matched, max(ts) AS last_ts FROM m GROUP BY trend_id)
SELECT t.trend_id, t.start, coalesce(agg.matched, 0) AS matched,
       greatest(t.start, coalesce(agg.last_ts, t.start)) AS last_update,
       greatest(t.start, coalesce(agg.last_ts, t.start)) + INTERVAL 120 MINUTE AS expires_at, t.stop AS logged_end
FROM t LEFT JOIN agg USING (trend_id)
""")

SIMILAR_TREND_PAIRS_SQL = "WITH " + TRENDS_CTES + r""",
v AS (SELECT trend_id, topic, location_id, CAST(centroid AS DOUBLE[]) AS c,
             sqrt(list_inner_product(CAST(centroid AS DOUBLE[]), CAST(centroid AS DOUBLE[]))) AS nrm
      FROM t WHERE centroid IS NOT NULL AND len(centroid) > 0),
p AS (SELECT x.trend_id AS trend_a, y.trend_id AS trend_b, x.topic, x.location_id AS location_a,
             y.location_id AS location_b, list_inner_product(x.c, y.c) / (x.nrm * y.nrm) AS cosine
      FROM v x JOIN v y ON x.topic = y.topic AND x.trend_id < y.trend_id WHERE x.nrm > 0 AND y.nrm > 0)
SELECT *, cosine > 0.8 AS strict FROM p WHERE cosine >= 0.8
"""
