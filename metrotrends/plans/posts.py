"""Jobs over the posts table: validation, location, vectors, text and lateness.

Every job takes ``(spark, root)``: ``root`` is the folder holding the input
tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrotrends.config import DEFAULT, Params
from metrotrends.functions.text import english_stop_words
from metrotrends.operators import posts as P
from metrotrends.sources import tables


def clean(spark: SparkSession, root: str, params: Params = DEFAULT, columns: list[str] | None = None) -> DataFrame:
    """Clean posts: one row per valid id, typed, with a usable embedding or null, located.

    ``columns`` limits the output to what a job needs, so the scan reads no more.
    """
    return P.clean_posts(tables.posts(spark, root), tables.metros(spark, root), params, columns)


def clean_posts(spark: SparkSession, root: str) -> DataFrame:
    return clean(spark, root)


def locate_posts(spark: SparkSession, root: str) -> DataFrame:
    """Nearest metro within 100 km (else location 0) and the distance to the nearest centre."""
    return P.located_posts(tables.posts(spark, root), tables.metros(spark, root))


def validate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Per post: vector length, norm and whether it may enter similarity work."""
    return P.vector_status(tables.posts(spark, root))


def normalize_post_text(spark: SparkSession, root: str) -> DataFrame:
    """The normalised text each post's embedding is computed from."""
    return P.normalized_text(tables.posts(spark, root), english_stop_words(spark))


def late_posts(spark: SparkSession, root: str) -> DataFrame:
    """Posts that arrive behind a 15-minute event-time watermark."""
    return P.late_posts(clean(spark, root, columns=["ts"]), delay_s=900)


def key_activity(spark: SparkSession, root: str) -> DataFrame:
    """Posts per metro, topic and 5-minute window."""
    c = clean(spark, root, columns=["topic", "ts", "location_id"])
    return (
        c.groupBy("location_id", "topic", F.window("ts", "5 minutes").alias("w"))
        .agg(F.count(F.lit(1)).alias("posts"))
        .select("location_id", "topic", F.col("w.start").alias("window_start"),
                F.col("w.end").alias("window_end"), "posts")
    )


def export_messages_frame(spark: SparkSession, root: str) -> DataFrame:
    """Clean posts renumbered from 1 in (ts, original id) order."""
    from metrotrends.operators.ordering import dense_positions

    c = clean(spark, root, columns=["topic", "ts", "lat", "lon", "text", "d_trend_id", "d_location_id"])
    ranked = dense_positions(c, ["ts", "id"], "new_id")
    return ranked.select(
        F.col("new_id").alias("id"), F.col("id").alias("source_id"), "topic", "ts", "lat", "lon", "text",
        "d_trend_id", "d_location_id")


# Reference SQL (DuckDB dialect) over tables registered as views under their
# names. CLEAN_POSTS_CTES defines ``clean`` for the queries built on clean posts.
CLEAN_POSTS_CTES = r"""
dedup AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY id) = 1),
checked AS (
  SELECT id, upper(regexp_replace(topic, '^\s+|\s+$', '', 'g')) AS topic_n, "timestamp" AS ts_text,
         lat, lon, text, embedding, d_trend_id, d_location_id
  FROM dedup),
kept AS (
  SELECT id, topic_n AS topic, CAST(ts_text AS TIMESTAMPTZ) AS ts, lat, lon, text,
         CASE WHEN len(embedding) = 32
               AND list_sum(list_transform(embedding, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE))) > 0
              THEN embedding END AS embedding,
         d_trend_id, d_location_id
  FROM checked
  WHERE ts_text IS NOT NULL
    AND regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
    AND topic_n IN ('SPORT', 'FINANCES', 'TECH', 'ENTERTAINMENT', 'POLITICS')
    AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
dist AS (
  SELECT id, mid, 6371.0 * 2 * atan2(sqrt(a), sqrt(1 - a)) AS km FROM (
    SELECT k.id, m.location_id AS mid,
           pow(sin(radians(m.lat - k.lat) / 2), 2)
           + cos(radians(k.lat)) * cos(radians(m.lat)) * pow(sin(radians(m.lon - k.lon) / 2), 2) AS a
    FROM kept k CROSS JOIN metros m)),
near AS (SELECT id, mid, km FROM dist QUALIFY row_number() OVER (PARTITION BY id ORDER BY km, mid) = 1),
clean AS (
  SELECT k.id, k.topic, k.ts, k.lat, k.lon, k.text, k.embedding,
         CAST(CASE WHEN n.km <= 100 THEN n.mid ELSE 0 END AS INTEGER) AS location_id, k.d_trend_id, k.d_location_id
  FROM kept k JOIN near n USING (id))
"""

CLEAN_POSTS_SQL = "WITH " + CLEAN_POSTS_CTES + " SELECT * FROM clean"

LOCATE_POSTS_SQL = r"""
WITH p AS (SELECT DISTINCT id, lat, lon FROM posts
           WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
d AS (
  SELECT id, mid, 6371.0 * 2 * atan2(sqrt(a), sqrt(1 - a)) AS km FROM (
    SELECT p.id, m.location_id AS mid,
           pow(sin(radians(m.lat - p.lat) / 2), 2)
           + cos(radians(p.lat)) * cos(radians(m.lat)) * pow(sin(radians(m.lon - p.lon) / 2), 2) AS a
    FROM p CROSS JOIN metros m)),
n AS (SELECT id, mid, km FROM d QUALIFY row_number() OVER (PARTITION BY id ORDER BY km, mid) = 1)
SELECT id, CAST(CASE WHEN km <= 100 THEN mid ELSE 0 END AS INTEGER) AS location_id, km FROM n
"""

VALIDATE_VECTORS_SQL = r"""
WITH p AS (SELECT id, any_value(embedding) AS embedding FROM posts GROUP BY id),
v AS (SELECT id, embedding, CAST(len(embedding) AS INTEGER) AS n,
             sqrt(coalesce(list_sum(list_transform(embedding, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE))), 0)) AS nrm
      FROM p)
SELECT id, n, CASE WHEN embedding IS NULL THEN NULL ELSE nrm END AS norm,
       CASE WHEN embedding IS NULL THEN 'null' WHEN n <> 32 THEN 'bad_length' WHEN nrm = 0 THEN 'zero' ELSE 'ok' END
         AS status
FROM v
"""

LATE_POSTS_SQL = "WITH " + CLEAN_POSTS_CTES + r""",
w AS (SELECT id, ts, max(ts) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_prior_ts
      FROM clean)
SELECT id, ts, max_prior_ts, CAST(floor((epoch_us(max_prior_ts) - epoch_us(ts)) / 1000000) AS BIGINT) AS behind_s
FROM w WHERE ts < max_prior_ts - INTERVAL 15 MINUTE
"""

KEY_ACTIVITY_SQL = "WITH " + CLEAN_POSTS_CTES + r"""
SELECT location_id, topic, to_timestamp(floor(epoch(ts) / 300) * 300) AS window_start,
       to_timestamp(floor(epoch(ts) / 300) * 300) + INTERVAL 5 MINUTE AS window_end, count(*) AS posts
FROM clean GROUP BY ALL
"""

EXPORT_MESSAGES_SQL = "WITH " + CLEAN_POSTS_CTES + r"""
SELECT row_number() OVER (ORDER BY ts, id) AS id, id AS source_id, topic, ts, lat, lon, text, d_trend_id, d_location_id
FROM clean
"""
