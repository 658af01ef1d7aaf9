"""Jobs over an archive: whole stories from raw posts, corrections after late posts, and an audit of what was published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrotrends.config import DEFAULT, EVENT_ACTIVATED, EVENT_DEACTIVATED, Params
from metrotrends.operators.catalog import tile_index_by_trend
from metrotrends.operators.dbscan import connected_ids
from metrotrends.operators.grid_stats import cell_counts, top_cells
from metrotrends.operators.keywords import centroids
from metrotrends.operators.posts import late_posts
from metrotrends.operators.similarity import similar_pairs
from metrotrends.operators.tiles import TILE_KEY, latest_tiles
from metrotrends.plans.posts import clean
from metrotrends.plans.publish import write_map_files
from metrotrends.plans.stories import WINDOW_KEYS, clustering_input, stories_from_members, window_members
from metrotrends.session import materialize, scratch_path, written
from metrotrends.sinks.files import write_single_file
from metrotrends.sources import tables
from metrotrends.streaming.buckets import buckets_of, read_buckets, write_buckets


# Whole stories ---------------------------------------------------------------

def story_links(clusters: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """(id_a, id_b): clusters of one metro and topic with similar centroids, at most the idle time apart.

    Each cluster is compared within its own span of the idle time and the one
    before, in which all clusters near enough to it in time meet it.
    """
    span = F.floor(F.unix_seconds("window_start") / params.idle_s)
    near = clusters.withColumn("span", F.explode(F.array(span, span + 1)))
    pairs = similar_pairs(near, ["location_id", "topic", "span"], "cluster_id", "centroid", params.local_threshold, inclusive=False,
                          params=params).select(F.col("a").alias("id_a"), F.col("b").alias("id_b")).distinct()
    at = clusters.select("cluster_id", F.unix_seconds("window_start").alias("s"))
    timed = pairs.join(at.toDF("id_a", "s_a"), "id_a").join(at.toDF("id_b", "s_b"), "id_b")
    return timed.filter(F.abs(F.col("s_a") - F.col("s_b")) <= params.idle_s).select("id_a", "id_b")


def map_archived_posts(spark: SparkSession, root: str, params: Params = DEFAULT) -> DataFrame:
    """One row per story of a metro, from its first to its last window, with name, volume series and tiles.

    The map viewer's files (series, tiles and one catalog document) are written below the shared working folder.
    """
    posts = clustering_input(spark, root, params)
    members = window_members(posts, params).transform(materialize)
    named = stories_from_members(members, posts, params).select("cluster_id", "name")
    clusters = centroids(members.join(posts.select("id", "embedding"), "id"), [*WINDOW_KEYS, "cluster_id"]).transform(materialize)
    # Spark fails to plan a union of two checkpoints whose constraints name renamed columns.
    ids = written(clusters.select(F.col("cluster_id").alias("id")), "cluster-ids")
    story = connected_ids(written(story_links(clusters, params), "story-links"), ids).toDF("cluster_id", "story_id")

    heads = clusters.join(named, "cluster_id").join(story, "cluster_id").groupBy("story_id", "location_id", "topic").agg(
        F.min(F.struct("window_start", "cluster_id", "name"))["name"].alias("name"))
    own = members.select("id", "cluster_id").join(story, "cluster_id").join(posts.select("id", "ts", "lat", "lon"), "id")
    own = own.transform(materialize)
    life = own.groupBy("story_id").agg(F.count(F.lit(1)).alias("posts"), F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"))
    cells = cell_counts(own, ["story_id"], params).transform(materialize)
    volume = cells.groupBy("story_id", "window_start").agg(F.sum("count").alias("count"))
    series = volume.groupBy("story_id").agg(F.sort_array(F.collect_list(F.struct("window_start", "count"))).alias("series"))
    tiles = top_cells(cells, ["story_id"], params).transform(materialize)
    index = tile_index_by_trend(tiles.withColumnRenamed("story_id", "trend_id")).select(F.col("trend_id").alias("story_id"), "tile_index")
    catalog = heads.join(life, "story_id").join(series, "story_id").join(index, "story_id").select(
        "story_id", "location_id", "topic", "name", "posts", "started_at", "ended_at", "series", "tile_index").transform(materialize)

    out = scratch_path(spark, "archived-stories")
    folder = catalog.select("story_id", F.concat_ws("__", F.col("location_id").cast("string"), F.col("story_id").cast("string")).alias("folder"))
    write_map_files(volume.join(folder, "story_id"), tiles.join(folder, "story_id"), out)
    entries = catalog.join(folder, "story_id").drop("series")
    write_single_file(entries.select("story_id", F.to_json(F.struct(*entries.columns)).alias("entry")), out, "trends.json", "entry",
                      ["story_id"], head="[", sep=",\n", tail="]")
    return catalog


# Corrections after late posts ------------------------------------------------

STORY_COLUMNS = [*WINDOW_KEYS, "cluster_id", "size", "keywords", "name"]


def story_corrections(posts: DataFrame, late: DataFrame, on_time: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Which clusters the posts with ids in ``late`` add, remove or change; ``on_time`` holds the cluster members without them.

    Only windows of a metro and topic that late posts fall in are clustered again.
    """
    touched = posts.join(late, "id", "left_semi").select(*WINDOW_KEYS).distinct().transform(materialize)
    now = window_members(posts.join(touched, WINDOW_KEYS, "left_semi"), params).transform(materialize)
    was = on_time.join(touched, WINDOW_KEYS, "left_semi")
    both = was.select(*WINDOW_KEYS, "cluster_id", "id", F.lit(1).alias("was"), F.lit(0).alias("now"), F.lit(0).alias("late")).unionByName(
        now.join(late.withColumn("late", F.lit(1)), "id", "left").select(
            *WINDOW_KEYS, "cluster_id", "id", F.lit(0).alias("was"), F.lit(1).alias("now"), F.coalesce("late", F.lit(0)).alias("late")))
    post = both.groupBy(*WINDOW_KEYS, "cluster_id", "id").agg(*(F.max(c).alias(c) for c in ("was", "now", "late")))
    sizes = post.groupBy(*WINDOW_KEYS, "cluster_id").agg(
        F.sum("was").alias("b"), F.sum("now").alias("a"), F.sum(F.col("was") * F.col("now")).alias("kept"), F.sum("late").alias("late_posts"))
    changed = sizes.filter("b <> kept or a <> kept").transform(materialize)
    words = stories_from_members(now.join(changed.select("cluster_id"), "cluster_id", "left_semi"), posts, params)
    return changed.join(words.select("cluster_id", "keywords", "name"), "cluster_id", "left").select(
        "cluster_id", F.when(F.col("b") == 0, "added").when(F.col("a") == 0, "removed").otherwise("changed").alias("change"), *WINDOW_KEYS,
        F.nullif("b", F.lit(0)).alias("size_before"), F.nullif("a", F.lit(0)).alias("size_after"), "late_posts", "keywords", "name")


def apply_corrections(spark: SparkSession, path: str, corrections: DataFrame, run: int) -> None:
    """Puts corrections into the published table at ``path``, rewriting only the buckets that they touch."""
    changed = buckets_of(corrections.select("cluster_id"))
    rest = read_buckets(spark, path, "cluster_id", changed, before=run).join(corrections.select("cluster_id"), "cluster_id", "left_anti")
    new = corrections.filter("change <> 'removed'").withColumnRenamed("size_after", "size").select(STORY_COLUMNS)
    write_buckets(rest.unionByName(new), path, "cluster_id", changed, run)


def publish_then_correct(spark: SparkSession, root: str, path: str, params: Params = DEFAULT) -> DataFrame:
    """Publishes the on-time stories at ``path``, then corrects them by what late posts change; returns the corrections."""
    posts = clustering_input(spark, root, params)
    late = late_posts(clean(spark, root, params, ["ts"])).select("id").transform(materialize)
    early = posts.join(late, "id", "left_anti")
    members = window_members(early, params).transform(materialize)
    stories = stories_from_members(members, early, params).select(STORY_COLUMNS).transform(materialize)
    write_buckets(stories, path, "cluster_id", buckets_of(stories.select("cluster_id")), 0)
    corrections = story_corrections(posts, late, members, params).transform(materialize)
    apply_corrections(spark, path, corrections, 1)
    return corrections


def correct_late_stories(spark: SparkSession, root: str, params: Params = DEFAULT) -> DataFrame:
    """Corrections of the published trending stories after late posts: clusters added, removed or changed."""
    return publish_then_correct(spark, root, scratch_path(spark, "stories"), params)


# Audit -------------------------------------------------------------------------

def audit_trends(events: DataFrame, tiles: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Per trend: activations, reused ids, and windows outside its life or with zoom levels that disagree."""
    key = F.struct("location_id", "topic")
    life = events.groupBy("trend_id").agg(
        F.count_if(F.col("event_type") == EVENT_ACTIVATED).alias("activations"), (~F.min(key).eqNullSafe(F.max(key))).alias("clash"),
        F.min(F.when(F.col("event_type") == EVENT_ACTIVATED, F.col("event_time"))).alias("born"),
        F.max(F.when(F.col("event_type") == EVENT_DEACTIVATED, F.col("event_time"))).alias("ended"))
    zoom = latest_tiles(tiles.select(*TILE_KEY, "total_count", "emitted_at")).groupBy("trend_id", "window_start", "zoom").agg(
        F.sum("total_count").alias("total"))
    total = F.when(F.col("zoom").isin(*params.zooms), F.col("total"))
    windows = zoom.groupBy("trend_id", "window_start").agg(
        ((F.count(total) < len(params.zooms)) | (F.min(total) < F.max(total))).alias("uneven"))
    end = F.col("window_start") + F.expr(f"INTERVAL {params.stats_window}")
    found = windows.join(life, "trend_id", "left").groupBy("trend_id").agg(
        F.count(F.lit(1)).alias("windows"), F.count_if(end < F.col("born")).alias("early"),
        F.count_if(F.col("window_start") > F.col("ended")).alias("late"), F.count_if("uneven").alias("uneven"))
    rows = life.join(found, "trend_id", "full")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return rows.select("trend_id", count("activations"), F.coalesce("clash", F.lit(False)).alias("clash"),
                       *(count(c) for c in ("windows", "early", "late", "uneven")))


def audit_published_trends(spark: SparkSession, root: str) -> DataFrame:
    """The audit over all archived trend events and statistics."""
    both = lambda a, b, columns: tables.read_table(spark, root, a).select(columns).unionByName(tables.read_table(spark, root, b).select(columns))
    return audit_trends(both("detections", "spread_events", ["trend_id", "event_type", "event_time", "location_id", "topic"]),
                        both("tile_stats", "spread_tiles", [*TILE_KEY, "total_count", "emitted_at"]))


AUDIT_PUBLISHED_TRENDS_SQL = """
WITH ev AS (SELECT trend_id, event_type, event_time, location_id, topic FROM detections
            UNION ALL SELECT trend_id, event_type, event_time, location_id, topic FROM spread_events),
tl AS (SELECT trend_id, window_start, zoom, tile_x, tile_y, emitted_at, total_count FROM tile_stats
       UNION ALL SELECT trend_id, window_start, zoom, tile_x, tile_y, emitted_at, total_count FROM spread_tiles),
life AS (SELECT trend_id, count(*) FILTER (event_type = 'TREND_ACTIVATED') AS activations,
                count(DISTINCT (location_id, topic)) > 1 AS clash,
                min(event_time) FILTER (event_type = 'TREND_ACTIVATED') AS born,
                max(event_time) FILTER (event_type = 'TREND_DEACTIVATED') AS ended
         FROM ev GROUP BY trend_id),
latest AS (SELECT * FROM tl QUALIFY row_number() OVER (
             PARTITION BY trend_id, window_start, zoom, tile_x, tile_y ORDER BY emitted_at DESC, total_count DESC) = 1),
sums AS (SELECT trend_id, window_start, zoom, sum(total_count) AS n FROM latest GROUP BY ALL),
win AS (SELECT trend_id, window_start,
               count(*) FILTER (zoom IN (3, 6, 9, 12)) < 4 OR count(DISTINCT n) FILTER (zoom IN (3, 6, 9, 12)) > 1 AS uneven
        FROM sums GROUP BY ALL),
per AS (SELECT w.trend_id, count(*) AS windows, count(*) FILTER (window_start + INTERVAL 5 MINUTE < born) AS early,
               count(*) FILTER (window_start > ended) AS late, count(*) FILTER (uneven) AS uneven
        FROM win w LEFT JOIN life USING (trend_id) GROUP BY w.trend_id)
SELECT trend_id, coalesce(activations, 0) AS activations, coalesce(clash, false) AS clash, coalesce(windows, 0) AS windows,
       coalesce(early, 0) AS early, coalesce(late, 0) AS late, coalesce(uneven, 0) AS uneven
FROM life FULL JOIN per USING (trend_id)
"""
