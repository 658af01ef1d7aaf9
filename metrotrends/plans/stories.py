"""Story detection over posts: windowed density clusters and their summaries.

The flagship job, ``trending_stories_by_window``, answers which stories trend
in each metro and topic per 10-minute window, how large they are and what
their keywords are. The other jobs reuse its clusters or score them against
the planted ground truth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrotrends.config import DEFAULT, Params
from metrotrends.operators.dbscan import dbscan, neighbor_pairs
from metrotrends.operators.keywords import centroids, default_name, sample_texts, top_keywords
from metrotrends.plans.posts import clean
from metrotrends.session import materialize

WINDOW_KEYS = ["location_id", "topic", "window_start"]


def window_start(ts, seconds: int):
    """Start of the epoch-aligned window of ``seconds`` holding ``ts``."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / seconds) * seconds)


def clustering_input(spark: SparkSession, root: str, params: Params = DEFAULT) -> DataFrame:
    """Clean posts with a usable embedding and their 10-minute window, materialised once."""
    c = clean(spark, root, params).filter(F.col("embedding").isNotNull())
    c = c.withColumn("window_start", window_start(F.col("ts"), params.cluster_window_s))
    return c.transform(materialize)


def window_members(posts: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """(location_id, topic, window_start, id, cluster_id, is_core) of clustered posts."""
    return dbscan(posts, WINDOW_KEYS, params.eps, params.min_neighbors, params=params)


def stories_from_members(members: DataFrame, posts: DataFrame, params: Params = DEFAULT) -> DataFrame:
    sizes = members.groupBy(*WINDOW_KEYS, "cluster_id").agg(F.count(F.lit(1)).alias("size"))
    texts = members.select("id", "cluster_id").join(posts.select("id", "text"), "id")
    kw = top_keywords(texts, ["cluster_id"], params.keywords_k)
    return sizes.join(kw, "cluster_id").select(
        *WINDOW_KEYS, "cluster_id", "size", "keywords", default_name(F.col("keywords")).alias("name"))


def trending_stories_by_window(spark: SparkSession, root: str, params: Params = DEFAULT) -> DataFrame:
    """One row per density cluster of a (metro, topic, 10-minute window): size, keywords, name."""
    posts = clustering_input(spark, root, params)
    members = window_members(posts, params).transform(materialize)
    return stories_from_members(members, posts, params)


def eps_neighbor_pairs(spark: SparkSession, root: str, params: Params = DEFAULT) -> DataFrame:
    """All pairs of one metro, topic and 10-minute window within eps of each other."""
    posts = clustering_input(spark, root, params)
    pairs = neighbor_pairs(posts, WINDOW_KEYS, params.eps, params)
    return pairs.select("id_a", "id_b", *WINDOW_KEYS, "distance")


def cluster_composition(spark: SparkSession, root: str, params: Params = DEFAULT) -> DataFrame:
    """Each windowed cluster's size and its histograms of true story and true metro."""
    posts = clustering_input(spark, root, params)
    members = window_members(posts, params).select("id", "cluster_id")
    m = members.join(posts.select("id", "d_trend_id", "d_location_id"), "id")
    story = m.groupBy("cluster_id", "d_trend_id").agg(F.count(F.lit(1)).alias("c"))
    loc = m.groupBy("cluster_id", "d_location_id").agg(F.count(F.lit(1)).alias("c"))
    story_maps = story.groupBy("cluster_id").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("d_trend_id"), F.col("c")))).alias("story_counts"),
        F.sum("c").alias("size"), F.max("c").alias("_top"))
    loc_maps = loc.groupBy("cluster_id").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("d_location_id"), F.col("c")))).alias("location_counts"))
    return story_maps.join(loc_maps, "cluster_id").select(
        "cluster_id", "size", "story_counts", "location_counts", (F.col("_top") / F.col("size")).alias("purity"))


def planted_story_recovery(spark: SparkSession, root: str, params: Params = DEFAULT) -> DataFrame:
    """Per planted (story, metro): its posts, how many were clustered, and clusters it owns."""
    c = clean(spark, root, params, ["d_trend_id", "d_location_id"]).filter(F.col("d_trend_id") > 0)
    pairs = c.groupBy("d_trend_id", "d_location_id").agg(F.count(F.lit(1)).alias("posts"))
    posts = clustering_input(spark, root, params)
    members = window_members(posts, params).select("id", "cluster_id").transform(materialize)
    tagged = members.join(posts.select("id", "d_trend_id", "d_location_id"), "id")
    clustered = tagged.filter(F.col("d_trend_id") > 0).groupBy("d_trend_id", "d_location_id").agg(
        F.count(F.lit(1)).alias("clustered"))
    per_cluster = tagged.groupBy("cluster_id", "d_trend_id", "d_location_id").agg(F.count(F.lit(1)).alias("c"))
    sizes = tagged.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"))
    owners = per_cluster.join(sizes, "cluster_id").filter(F.col("c") * 2 > F.col("size"))
    owned = owners.groupBy("d_trend_id", "d_location_id").agg(F.count(F.lit(1)).alias("clusters"))
    out = pairs.join(clustered, ["d_trend_id", "d_location_id"], "left").join(
        owned, ["d_trend_id", "d_location_id"], "left")
    return out.select(
        "d_trend_id", "d_location_id", "posts", F.coalesce("clustered", F.lit(0)).cast("long").alias("clustered"),
        F.coalesce("clusters", F.lit(0)).cast("long").alias("clusters"),
        (F.coalesce("clusters", F.lit(0)) > 0).alias("recovered"))


def dbscan_by_key(spark: SparkSession, root: str, params: Params = DEFAULT) -> DataFrame:
    """Density clusters of each (metro, topic) over the whole time span."""
    c = clean(spark, root, params, ["location_id", "topic", "embedding"]).filter(
        F.col("embedding").isNotNull()).transform(materialize)
    members = dbscan(c, ["location_id", "topic"], params.eps, params.min_neighbors, params=params)
    return members.select("id", "location_id", "topic", "cluster_id", "is_core")


# Stories re-analysed by default: the planted stories 1 to 3.
DEFAULT_RECLUSTER_STORIES = (1, 2, 3)


def recluster_selected_posts(spark: SparkSession, root: str, stories=DEFAULT_RECLUSTER_STORIES,
                             params: Params = DEFAULT) -> DataFrame:
    """Posts of chosen stories clustered together, a point counting as its own neighbour."""
    c = clean(spark, root, params, ["d_trend_id", "embedding"]).filter(
        F.col("embedding").isNotNull() & F.col("d_trend_id").isin(*stories)).transform(materialize)
    members = dbscan(c, [], params.eps, params.min_neighbors, count_self=True, params=params)
    return c.select("id", "d_trend_id").join(members.select("id", "cluster_id", "is_core"), "id", "left").select(
        "id", "d_trend_id", "cluster_id", F.coalesce("is_core", F.lit(False)).alias("is_core"))


STORY_KEYS = ["d_trend_id", "location_id"]


def planted(spark: SparkSession, root: str, params: Params = DEFAULT, columns: list[str] | None = None) -> DataFrame:
    """Clean posts of planted stories, the stand-in for detected trend memberships."""
    cols = None if columns is None else list(dict.fromkeys(columns + ["d_trend_id"]))
    return clean(spark, root, params, cols).filter(F.col("d_trend_id") > 0)


def story_keywords(spark: SparkSession, root: str, params: Params = DEFAULT) -> DataFrame:
    """Top five TF-IDF keywords of each planted story in each metro."""
    return top_keywords(planted(spark, root, params, ["location_id", "text"]), STORY_KEYS, params.keywords_k)


def story_centroids(spark: SparkSession, root: str, params: Params = DEFAULT) -> DataFrame:
    """Element-wise mean embedding of each planted story in each metro."""
    p = planted(spark, root, params, ["location_id", "embedding"]).filter(F.col("embedding").isNotNull())
    return centroids(p, STORY_KEYS).select(*STORY_KEYS, "n", "centroid", "norm")


def sample_messages(spark: SparkSession, root: str, params: Params = DEFAULT) -> DataFrame:
    """Up to ten oldest raw texts of each planted story in each metro."""
    return sample_texts(planted(spark, root, params, ["location_id", "ts", "text"]), STORY_KEYS, params.samples_k)


def planted_cells(spark: SparkSession, root: str, params: Params = DEFAULT) -> DataFrame:
    """Cell counts of planted stories, standing in for detected trend memberships."""
    from metrotrends.operators.grid_stats import cell_counts as cells

    return cells(planted(spark, root, params, ["location_id", "ts", "lat", "lon"]), STORY_KEYS, params)


def cell_counts(spark: SparkSession, root: str, params: Params = DEFAULT) -> DataFrame:
    """Messages per planted story, 5-minute window and snapped 1 km cell."""
    return planted_cells(spark, root, params).select(*STORY_KEYS, "window_start", "cell_lat", "cell_lon", "count")


def tile_pyramid(spark: SparkSession, root: str, params: Params = DEFAULT) -> DataFrame:
    """Cell counts rolled up to tiles at zooms 3, 6, 9 and 12."""
    from metrotrends.operators.grid_stats import tile_pyramid as pyramid

    return pyramid(planted_cells(spark, root, params), STORY_KEYS, params)


def top_cells(spark: SparkSession, root: str, params: Params = DEFAULT) -> DataFrame:
    """Each tile's busiest cells, capped by zoom."""
    from metrotrends.operators.grid_stats import top_cells as busiest

    return busiest(planted_cells(spark, root, params), STORY_KEYS, params)


def name_trends(spark: SparkSession, root: str, namer=None, params: Params = DEFAULT) -> DataFrame:
    """A short display name per planted story and metro from its keywords, or from ``namer``."""
    from metrotrends.operators.naming import name_with

    kw = story_keywords(spark, root, params)
    if namer is None:
        return kw.select(*STORY_KEYS, default_name(F.col("keywords")).alias("name"))
    samples = sample_messages(spark, root, params).select(*STORY_KEYS, "samples")
    return name_with(kw.join(samples, STORY_KEYS, "left"), STORY_KEYS, namer)


def stratified_post_split(spark: SparkSession, root: str, seed: int = 17, train: float = 0.5,
                          params: Params = DEFAULT) -> DataFrame:
    """Exactly floor(train * c) random posts of each true story go to 'train', the rest to 'test'."""
    from metrotrends.operators.sampling import stratified_split

    c = clean(spark, root, params, ["d_trend_id"])
    return stratified_split(c, "d_trend_id", train, seed).select("id", "d_trend_id", "split")


def split_half_consistency(spark: SparkSession, root: str, seed: int = 17, params: Params = DEFAULT) -> DataFrame:
    """Windowed clusters found on each half of the posts, matched across halves by centroid.

    One row per cluster of the train half: its best match in the test half of
    the same metro and topic (cosine strictly above the local threshold) or null.
    """
    from metrotrends.operators.sampling import stratified_split
    from metrotrends.operators.similarity import similar_pairs

    posts = clustering_input(spark, root, params)
    split = stratified_split(posts.select("id", "d_trend_id"), "d_trend_id", 0.5, seed).select("id", "split")
    tagged = posts.join(split, "id").transform(materialize)
    runs = []
    for half in ("train", "test"):
        p = tagged.filter(F.col("split") == half)
        m = window_members(p, params).select("id", "cluster_id", "location_id", "topic")
        cents = centroids(m.join(p.select("id", "embedding"), "id"), ["location_id", "topic", "cluster_id"])
        runs.append(cents.withColumn("half", F.lit(half)))
    both = runs[0].unionByName(runs[1]).withColumn("item", F.concat_ws(":", "half", F.col("cluster_id").cast("string")))
    pairs = similar_pairs(both, ["location_id", "topic"], "item", "centroid", params.local_threshold,
                          inclusive=False, params=params)
    cross = pairs.filter(F.split("a", ":")[0] != F.split("b", ":")[0]).select(
        "location_id", "topic", F.when(F.col("a").startswith("train"), F.col("a")).otherwise(F.col("b")).alias("tr"),
        F.when(F.col("a").startswith("train"), F.col("b")).otherwise(F.col("a")).alias("te"), "cosine")
    best = cross.groupBy("tr").agg(F.max_by(F.struct("te", "cosine"), "cosine").alias("_m"))
    train_c = runs[0].select("location_id", "topic", F.concat(F.lit("train:"), F.col("cluster_id").cast("string")).alias(
        "tr"), "cluster_id", F.col("n").alias("size"))
    out = train_c.join(best, "tr", "left")
    return out.select("location_id", "topic", F.col("cluster_id").alias("train_cluster"), "size",
                      F.split(F.col("_m.te"), ":")[1].cast("long").alias("test_cluster"),
                      F.col("_m.cosine").alias("cosine"), F.col("_m.te").isNotNull().alias("matched"))


def embed_posts(spark: SparkSession, root: str, model=None, params: Params = DEFAULT) -> DataFrame:
    """Normalised post texts embedded into equal-length vectors, by ``model`` or feature hashing."""
    from metrotrends.functions.text import english_stop_words
    from metrotrends.operators.embedding import embed
    from metrotrends.operators.posts import normalized_text
    from metrotrends.sources import tables

    texts = normalized_text(tables.posts(spark, root), english_stop_words(spark))
    return embed(texts, "processed_text", model=model, dim=params.vector_dim)


# Reference SQL (DuckDB dialect); ``clean`` is defined by the clean-posts CTEs.
def _clean_sql(body: str) -> str:
    from metrotrends.plans.posts import CLEAN_POSTS_CTES

    return "WITH " + CLEAN_POSTS_CTES + ", " + body


_SNAP = "floor(floor({v} / (1000 / 111000.0) + 0.5) * (1000 / 111000.0) * 10000 + 0.5) / 10000"

CELL_COUNTS_SQL = _clean_sql(r"""
cells AS (
  SELECT d_trend_id, location_id, to_timestamp(floor(epoch(ts) / 300) * 300) AS window_start,
         """ + _SNAP.format(v="lat") + r""" AS cell_lat, """ + _SNAP.format(v="lon") + r""" AS cell_lon,
         count(*) AS count
  FROM clean WHERE d_trend_id > 0 GROUP BY ALL)
SELECT * FROM cells
""")

_TILED = r"""
tiled AS (
  SELECT c.*, z.zoom, CAST(pow(2, z.zoom) AS BIGINT) AS n FROM cells c CROSS JOIN (SELECT unnest([3, 6, 9, 12]) AS zoom) z),
tiles AS (
  SELECT *, CAST(((floor((cell_lon + 180) / 360 * n) % n) + n) % n AS INTEGER) AS tile_x,
         CAST(least(greatest(floor((1 - asinh(tan(radians(cell_lat))) / pi()) / 2 * n), 0), n - 1) AS INTEGER) AS tile_y
  FROM tiled)
"""

TILE_PYRAMID_SQL = CELL_COUNTS_SQL.replace("SELECT * FROM cells", "") .rstrip() + "," + _TILED + r"""
SELECT d_trend_id, location_id, window_start, CAST(zoom AS INTEGER) AS zoom, tile_x, tile_y,
       sum(count) AS total_count, count(*) AS points_count
FROM tiles GROUP BY ALL
"""

TOP_CELLS_SQL = CELL_COUNTS_SQL.replace("SELECT * FROM cells", "").rstrip() + "," + _TILED + r""",
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY d_trend_id, location_id, window_start, zoom, tile_x, tile_y
                               ORDER BY count DESC, cell_lat, cell_lon) AS rn FROM tiles)
SELECT d_trend_id, location_id, window_start, CAST(zoom AS INTEGER) AS zoom, tile_x, tile_y,
       list(struct_pack(lat := cell_lat, lon := cell_lon, count := count) ORDER BY rn) AS sampled_points
FROM ranked
WHERE rn <= CASE zoom WHEN 3 THEN 5 WHEN 6 THEN 20 WHEN 9 THEN 50 ELSE 100 END
GROUP BY ALL
"""

_STOP_LIST = ("['a', 'an', 'and', 'are', 'as', 'at', 'be', 'by', 'for', 'from', 'has', 'he', 'in', 'is', 'it', "
              "'its', 'of', 'on', 'that', 'the', 'to', 'was', 'were', 'will', 'with', 'this', 'but', 'they', "
              "'have', 'had', 'what', 'when', 'where', 'who', 'which', 'why', 'how']")

STORY_KEYWORDS_SQL = _clean_sql(r"""
p AS (SELECT id, d_trend_id, location_id, text FROM clean WHERE d_trend_id > 0),
n AS (SELECT d_trend_id, location_id, count(*) AS big_n FROM p GROUP BY ALL),
tk AS (SELECT d_trend_id, location_id, id,
              list_filter(regexp_split_to_array(regexp_replace(lower(coalesce(text, '')), '[^a-z0-9\s]', ' ', 'g'),
                                                '\s+'),
                          lambda t: t <> '' AND NOT list_contains(""" + _STOP_LIST + r""", t)) AS toks
       FROM p),
ex AS (SELECT d_trend_id, location_id, id, len(toks) AS l, unnest(toks) AS term FROM tk),
pd AS (SELECT d_trend_id, location_id, id, term, count(*) AS occ, any_value(l) AS l FROM ex GROUP BY ALL),
pt AS (SELECT d_trend_id, location_id, term, count(*) AS df, sum(occ / l) AS tf FROM pd GROUP BY ALL),
sc AS (SELECT pt.*, ln(n.big_n / (1 + df)) * tf AS score FROM pt JOIN n USING (d_trend_id, location_id)),
rk AS (SELECT *, row_number() OVER (PARTITION BY d_trend_id, location_id ORDER BY round(score, 9) DESC, term) AS rn
       FROM sc),
top AS (SELECT d_trend_id, location_id, list(term ORDER BY rn) AS keywords, list(score ORDER BY rn) AS scores
        FROM rk WHERE rn <= 5 GROUP BY ALL)
SELECT n.d_trend_id, n.location_id, coalesce(top.keywords, []) AS keywords, coalesce(top.scores, []) AS scores
FROM n LEFT JOIN top USING (d_trend_id, location_id)
""")

STORY_CENTROIDS_SQL = _clean_sql(r"""
p AS (SELECT d_trend_id, location_id, embedding FROM clean WHERE d_trend_id > 0 AND embedding IS NOT NULL),
e AS (SELECT d_trend_id, location_id, unnest(range(1, len(embedding) + 1)) AS i,
             unnest(CAST(embedding AS DOUBLE[])) AS v FROM p),
m AS (SELECT d_trend_id, location_id, i, avg(v) AS v FROM e GROUP BY ALL),
c AS (SELECT d_trend_id, location_id, list(v ORDER BY i) AS centroid FROM m GROUP BY ALL),
n AS (SELECT d_trend_id, location_id, count(*) AS n FROM p GROUP BY ALL)
SELECT n.d_trend_id, n.location_id, n.n, c.centroid,
       sqrt(list_sum(list_transform(c.centroid, lambda x: x * x))) AS norm
FROM n JOIN c USING (d_trend_id, location_id)
""")

SAMPLE_MESSAGES_SQL = _clean_sql(r"""
p AS (SELECT d_trend_id, location_id, text,
             row_number() OVER (PARTITION BY d_trend_id, location_id ORDER BY ts, id) AS rn
      FROM clean WHERE d_trend_id > 0)
SELECT d_trend_id, location_id,
       coalesce(list(text ORDER BY rn) FILTER (WHERE rn <= 10 AND text IS NOT NULL), []) AS samples, count(*) AS n
FROM p GROUP BY ALL
""")

EPS_NEIGHBOR_PAIRS_SQL = _clean_sql(r"""
p AS (SELECT id, location_id, topic, to_timestamp(floor(epoch(ts) / 600) * 600) AS window_start,
             CAST(embedding AS DOUBLE[]) AS e FROM clean WHERE embedding IS NOT NULL)
SELECT a.id AS id_a, b.id AS id_b, a.location_id, a.topic, a.window_start, list_distance(a.e, b.e) AS distance
FROM p a JOIN p b ON a.location_id = b.location_id AND a.topic = b.topic AND a.window_start = b.window_start
                 AND a.id < b.id
WHERE list_distance(a.e, b.e) <= 0.7
""")

NAME_TRENDS_SQL = STORY_KEYWORDS_SQL.replace(
    "SELECT n.d_trend_id, n.location_id, coalesce(top.keywords, []) AS keywords, coalesce(top.scores, []) AS scores",
    "SELECT n.d_trend_id, n.location_id, array_to_string(coalesce(top.keywords, [])[1:3], '_') AS name")

WINDOW_STATS_SQL = _clean_sql(r"""
p AS (SELECT * FROM clean WHERE d_trend_id > 0),
t AS (SELECT d_trend_id, location_id, min(ts) AS created, max(ts) AS last, arg_min(topic, (ts, id)) AS topic
      FROM p GROUP BY ALL),
act AS (SELECT DISTINCT location_id, topic, to_timestamp(floor(epoch(ts) / 300) * 300) AS ws FROM clean),
cnt AS (SELECT d_trend_id, location_id, to_timestamp(floor(epoch(ts) / 300) * 300) AS ws, count(*) AS c
        FROM p GROUP BY ALL)
SELECT t.d_trend_id, t.location_id, a.ws AS window_start, a.ws + INTERVAL 5 MINUTE AS window_end,
       coalesce(c.c, 0) AS count
FROM t JOIN act a ON a.location_id = t.location_id AND a.topic = t.topic
                 AND a.ws + INTERVAL 5 MINUTE > t.created AND a.ws <= t.last + INTERVAL 120 MINUTE
LEFT JOIN cnt c ON c.d_trend_id = t.d_trend_id AND c.location_id = t.location_id AND c.ws = a.ws
""")


def _dbscan_ctes(group_cols: list[str], min_others: int) -> str:
    """CTEs over ``p(id, <group_cols>, e, ...)`` ending in members(id, cluster_id, is_core).

    Neighbours are pairs of one group at Euclidean distance <= 0.7; clusters
    are the closure of core-core links, labelled by their lowest core id.
    """
    same = " AND ".join(f"a.{c} = b.{c}" for c in group_cols) or "true"
    return rf"""
nb AS (SELECT a.id AS a, b.id AS b FROM p a JOIN p b ON {same} AND a.id <> b.id WHERE list_distance(a.e, b.e) <= 0.7),
deg AS (SELECT a AS id, count(*) AS d FROM nb GROUP BY a),
core AS (SELECT id FROM deg WHERE d >= {min_others}),
ce AS (SELECT nb.a, nb.b FROM nb JOIN core ca ON ca.id = nb.a JOIN core cb ON cb.id = nb.b),
cc(id, label) AS (SELECT id, id FROM core UNION SELECT ce.b, cc.label FROM cc JOIN ce ON ce.a = cc.id),
lab AS (SELECT id, min(label) AS cluster_id FROM cc GROUP BY id),
border AS (SELECT nb.b AS id, min(lab.cluster_id) AS cluster_id FROM nb JOIN lab ON lab.id = nb.a
           WHERE nb.b NOT IN (SELECT id FROM core) GROUP BY nb.b),
members AS (SELECT id, cluster_id, true AS is_core FROM lab UNION ALL SELECT id, cluster_id, false FROM border)
"""


def _recursive_clean_sql(body: str) -> str:
    from metrotrends.plans.posts import CLEAN_POSTS_CTES

    return "WITH RECURSIVE " + CLEAN_POSTS_CTES + ", " + body


_WINDOW_POINTS = r"""
p AS (SELECT id, location_id, topic, to_timestamp(floor(epoch(ts) / 600) * 600) AS window_start,
             CAST(embedding AS DOUBLE[]) AS e, text, d_trend_id, d_location_id FROM clean WHERE embedding IS NOT NULL),
""" + _dbscan_ctes(["location_id", "topic", "window_start"], 10)

TRENDING_STORIES_BY_WINDOW_SQL = _recursive_clean_sql(_WINDOW_POINTS + r""",
mp AS (SELECT m.cluster_id, p.* FROM members m JOIN p USING (id)),
n AS (SELECT cluster_id, any_value(location_id) AS location_id, any_value(topic) AS topic,
             any_value(window_start) AS window_start, count(*) AS big_n FROM mp GROUP BY cluster_id),
tk AS (SELECT cluster_id, id,
              list_filter(regexp_split_to_array(regexp_replace(lower(coalesce(text, '')), '[^a-z0-9\s]', ' ', 'g'),
                                                '\s+'),
                          lambda t: t <> '' AND NOT list_contains(""" + _STOP_LIST + r""", t)) AS toks
       FROM mp),
ex AS (SELECT cluster_id, id, len(toks) AS l, unnest(toks) AS term FROM tk),
pd AS (SELECT cluster_id, id, term, count(*) AS occ, any_value(l) AS l FROM ex GROUP BY ALL),
pt AS (SELECT cluster_id, term, count(*) AS df, sum(occ / l) AS tf FROM pd GROUP BY ALL),
sc AS (SELECT pt.*, ln(n.big_n / (1 + df)) * tf AS score FROM pt JOIN n USING (cluster_id)),
rk AS (SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY round(score, 9) DESC, term) AS rn FROM sc),
top AS (SELECT cluster_id, list(term ORDER BY rn) AS keywords FROM rk WHERE rn <= 5 GROUP BY cluster_id)
SELECT n.location_id, n.topic, n.window_start, n.cluster_id, n.big_n AS size, coalesce(top.keywords, []) AS keywords,
       array_to_string(coalesce(top.keywords, [])[1:3], '_') AS name
FROM n LEFT JOIN top USING (cluster_id)
""")

CLUSTER_COMPOSITION_SQL = _recursive_clean_sql(_WINDOW_POINTS + r""",
mp AS (SELECT m.cluster_id, p.d_trend_id, p.d_location_id FROM members m JOIN p USING (id)),
s AS (SELECT cluster_id, d_trend_id, count(*) AS c FROM mp GROUP BY ALL),
l AS (SELECT cluster_id, d_location_id, count(*) AS c FROM mp GROUP BY ALL),
sm AS (SELECT cluster_id, map_from_entries(list(struct_pack(k := d_trend_id, v := c))) AS story_counts,
              sum(c) AS size, max(c) AS top FROM s GROUP BY cluster_id),
lm AS (SELECT cluster_id, map_from_entries(list(struct_pack(k := d_location_id, v := c))) AS location_counts
       FROM l GROUP BY cluster_id)
SELECT cluster_id, CAST(size AS BIGINT) AS size, story_counts, location_counts, top / size AS purity
FROM sm JOIN lm USING (cluster_id)
""")

PLANTED_STORY_RECOVERY_SQL = _recursive_clean_sql(_WINDOW_POINTS + r""",
pairs AS (SELECT d_trend_id, d_location_id, count(*) AS posts FROM clean WHERE d_trend_id > 0 GROUP BY ALL),
mp AS (SELECT m.cluster_id, p.d_trend_id, p.d_location_id FROM members m JOIN p USING (id)),
cl AS (SELECT d_trend_id, d_location_id, count(*) AS clustered FROM mp WHERE d_trend_id > 0 GROUP BY ALL),
pc AS (SELECT cluster_id, d_trend_id, d_location_id, count(*) AS c FROM mp GROUP BY ALL),
sz AS (SELECT cluster_id, count(*) AS size FROM mp GROUP BY cluster_id),
own AS (SELECT d_trend_id, d_location_id, count(*) AS clusters FROM pc JOIN sz USING (cluster_id)
        WHERE c * 2 > size GROUP BY ALL)
SELECT pairs.d_trend_id, pairs.d_location_id, pairs.posts, coalesce(cl.clustered, 0) AS clustered,
       coalesce(own.clusters, 0) AS clusters, coalesce(own.clusters, 0) > 0 AS recovered
FROM pairs LEFT JOIN cl USING (d_trend_id, d_location_id) LEFT JOIN own USING (d_trend_id, d_location_id)
""")

DBSCAN_BY_KEY_SQL = _recursive_clean_sql(r"""
p AS (SELECT id, location_id, topic, CAST(embedding AS DOUBLE[]) AS e FROM clean WHERE embedding IS NOT NULL),
""" + _dbscan_ctes(["location_id", "topic"], 10) + r"""
SELECT m.id, p.location_id, p.topic, m.cluster_id, m.is_core FROM members m JOIN p USING (id)
""")

RECLUSTER_SELECTED_POSTS_SQL = _recursive_clean_sql(r"""
p AS (SELECT id, d_trend_id, CAST(embedding AS DOUBLE[]) AS e FROM clean
      WHERE embedding IS NOT NULL AND d_trend_id IN (1, 2, 3)),
""" + _dbscan_ctes([], 9) + r"""
SELECT p.id, p.d_trend_id, m.cluster_id, coalesce(m.is_core, false) AS is_core FROM p LEFT JOIN members m USING (id)
""")
