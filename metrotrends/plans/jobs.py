"""Jobs that write their results: tables with upserts and quarantines, side tables and files.

Each returns a small DataFrame describing what it wrote. Rerunning a job
with the same inputs leaves its outputs unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrotrends.config import DEFAULT, Params
from metrotrends.operators import heat as H
from metrotrends.operators import posts as P
from metrotrends.functions.text import utc_text
from metrotrends.operators.catalog import iso_utc
from metrotrends.session import materialize
from metrotrends.sinks.files import write_files
from metrotrends.sources import tables


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def upsert_by_key(spark: SparkSession, rows: DataFrame, path: str, key: list[str]) -> DataFrame:
    """Merges ``rows`` into the Parquet table at ``path``: one row per key, the newest copy winning.

    The merged table is materialised in the checkpoint folder before the
    table is replaced, so the write never reads the files it overwrites.
    """
    new = rows.withColumn("_new", F.lit(1))
    if _exists(spark, path):
        old = spark.read.parquet(path).withColumn("_new", F.lit(0))
        both = old.unionByName(new)
    else:
        both = new
    cols = [c for c in rows.columns if c not in key]
    merged = both.groupBy(*key).agg(F.max_by(F.struct(*cols), F.col("_new")).alias("_r")).select(
        *key, *[F.col(f"_r.{c}").alias(c) for c in cols])
    merged = materialize(merged)
    merged.write.mode("overwrite").parquet(path)
    return merged


def run_clean_posts(spark: SparkSession, root: str, out: str, params: Params = DEFAULT) -> DataFrame:
    """Writes ``out/clean_posts`` (upserted by id) and ``out/quarantine`` (rejects with a reason);
    returns the report: rows read, repeated copies, rejected and kept ids."""
    posts = tables.posts(spark, root)
    upsert_by_key(spark, P.clean_posts(posts, tables.metros(spark, root), params), f"{out}/clean_posts", ["id"])
    P.rejected_posts(posts, params).write.mode("overwrite").parquet(f"{out}/quarantine")
    return materialize(P.clean_report(posts, params))


def run_late_posts(spark: SparkSession, root: str, out: str, params: Params = DEFAULT) -> DataFrame:
    """Writes the late posts to the side table ``out/late_posts`` for a batch repair."""
    from metrotrends.plans.posts import late_posts

    late = materialize(late_posts(spark, root))
    late.write.mode("overwrite").parquet(f"{out}/late_posts")
    return late


def run_reproject(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Writes valid reprojected heat points and the quarantined rows with their reason; returns counts."""
    valid, rejects = H.reproject(tables.heat_points(spark, root))
    valid.write.mode("overwrite").parquet(f"{out}/heat_points")
    rejects.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine").groupBy("reason").count()


def heat_geojson_files(spark: SparkSession, root: str) -> DataFrame:
    """(path, content): one GeoJSON file per story and metro with its latest heatmap."""
    from metrotrends.plans.heat import heat_geojson

    g = heat_geojson(spark, root)
    path = F.concat(F.col("location_id").cast("string"), F.lit("__story_"), F.col("story_id").cast("string"),
                    F.lit("/latest.geojson"))
    return g.select(path.alias("path"), F.col("geojson").alias("content"))


def run_heat_geojson(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Writes one GeoJSON file per story and metro; returns one receipt per file."""
    return write_files(heat_geojson_files(spark, root), out)


def thinned_tile_files(spark: SparkSession, root: str, seed: int = 7) -> DataFrame:
    """(path, content): one GeoJSON file per story, metro, step, zoom and tile of the thinned points."""
    from metrotrends.plans.heat import thin_by_zoom

    thin = thin_by_zoom(spark, root, seed)
    fc = thin.groupBy("story_id", "location_id", "ts", "zoom", "tile_x", "tile_y").agg(
        H.feature_collection(F.col("lon"), F.col("lat"), F.col("intensity"), iso_utc(F.col("ts"))).alias("content"))
    path = F.concat_ws("/", F.concat(F.col("location_id").cast("string"), F.lit("__story_"),
                                     F.col("story_id").cast("string")),
                       utc_text(F.col("ts"), "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.col("zoom").cast("string"),
                       F.concat(F.col("tile_x").cast("string"), F.lit("_"), F.col("tile_y").cast("string"),
                                F.lit(".geojson")))
    return fc.select(path.alias("path"), "content")


def run_thin_by_zoom(spark: SparkSession, root: str, out: str, seed: int = 7) -> DataFrame:
    """Writes the thinned tiles as GeoJSON files per story, step and zoom; returns receipts."""
    return write_files(thinned_tile_files(spark, root, seed), out)


def run_export_messages(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Writes clean posts renumbered in time order as JSON lines globally sorted by id."""
    from metrotrends.plans.publish import export_messages, write_messages_json

    msgs = materialize(export_messages(spark, root))
    write_messages_json(msgs, out)
    return msgs


def run_catalog(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Writes the catalog snapshot table and the viewer's trends.json; returns the catalog."""
    from metrotrends.operators.catalog import build_catalog
    from metrotrends.plans.publish import write_catalog_json, write_catalog_snapshot

    det, til = tables.detections(spark, root), tables.tile_stats(spark, root)
    cat = materialize(build_catalog(det, til))
    write_catalog_snapshot(cat, f"{out}/catalog")
    write_catalog_json(det, til, out).count()
    return cat
