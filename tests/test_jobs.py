import hashlib
import json
import os

from pyspark.sql import functions as F

from metrotrends.plans import jobs
from metrotrends.plans import posts as P
from metrotrends.sources import tables
from oracle import spark_rows


def tree_digest(root):
    out = {}
    for base, _, files in os.walk(root):
        for f in files:
            if f.startswith((".", "_")) or f.endswith(".crc"):
                continue
            p = os.path.join(base, f)
            out[os.path.relpath(p, root)] = hashlib.sha1(open(p, "rb").read()).hexdigest()
    return out


def test_clean_posts_job_upserts(spark, sf001, workdir):
    rep1 = jobs.run_clean_posts(spark, sf001, workdir).first()
    rep2 = jobs.run_clean_posts(spark, sf001, workdir).first()
    assert rep1 == rep2
    table = spark.read.parquet(f"{workdir}/clean_posts")
    assert table.count() == table.select("id").distinct().count() == rep1.kept
    assert spark_rows(table.drop("embedding"))[1] == spark_rows(
        P.clean_posts(spark, sf001).drop("embedding").select(*table.drop("embedding").columns))[1]
    q = spark.read.parquet(f"{workdir}/quarantine")
    assert q.count() == rep1.rejected and q.filter(F.col("reason").isNull()).count() == 0
    assert rep1.read == tables.posts(spark, sf001).count()


def test_geojson_files(spark, sf001, workdir):
    receipts = jobs.run_heat_geojson(spark, sf001, f"{workdir}/geo").collect()
    assert receipts
    doc = json.load(open(os.path.join(f"{workdir}/geo", receipts[0].path)))
    assert doc["type"] == "FeatureCollection" and doc["features"][0]["geometry"]["type"] == "Point"
    thin = jobs.run_thin_by_zoom(spark, sf001, f"{workdir}/thin").count()
    assert thin > 0


def test_exported_messages_sorted(spark, sf001, workdir):
    msgs = jobs.run_export_messages(spark, sf001, f"{workdir}/msgs")
    back = spark.read.json(f"{workdir}/msgs")
    assert back.count() == msgs.count()
    parts = sorted(f for f in os.listdir(f"{workdir}/msgs") if f.startswith("part-"))
    ids = [json.loads(line)["id"] for f in parts for line in open(f"{workdir}/msgs/{f}")]
    assert ids == sorted(ids) == list(range(1, len(ids) + 1))


def test_reproject_quarantine(spark, sf001, workdir):
    counts = {r.reason: r["count"] for r in jobs.run_reproject(spark, sf001, workdir).collect()}
    total = tables.heat_points(spark, sf001).count()
    assert spark.read.parquet(f"{workdir}/heat_points").count() + sum(counts.values()) == total
