"""Whole stories, corrections after late posts, the audit, the live catalog and the document writer."""

from collections import defaultdict

import numpy as np

from metrotrends.operators.catalog import build_catalog
from metrotrends.plans import archive, stories
from metrotrends.sources import tables
from metrotrends.streaming.buckets import read_buckets
from tests.oracle import assert_same, duck, spark_rows


def test_audit_matches_sql(spark, sf001):
    assert assert_same(archive.audit_published_trends(spark, sf001), duck(sf001), archive.AUDIT_PUBLISHED_TRENDS_SQL) > 0


def test_corrected_stories_are_those_of_all_posts(spark, sf001, workdir):
    path = f"{workdir}/stories"
    corrections = archive.publish_then_correct(spark, sf001, path).cache()
    want = stories.trending_stories_by_window(spark, sf001).select(archive.STORY_COLUMNS)
    assert corrections.count() > 0
    assert spark_rows(read_buckets(spark, path, "cluster_id").select(archive.STORY_COLUMNS)) == spark_rows(want)
    archive.apply_corrections(spark, path, corrections, 2)
    assert spark_rows(read_buckets(spark, path, "cluster_id").select(archive.STORY_COLUMNS)) == spark_rows(want)
    for r in corrections.collect():
        assert (r.size_before is None) == (r.change == "added") and (r.size_after is None) == (r.change == "removed")


def test_archived_stories_match_plain_linking(spark, sf001):
    got = {r.story_id: r for r in archive.map_archived_posts(spark, sf001).collect()}
    posts = stories.clustering_input(spark, sf001)
    rows = stories.window_members(posts).join(posts.select("id", "ts", "embedding"), "id").collect()
    clusters = defaultdict(list)
    for r in rows:
        clusters[r.cluster_id].append(r)
    centre = {c: np.mean([r.embedding for r in m], axis=0, dtype=float) for c, m in clusters.items()}
    top = {c: c for c in clusters}
    for a in sorted(clusters):
        for b in sorted(clusters):
            x, y = clusters[a][0], clusters[b][0]
            near = (x.location_id, x.topic) == (y.location_id, y.topic) and abs((x.window_start - y.window_start).total_seconds()) <= 7200
            if a < b and near and centre[a] @ centre[b] > 0.8 * np.linalg.norm(centre[a]) * np.linalg.norm(centre[b]):
                low, high = sorted((top[a], top[b]))
                top = {c: low if t == high else t for c, t in top.items()}
    want = defaultdict(list)
    for c, m in clusters.items():
        want[top[c]] += m
    assert got.keys() == want.keys() and len(want) < len(clusters)
    for s, m in want.items():
        assert (got[s].posts, got[s].started_at, got[s].ended_at) == (len(m), min(r.ts for r in m), max(r.ts for r in m))
        assert sum(w["count"] for w in got[s].series) == len(m) and sorted(got[s].tile_index) == [3, 6, 9, 12]
