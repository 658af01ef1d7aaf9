import dataclasses
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import metrotrends.operators.dbscan as dbscan_module
from metrotrends.config import DEFAULT
from metrotrends.operators.dbscan import dbscan, neighbor_pairs
from metrotrends.plans import stories


def brute_dbscan(ids, vecs, eps, min_pts, count_self=False):
    """Plain-Python DBSCAN with the engine's rules, for checking."""
    n = len(ids)
    nb = [[j for j in range(n) if j != i and np.sqrt(((vecs[i] - vecs[j]) ** 2).sum()) <= eps] for i in range(n)]
    core = [len(nb[i]) + (1 if count_self else 0) >= min_pts for i in range(n)]
    label = {}
    for i in sorted(range(n), key=lambda k: ids[k]):
        if not core[i] or i in label:
            continue
        comp, stack = [], [i]
        seen = {i}
        while stack:
            k = stack.pop()
            comp.append(k)
            for j in nb[k]:
                if core[j] and j not in seen:
                    seen.add(j)
                    stack.append(j)
        cid = min(ids[k] for k in comp)
        for k in comp:
            label[k] = cid
    out = {}
    for i in range(n):
        if core[i]:
            out[ids[i]] = (label[i], True)
        else:
            cands = [label[j] for j in nb[i] if core[j]]
            if cands:
                out[ids[i]] = (min(cands), False)
    return out


def _posts(spark, sf001):
    return stories.clustering_input(spark, sf001)


def test_windowed_clusters_match_brute_force(spark, sf001):
    posts = _posts(spark, sf001)
    got = {r.id: (r.cluster_id, r.is_core) for r in stories.window_members(posts).collect()}
    groups = defaultdict(list)
    for r in posts.select("id", "location_id", "topic", "window_start", "embedding").collect():
        groups[(r.location_id, r.topic, r.window_start)].append(r)
    want = {}
    for rows in groups.values():
        ids = [r.id for r in rows]
        vecs = [np.asarray(r.embedding, dtype=np.float64) for r in rows]
        want.update(brute_dbscan(ids, vecs, DEFAULT.eps, DEFAULT.min_neighbors))
    assert got == want
    assert len(set(c for c, _ in got.values())) > 0


def test_distributed_path_agrees_with_local(spark, sf001):
    posts = _posts(spark, sf001)
    local = {r.id: (r.cluster_id, r.is_core) for r in dbscan(posts, ["location_id", "topic"]).collect()}
    forced = dataclasses.replace(DEFAULT, local_group_max=0, block_rows=37, pack_rows=500)
    dist = {r.id: (r.cluster_id, r.is_core) for r in dbscan(posts, ["location_id", "topic"], params=forced).collect()}
    assert local == dist
    assert len(local) > 0


def test_pairs_do_not_depend_on_blocking(spark, sf001):
    posts = _posts(spark, sf001)
    keys = ["location_id", "topic", "window_start"]
    a = sorted((r.id_a, r.id_b) for r in neighbor_pairs(posts, keys).collect())
    small = dataclasses.replace(DEFAULT, block_rows=5, pack_rows=50)
    b = sorted((r.id_a, r.id_b) for r in neighbor_pairs(posts, keys, params=small).collect())
    assert a == b and len(a) > 0
    assert all(x < y for x, y in a)


def _vec_frame(spark, rows):
    return spark.createDataFrame(rows, "id long, k int, embedding array<double>")


def test_ten_identical_then_eleven(spark):
    v = [0.5, 0.5, 0.5, 0.5]
    ten = _vec_frame(spark, [(i, 1, v) for i in range(10)])
    assert dbscan(ten, ["k"]).count() == 0
    eleven = _vec_frame(spark, [(i, 1, v) for i in range(11)])
    rows = dbscan(eleven, ["k"]).collect()
    assert len(rows) == 11 and {r.cluster_id for r in rows} == {0}


def test_fixture_formation_and_two_clusters(spark):
    base = [(1, [.1, .1, .1]), (2, [.11, .09, .1]), (3, [.09, .11, .1]), (4, [.09, .11, .1])]
    df = _vec_frame(spark, [(i, 1, v) for i, v in base])
    rows = dbscan(df, ["k"], min_neighbors=3).collect()
    assert len(rows) == 4 and {r.cluster_id for r in rows} == {1}
    rng = np.random.default_rng(3)
    pts = [(10 + i, 1, [float(v) for v in np.array([1, 1, .1]) + rng.uniform(-.05, .05, 3)]) for i in range(4)]
    pts += [(20 + i, 1, [float(v) for v in np.array([-1, -1, .1]) + rng.uniform(-.05, .05, 3)]) for i in range(4)]
    got = dbscan(_vec_frame(spark, pts), ["k"], min_neighbors=3).collect()
    assert sorted({r.cluster_id for r in got}) == [10, 20]


def test_dissimilar_vectors_make_no_cluster(spark):
    eye = np.eye(4)
    df = _vec_frame(spark, [(i, 1, [float(v) for v in eye[i]]) for i in range(4)])
    assert dbscan(df, ["k"], min_neighbors=3).count() == 0


def test_flagship_names_are_first_three_keywords(spark, sf001):
    df = stories.trending_stories_by_window(spark, sf001)
    for r in df.collect():
        assert r.name == "_".join(r.keywords[:3])
        assert r.size >= DEFAULT.min_neighbors + 1


def test_distributed_path_with_self_counting(spark, sf001):
    posts = _posts(spark, sf001).filter(F.col("d_trend_id").isin(1, 2, 3))
    local = {r.id: (r.cluster_id, r.is_core) for r in dbscan(posts, [], count_self=True).collect()}
    forced = dataclasses.replace(DEFAULT, local_group_max=0, block_rows=50, pack_rows=500)
    dist = {r.id: (r.cluster_id, r.is_core) for r in dbscan(posts, [], count_self=True, params=forced).collect()}
    assert local == dist and len(local) > 0


def test_hot_group_goes_distributed_and_agrees(spark):
    # Made-up hot key: one dense story of 3000 posts, two small ones and noise in a single group.
    rng = np.random.default_rng(9)
    dim = 8
    centres = [rng.normal(size=dim) for _ in range(3)]
    rows, pid = [], 0
    for c, n in zip(centres, (3000, 40, 15)):
        c = c / np.linalg.norm(c)
        for _ in range(n):
            v = c + rng.normal(scale=0.05, size=dim)
            rows.append((pid, 1, [float(x) for x in v / np.linalg.norm(v)]))
            pid += 1
    for _ in range(300):
        v = rng.normal(size=dim)
        rows.append((pid, 1, [float(x) for x in v / np.linalg.norm(v)]))
        pid += 1
    df = spark.createDataFrame(rows, "id long, k int, embedding array<double>")
    dist = {r.id: (r.cluster_id, r.is_core) for r in dbscan(df, ["k"]).collect()}
    big = dataclasses.replace(DEFAULT, local_group_max=10000)
    local = {r.id: (r.cluster_id, r.is_core) for r in dbscan(df, ["k"], params=big).collect()}
    assert dist == local
    assert len({c for c, _ in dist.values()}) >= 3


def test_far_blocks_are_skipped_and_no_pair_is_lost(spark):
    """Made-up group of ten stories far apart and some noise: most block pairs across stories never meet."""
    from metrotrends.operators.dbscan import _with_blocks, group_sizes

    rng = np.random.default_rng(4)
    centres = np.linalg.qr(rng.normal(size=(32, 32)))[0][:10]
    x = np.concatenate([centres.repeat(200, axis=0) + rng.normal(0, 0.05, (2000, 32)), rng.normal(0, 0.18, (200, 32))])
    df = spark.createDataFrame([(i, 1, v.tolist()) for i, v in enumerate(x)], "id long, k int, embedding array<double>").cache()
    split = dataclasses.replace(DEFAULT, local_group_max=500, block_rows=100)
    near = np.triu(((x[:, None] - x[None]) ** 2).sum(-1) <= DEFAULT.eps ** 2, 1)
    assert {(r.id_a, r.id_b) for r in neighbor_pairs(df, ["k"], params=split).collect()} == set(zip(*map(np.ndarray.tolist, near.nonzero())))
    blocked = _with_blocks(df, group_sizes(df, ["k"]), ["k"], DEFAULT.eps, split)
    sent = blocked.agg(F.avg(F.size("_partners"))).first()[0]
    assert sent < 0.4 * blocked.select("_blk").distinct().count()


def test_points_of_large_groups_are_copied_to_few_places(spark, monkeypatch):
    noise = np.random.default_rng(3).normal(size=(1600, 4)).tolist()
    points = spark.createDataFrame([(1, k, v) for k, v in enumerate(noise)], "k int, id long, embedding array<double>")
    copies, units = [], dbscan_module._units
    monkeypatch.setattr(dbscan_module, "_units", lambda *a: copies.append(units(*a)) or copies[-1])
    params = dataclasses.replace(DEFAULT, local_group_max=0, block_rows=50)
    dbscan_module.dbscan(points, ["k"], 0.2, 3, params=params).count()
    assert copies and all(c.count() <= 5 * 1600 for c in copies)
