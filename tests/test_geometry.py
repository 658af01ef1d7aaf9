import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from metrotrends.operators.locate import with_location
from metrotrends.operators.spatial import points_in_polygons, ring_edges, row_shares
from metrotrends.plans import spatial as S


def ring(*pts):
    return [{"x": float(x), "y": float(y)} for x, y in pts + (pts[0],)]


SQUARE = ring((0, 0), (10, 0), (10, 10), (0, 10))
HOLE = ring((2, 2), (8, 2), (8, 8), (2, 8))
ELL = ring((0, 0), (10, 0), (10, 4), (4, 4), (4, 10), (0, 10))


def covered_fraction(rings, x0, y0, x1, y1):
    return row_shares(ring_edges(rings), np.array([x0, x1], float), y0, y1)[0]


def test_clipped_shares_by_hand():
    assert covered_fraction([SQUARE], 0, 0, 10, 10) == pytest.approx(1.0)
    assert covered_fraction([SQUARE], 5, 5, 15, 15) == pytest.approx(0.25)
    assert covered_fraction([SQUARE], 20, 20, 30, 30) == 0.0
    assert covered_fraction([SQUARE, HOLE], 0, 0, 10, 10) == pytest.approx(1 - 36 / 100)
    assert covered_fraction([SQUARE, HOLE], 3, 3, 7, 7) == 0.0
    shifted = [{"x": p["x"] + 5, "y": p["y"]} for p in SQUARE]
    assert covered_fraction([SQUARE, shifted], 0, 0, 15, 10) == pytest.approx(2 / 3)  # the shared part is out
    assert covered_fraction([ELL], 0, 0, 10, 10) == pytest.approx((40 + 24) / 100)
    assert covered_fraction([ELL], 5, 5, 10, 10) == 0.0


def test_swept_rows_agree_with_fine_point_grids():
    rng = np.random.default_rng(11)
    xs = np.arange(0, 13, 3.0)
    for _ in range(20):
        # Made-up rings that cross themselves and each other.
        rings = [ring(*rng.uniform(-1, 13, (int(rng.integers(3, 9)), 2))) for _ in range(2)]
        edges = ring_edges(rings)
        got = np.array([row_shares(edges, xs, y, y + 3) for y in xs[:-1]])
        x, y = np.meshgrid((np.arange(480) + 0.5) / 40, (np.arange(480) + 0.5) / 40)
        inside = np.zeros(x.shape, bool)
        for xa, ya, xb, yb in edges:
            inside ^= ((ya > y) != (yb > y)) & (x < xa + (y - ya) * (xb - xa) / (yb - ya))
        np.testing.assert_allclose(got, inside.reshape(4, 120, 4, 120).mean((1, 3)), atol=0.02)


def test_whole_cells_are_covered_exactly():
    # Many corners on the sides cut the row into uneven strips; a share just below 1 would lose a message.
    steps = np.sort(np.random.default_rng(2).uniform(0, 3000, 50))
    shape = ring((-1, -1), (9001, -1), *[(9001 + k % 2, y) for k, y in enumerate(steps)], (9001, 3001), (-1, 3001))
    assert (row_shares(ring_edges([shape]), np.arange(0, 9001, 1000.0), 1000, 2000) == 1).all()


def test_points_in_polygons_even_odd(spark):
    # Made-up boundary with a hole and points inside, in the hole and outside.
    bounds = spark.createDataFrame([("Donut", "QX", [SQUARE, HOLE])],
                                   "city string, state string, rings array<array<struct<x:double,y:double>>>")
    pts = spark.createDataFrame([(1, 1.0, 1.0), (2, 5.0, 5.0), (3, 11.0, 5.0), (4, 9.0, 9.0)],
                                "pid int, x_m double, y_m double")
    got = sorted(r.pid for r in points_in_polygons(pts, bounds).collect())
    assert got == [1, 4]


def test_areal_overlay_laws(spark, sf001):
    df = S.areal_grid_overlay(spark, sf001)
    per = df.groupBy("location_id").agg(F.max("intensity").alias("m"), F.min("intensity").alias("lo"),
                                        F.max("count").alias("c")).collect()
    # r is the covered share of the cell, so one cell's count is at most the whole quota.
    assert per and all(r.m == pytest.approx(1.0) and r.lo > 0 and r.c <= 1000 for r in per)
    assert df.count() == df.select("location_id", "i", "j").distinct().count()


def test_kernel_surface_laws(spark, sf001):
    df = S.kernel_surface(spark, sf001)
    per = df.groupBy("location_id").agg(F.max("intensity").alias("m"), F.min("intensity").alias("lo")).collect()
    assert per and all(r.m == pytest.approx(1.0) and r.lo > 0 for r in per)


def test_quota_laws(spark, sf001):
    rows = S.allocate_quota(spark, sf001).collect()
    by = {}
    for r in rows:
        by.setdefault(r.location_id, []).append(r)
    for group in by.values():
        total = sum(r.quota for r in group)
        assert 1000 - len(group) < total <= 1000
        ordered = sorted(group, key=lambda r: r.population)
        assert all(a.quota <= b.quota for a, b in zip(ordered, ordered[1:]))


def test_modulated_surface_bounds(spark, sf001):
    df = S.modulate_surface(spark, sf001)
    bad = df.filter((F.col("intensity") < 0) | (F.col("intensity") > 1)
                    | ((F.col("intensity") > 0) & (F.col("intensity") < 0.05)))
    assert df.count() > 0 and bad.count() == 0
    assert df.filter(F.col("count") != F.floor(F.col("intensity") * 1000)).count() == 0


def test_pyramid_totals_agree_across_zooms(spark, sf001):
    from metrotrends.plans import stories

    p = stories.tile_pyramid(spark, sf001)
    per = p.groupBy("d_trend_id", "location_id", "window_start", "zoom").agg(F.sum("total_count").alias("s"))
    spread = per.groupBy("d_trend_id", "location_id", "window_start").agg(F.countDistinct("s").alias("k"),
                                                                          F.count(F.lit(1)).alias("z"))
    assert spread.filter((F.col("k") != 1) | (F.col("z") != 4)).count() == 0


def test_window_counts_sum_to_posts(spark, sf001):
    from metrotrends.operators.series import trend_window_counts
    from metrotrends.plans.posts import clean

    c = clean(spark, sf001)
    rows = trend_window_counts(c).groupBy("d_trend_id", "location_id").agg(F.sum("count").alias("s"))
    posts = c.filter(F.col("d_trend_id") > 0).groupBy("d_trend_id", "location_id").agg(F.count(F.lit(1)).alias("n"))
    j = rows.join(posts, ["d_trend_id", "location_id"], "full")
    assert j.filter(F.col("s").isNull() | F.col("n").isNull() | (F.col("s") != F.col("n"))).count() == 0


def test_windows_of_a_trend_with_a_post_dated_far_ahead(spark):
    from metrotrends.operators.series import trend_window_counts

    # Made-up posts: one trend with a wrong clock, other posts of its key during its life and before it.
    rows = [(1, 7, 3, "A", "2025-01-01 00:01:00"), (2, 7, 3, "A", "9998-12-31 00:00:00"), (3, 0, 3, "A", "2025-01-01 02:00:00"),
            (4, 0, 3, "A", "2024-12-31 23:59:00"), (5, 0, 3, "B", "2025-01-01 03:00:00"), (6, 0, 4, "A", "2025-01-01 03:00:00")]
    posts = spark.createDataFrame(rows, "id long, d_trend_id int, location_id int, topic string, at string").withColumn(
        "ts", F.to_timestamp("at"))
    got = sorted((str(r.w), r["count"]) for r in trend_window_counts(posts).select(F.col("window_start").cast("string").alias("w"), "count").collect())
    assert got == [("2025-01-01 00:00:00", 1), ("2025-01-01 02:00:00", 0), ("9998-12-31 00:00:00", 1)]


def test_nearest_of_many_metros(spark):
    rng = np.random.default_rng(4)
    # Made-up metros: dense in one region, sparse elsewhere, with points at the poles and the date line.
    lat = np.r_[rng.uniform(40, 50, 300), rng.uniform(-90, 90, 60)]
    lon = np.r_[rng.uniform(0, 12, 300), rng.uniform(-180, 180, 60)]
    plat = np.r_[rng.uniform(-90, 90, 500), rng.uniform(38, 52, 500), 90, -90, 0, 0]
    plon = np.r_[rng.uniform(-180, 180, 500), rng.uniform(-2, 14, 500), 0, 180, 180, -180]
    metros = spark.createDataFrame(pd.DataFrame({"location_id": np.arange(1, 361), "lat": lat, "lon": lon}))
    points = spark.createDataFrame(pd.DataFrame({"id": np.arange(len(plat)), "lat": plat, "lon": plon}))
    got = with_location(points, metros, keep_km=True).toPandas().sort_values("id")
    a, b, c, d = (np.radians(x) for x in (plat[:, None], plon[:, None], lat, lon))
    h = np.sin((c - a) / 2) ** 2 + np.cos(a) * np.cos(c) * np.sin((d - b) / 2) ** 2
    km = 2 * 6371 * np.arcsin(np.sqrt(np.minimum(1, h)))
    assert list(got.columns) == ["id", "lat", "lon", "location_id", "km"]
    np.testing.assert_allclose(got["km"], km.min(1), atol=1e-3)
    assert (got["location_id"].to_numpy() == np.where(km.min(1) <= 100, km.argmin(1) + 1, 0)).all()
