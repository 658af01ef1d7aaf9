import math

import numpy as np
from pyspark.sql import functions as F

from metrotrends.functions import geo
from metrotrends.plans import posts as P
from metrotrends.plans import stories


def test_cells_and_tiles_of_two_metro_centres(spark):
    df = spark.createDataFrame([(16, 40.7128, -74.0060), (3, 37.7749, -122.4194)], "m int, lat double, lon double")
    cols = [geo.snap_cell(F.col("lat")).alias("clat"), geo.snap_cell(F.col("lon")).alias("clon")]
    for z in (3, 6, 9, 12):
        cols.append(F.concat_ws("_", geo.tile_x(geo.snap_cell(F.col("lon")), F.lit(z)),
                                geo.tile_y(geo.snap_cell(F.col("lat")), F.lit(z))).alias(f"z{z}"))
    got = {r.m: r for r in df.select("m", *cols).collect()}
    assert (got[16].clat, got[16].clon) == (40.7117, -74.009)
    assert [got[16][f"z{z}"] for z in (3, 6, 9, 12)] == ["2_3", "18_24", "150_192", "1205_1540"]
    assert (got[3].clat, got[3].clon) == (37.7748, -122.4234)
    assert [got[3][f"z{z}"] for z in (3, 6, 9, 12)] == ["1_3", "10_24", "81_197", "655_1583"]


def test_haversine_between_two_centres(spark):
    df = spark.createDataFrame([(39.2904, -76.6122, 38.9072, -77.0369)], "a double, b double, c double, d double")
    km = df.select(geo.haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0]
    assert math.isclose(km, 56.2026, abs_tol=1e-3)


def test_negative_halves_round_up(spark):
    df = spark.createDataFrame([(-0.5,), (0.5,), (-1.5,)], "v double")
    assert [r[0] for r in df.select(geo.round_half_up(F.col("v"))).collect()] == [0, 1, -1]


def test_stratified_split_sizes(spark, sf001):
    df = stories.stratified_post_split(spark, sf001)
    counts = {r.d_trend_id: (r.n, r.t) for r in df.groupBy("d_trend_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("split") == "train").alias("t")).collect()}
    assert all(t == n // 2 for n, t in counts.values())
    again = stories.stratified_post_split(spark, sf001)
    assert sorted(df.collect()) == sorted(again.collect())
    assert df.count() == P.clean_posts(spark, sf001).count()


def test_normalised_text_laws(spark):
    # Made-up post texts with accents, tabs, capitals and punctuation.
    rows = [(1, "Héllo   WORLD!! The AI in the UK,\tis   great"), (2, "hello world the ai in the uk is great"),
            (3, "a an to of"), (4, "Café — naïve résumé ML/UX")]
    df = spark.createDataFrame(rows, "id long, text string")
    from metrotrends.functions.text import english_stop_words
    from metrotrends.operators.posts import normalized_text

    got = {r.id: r.processed_text for r in normalized_text(df, english_stop_words(spark)).collect()}
    assert got[1] == "héllo world ai uk great"
    assert got[2] == "hello world ai uk great"
    assert got[3] == ""
    assert got[4] == "café naïve résumé mlux"
    for t in got.values():
        assert t == t.lower() and "  " not in t and t == t.strip()
