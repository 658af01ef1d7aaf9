import time

import numpy as np
import xxhash
from metrotrends.operators.naming import name_with
from metrotrends.plans import stories


def test_namer_cleanup_and_fallback(spark):
    # Made-up keywords and samples of three trends.
    df = spark.createDataFrame([
        (1, ["quake", "coast", "damage", "alert"], ["a", "b"]),
        (2, ["goal", "final"], ["c"]),
        (3, [], []),
    ], "k int, keywords array<string>, samples array<string>")

    def namer(keywords, samples):
        if keywords and keywords[0] == "goal":
            raise RuntimeError("service down")
        return ' "Coast, Quake." ' if keywords else ""

    got = {r.k: r.name for r in name_with(df, ["k"], namer).collect()}
    assert got == {1: "Coast Quake", 2: "goal_final", 3: ""}


def test_split_half_matches_are_cross_half(spark, sf001):
    df = stories.split_half_consistency(spark, sf001)
    rows = df.collect()
    assert rows and all((r.cosine is None) == (not r.matched) for r in rows)
    assert all(r.cosine > 0.8 for r in rows if r.matched)


def test_command_line_finds_jobs():
    from metrotrends.__main__ import find_job
    from metrotrends.plans import catalog

    assert find_job("build_catalog") is catalog.build_catalog
