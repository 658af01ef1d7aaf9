import pytest

from metrotrends.plans import catalog as C
from oracle import assert_same, duck

CASES = [
    ("build_catalog", C.BUILD_CATALOG_SQL),
    ("topic_counts", C.TOPIC_COUNTS_SQL),
    ("trends_by_location", C.TRENDS_BY_LOCATION_SQL),
    ("trends_by_region", C.TRENDS_BY_REGION_SQL),
    ("default_trend", C.DEFAULT_TREND_SQL),
    ("trend_volume", C.TREND_VOLUME_SQL),
    ("tile_index", C.TILE_INDEX_SQL),
    ("viewport_tiles", C.VIEWPORT_TILES_SQL),
    ("metro_topic_summary", C.METRO_TOPIC_SUMMARY_SQL),
    ("filter_trends", C.FILTER_TRENDS_SQL),
    ("ordered_series", C.ORDERED_SERIES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_catalog_queries_match_sql(spark, sf001, name, sql):
    df = getattr(C, name)(spark, sf001)
    assert_same(df, duck(sf001), sql)


def test_zoom_totals_agree(spark, sf001):
    from pyspark.sql import functions as F

    from metrotrends.operators.tiles import latest_tiles
    from metrotrends.sources import tables

    lt = latest_tiles(tables.tile_stats(spark, sf001))
    per = lt.groupBy("trend_id", "window_start", "zoom").agg(F.sum("total_count").alias("s"))
    spread = per.groupBy("trend_id", "window_start").agg(F.countDistinct("s").alias("k"))
    assert spread.filter(F.col("k") > 1).count() == 0


def test_catalog_json_entries(spark, sf001):
    import json

    rows = {r.trend_id: json.loads(r.entry) for r in C.export_catalog_json(spark, sf001).collect()}
    cat = {r.trend_id: r for r in C.build_catalog(spark, sf001).collect()}
    assert rows.keys() == cat.keys()
    for tid, e in rows.items():
        assert e["id"] == tid
        assert e["timeseries_url"] == e["tile_dir"] + "/timeseries.json"
        assert e["tile_dir"].endswith("__" + tid)
        assert [loc["locationId"] for loc in e["locations"]] == list(cat[tid].location_ids)
        assert e["timeseries_points"] == sorted(e["timeseries_points"])
