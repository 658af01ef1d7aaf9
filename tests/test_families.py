import pytest
from metrotrends.plans import stories as ST
from oracle import assert_same, duck


@pytest.mark.parametrize("fn,sql", [
    (ST.trending_stories_by_window, ST.TRENDING_STORIES_BY_WINDOW_SQL),
    (ST.cluster_composition, ST.CLUSTER_COMPOSITION_SQL),
    (ST.planted_story_recovery, ST.PLANTED_STORY_RECOVERY_SQL),
    (ST.dbscan_by_key, ST.DBSCAN_BY_KEY_SQL),
    (ST.recluster_selected_posts, ST.RECLUSTER_SELECTED_POSTS_SQL),
], ids=["trending_stories_by_window", "cluster_composition", "planted_story_recovery", "dbscan_by_key",
        "recluster_selected_posts"])
def test_clustering_matches_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), duck(sf001), sql)
