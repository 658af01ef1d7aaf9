from metrotrends.operators.posts import late_posts
from metrotrends.plans import posts as P
from oracle import assert_same, duck


def test_clean_posts_match_sql(spark, sf001):
    n = assert_same(P.clean_posts(spark, sf001).drop("embedding"), duck(sf001),
                    P.CLEAN_POSTS_SQL)
    assert n > 0


def test_clean_posts_embeddings(spark, sf001):
    got = P.clean_posts(spark, sf001).select("id", "embedding")
    assert_same(got, duck(sf001), P.CLEAN_POSTS_SQL)


def test_locate_posts(spark, sf001):
    assert_same(P.locate_posts(spark, sf001), duck(sf001), P.LOCATE_POSTS_SQL)


def test_validate_vectors(spark, sf001):
    assert_same(P.validate_vectors(spark, sf001), duck(sf001), P.VALIDATE_VECTORS_SQL)


def test_late_posts(spark, sf001):
    assert_same(P.late_posts(spark, sf001), duck(sf001), P.LATE_POSTS_SQL)


def test_key_activity(spark, sf001):
    df = P.key_activity(spark, sf001)
    assert_same(df, duck(sf001), P.KEY_ACTIVITY_SQL)
    total = df.agg({"posts": "sum"}).first()[0]
    assert total == P.clean_posts(spark, sf001).count()


def test_export_messages(spark, sf001):
    assert_same(P.export_messages_frame(spark, sf001), duck(sf001), P.EXPORT_MESSAGES_SQL)


def test_late_posts_with_sparse_ids(spark):
    # Made-up arrivals: ids lie far apart, every seventh post is an hour behind.
    rows = [(i * 10**12 + 5, 1_700_000_000 + 60 * i - 3600 * (i % 7 == 6)) for i in range(200)]
    clean = spark.createDataFrame(rows, "id long, s long").selectExpr("id", "timestamp_seconds(s) AS ts")
    expected, latest = [], rows[0][1]
    for i, s in rows[1:]:
        if s < latest - 900:
            expected.append((i, latest - s))
        latest = max(latest, s)
    got = late_posts(clean, ranges=5).select("id", "behind_s").orderBy("id").collect()
    assert [tuple(r) for r in got] == expected and expected
