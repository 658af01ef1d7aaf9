"""Similar vectors against all pairs, with groups that are counted and groups that are compared."""

import numpy as np
import pytest

from metrotrends.llm.similar_vectors import group_similar


def by_hand(rows, least=0.95):
    good = [i for i, (_, v) in enumerate(rows) if v and len(v) == 32 and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    x = np.array([rows[i][1] for i in good])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= least
    label = np.array([rows[i][0] for i in good])
    while True:
        new = np.where(near, label[None, :], 2**60).min(1)
        if (new == label).all():
            break
        label = new
    found = {i: (int(near[k].sum()) - 1, int(label[k])) for k, i in enumerate(good)}
    return sorted((v, *found.get(i, (0, v)), found.get(i, (0, v))[1] == v) for i, (v, _) in enumerate(rows))


@pytest.mark.parametrize("list_rows,block_rows", [(2000, 8192), (100, 60)])
def test_groups_equal_all_pairs(spark, list_rows, block_rows):
    rng = np.random.default_rng(5)
    plain = rng.normal(size=(700, 32))
    wide = plain[0] + rng.normal(size=(300, 32)) * 0.22  # a large group, in part beyond half the linking distance
    tight = plain[1] + rng.normal(size=(200, 32)) * 0.05
    small = np.repeat(plain[2:60], 2, axis=0) + rng.normal(size=(116, 32)) * 0.1
    vectors = np.concatenate([plain, wide, tight, small, np.repeat(plain[60:61] * 3, 40, axis=0)])
    rows = [(int(i), v.tolist()) for i, v in zip(rng.permutation(len(vectors)), vectors)]
    rows += [(5000, None), (5001, []), (5002, [0.0] * 32), (5003, [1.0] * 31 + [None]), (5004, [1.0] * 31 + [float("nan")]),
             (5005, [float("inf")] * 32), (5006, [1.0] * 16), (5007, [1e300] * 32), (5008, [1e-300] * 32)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 as node", "2 as list")
    got = sorted(map(tuple, group_similar(frame, list_rows=list_rows, block_rows=block_rows).collect()))
    rows[-2:] = [(5007, [1.0] * 32), (5008, [1.0] * 32)]
    assert got == by_hand(rows)


def test_recall_over_given_embeddings(spark, sf001):
    """Short lists, so that many pairs lie in different ones."""
    table = spark.read.parquet(f"{sf001}/embeddings.parquet")
    x = np.array(table.orderBy("vec_id").toPandas()["embedding"].tolist(), np.float64)
    rng = np.random.default_rng(2)
    twins = x + rng.normal(size=x.shape) * 0.035  # cosines of about 0.96
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([x, twins]))]
    got = group_similar(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), list_rows=20).toPandas()
    y = np.concatenate([x, twins])
    y /= np.linalg.norm(y, axis=1, keepdims=True)
    links = (y @ y.T >= 0.95).sum() - len(y)
    assert links > len(x)
    assert 0.98 * links <= got.n_links.sum() <= links


def test_tables_without_vectors(spark):
    assert group_similar(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    rows = group_similar(spark.createDataFrame([(1, None), (2, [0.0, 0.0])], "vec_id long, embedding array<float>")).collect()
    assert sorted(map(tuple, rows)) == [(1, 0, 1, True), (2, 0, 2, True)]
