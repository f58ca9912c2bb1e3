"""Nearest neighbours against brute force."""

import numpy as np

from kestrel.llm.neighbours import nearest


def test_recall_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(5)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.standard_normal((1500, 24)))]
    rows += [(2000 + i, rows[0][1]) for i in range(30)]
    rows += [(3000, None), (3001, [0.0] * 24), (3002, [None] * 24), (3003, [float("nan")] * 24), (3004, [1.0])]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = nearest(df, df.where("vec_id % 50 = 0")).toPandas()
    ids, x = np.array([r[0] for r in rows[:1530]]), np.array([r[1] for r in rows[:1530]])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    hits = total = 0
    for query in ids[ids % 50 == 0]:
        score = np.round(x @ x[ids == query][0], 12)
        best = [i for i in np.lexsort((ids, -score)) if ids[i] != query][:5]
        mine = got[got.query_id == query].sort_values("rank")
        hits += len(set(ids[best]) & set(mine.vec_id))
        total += 5
        assert mine["rank"].tolist() == list(range(1, 6))
    assert hits / total >= 0.9
    assert got[got.query_id == 0].sort_values("rank").vec_id.tolist() == [2000, 2001, 2002, 2003, 2004]
    assert not got.query_id.isin([3000]).any()


def test_small_tables_are_searched_whole(spark):
    x = np.random.default_rng(8).standard_normal((150, 64))
    # Three vectors of another length form a block of their own.
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000 + i, [1.0, float(i)]) for i in range(3)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = nearest(df, df).toPandas().sort_values(["query_id", "rank"]).groupby("query_id").vec_id.agg(list)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    score = x @ x.T - 9 * np.eye(len(x))
    assert [got[i] for i in range(150)] == np.argsort(-score, axis=1)[:, :5].tolist()
    assert got[1000] == [1001, 1002] and got[1002] == [1001, 1000]
