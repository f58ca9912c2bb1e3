"""Invariants and brute-force checks of the learning operators on small rows built here."""

import math
import os
import tracemalloc
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.functions import linalg
from kestrel.operators import clustering, features, models, selection
from kestrel.operators import neighbors as nb
from kestrel.plans import biopsies, flowers
from tests.conftest import data_root


def _points(spark, X, y=None):
    rows = [(i, [float(v) for v in x], None if y is None else float(y[i])) for i, x in enumerate(X)]
    return spark.createDataFrame(rows, "id long, features array<double>, y double")


def _tasks_of_last_step(spark, work) -> int:
    """Runs ``work`` with 40 shuffle partitions; the most tasks of a stage in the last job that it started."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    context, group = spark.sparkContext, str(uuid.uuid4())
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    context.setJobGroup(group, group)
    try:
        work()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    last = max(tracker.getJobIdsForGroup(group))
    return max(tracker.getStageInfo(stage).numTasks for stage in tracker.getJobInfo(last).stageIds)


def test_knn_matches_brute_force_with_ties(spark):
    rng = np.random.default_rng(1)
    # Coarse values so that distances tie often, plus repeated points.
    X = np.round(rng.normal(size=(300, 3)), 1)
    X[:20] = X[0]
    Q = np.round(rng.normal(size=(60, 3)) * 3, 1)
    train, queries = _points(spark, X), _points(spark, Q)
    got = nb.knn_join(queries, train, 4, 3, "id", "id").collect()
    got = sorted((r["query_id"], r["rank"], r["neighbour_id"]) for r in got)
    want = []
    for qi, q in enumerate(Q):
        d = np.round(np.sqrt(((X - q) ** 2).sum(1)), 9)
        order = sorted(range(len(X)), key=lambda j: (d[j], j))[:4]
        want += [(qi, r + 1, j) for r, j in enumerate(order)]
    assert got == sorted(want)


def test_knn_across_blocks_of_space(spark):
    rng = np.random.default_rng(4)
    X = np.round(np.r_[rng.normal(size=(9000, 2)), rng.normal(size=(9000, 2)) * 30 + 100], 1)
    Q = np.round(np.r_[rng.normal(size=(20, 2)) * 60, [[1e5, 0]]], 1)
    part = np.arange(len(X)) % 3 % 2
    train = _points(spark, X).withColumn("part", (F.col("id") % 3 % 2).cast("int"))
    blocks = nb._fit_blocks(train.withColumnRenamed("features", "_tv"), 2, [])[1][None]
    assert len(blocks.block) > 1 and blocks.rows.sum() == len(X)
    queries = _points(spark, Q).withColumn("part", (F.col("id") % 2).cast("int"))
    for name in (None, "part"):
        got = nb.knn_join(queries, train, 5, 2, "id", "id", part=name).collect()
        want = []
        for i, q in enumerate(Q):
            d = np.round(np.sqrt(((X - q) ** 2).sum(1)), 9)
            d[(part != i % 2) & (name is not None)] = np.inf
            want += [(i, r + 1, int(j)) for r, j in enumerate(np.lexsort((np.arange(len(X)), d))[:5])]
        assert sorted((r["query_id"], r["rank"], r["neighbour_id"]) for r in got) == want


def test_knn_within_parts(spark):
    X = np.arange(20, dtype=float).reshape(-1, 1)
    train = _points(spark, X).withColumn("part", (F.col("id") % 2).cast("int"))
    q = _points(spark, np.array([[4.2]])).withColumn("part", F.lit(1))
    got = [r["neighbour_id"] for r in nb.knn_join(q, train, 2, 1, "id", "id", part="part").orderBy("rank").collect()]
    assert got == [5, 3]


def test_ridge_and_least_squares_match_numpy(spark):
    rng = np.random.default_rng(0)
    X = rng.normal(size=(200, 4))
    y = X @ np.array([1.0, -2.0, 0.5, 0.0]) + 3 + rng.normal(size=200) * 0.1
    m = linalg.moments(_points(spark, X, y), "features", 4, "y")[()]
    w, b = linalg.ridge_solve(m, 0.0)
    A = np.c_[X, np.ones(200)]
    ref = np.linalg.lstsq(A, y, rcond=None)[0]
    assert np.allclose(w, ref[:4]) and abs(b - ref[4]) < 1e-9
    w1, b1 = linalg.ridge_solve(m, 1.0)
    Xc, yc = X - X.mean(0), y - y.mean()
    ref1 = np.linalg.solve(Xc.T @ Xc + np.eye(4), Xc.T @ yc)
    assert np.allclose(w1, ref1) and abs(b1 - (y.mean() - X.mean(0) @ ref1)) < 1e-9
    r2 = linalg.r2_from_moments(m, w, b)
    pred = A @ ref
    assert abs(r2 - (1 - ((y - pred) ** 2).sum() / ((y - y.mean()) ** 2).sum())) < 1e-9


def test_cross_validation_uses_training_folds_only(spark):
    rng = np.random.default_rng(2)
    X = rng.normal(size=(100, 2)) * [1, 10]
    y = X @ np.array([2.0, 0.1]) + rng.normal(size=100)
    folds = np.arange(100) % 5
    df = _points(spark, X, y).withColumn("fold", (F.col("id") % 5).cast("int")).withColumnRenamed("y", "price")
    per = {k[0]: m for k, m in linalg.moments(df, "features", 2, "price", ["fold"]).items()}
    from kestrel.operators.linear import cv_ridge_r2

    for f in range(5):
        tr, te = folds != f, folds == f
        mu, sd = X[tr].mean(0), X[tr].std(0)
        Z, Zt = (X[tr] - mu) / sd, (X[te] - mu) / sd
        Zc = Z - Z.mean(0)
        w = np.linalg.solve(Zc.T @ Zc + np.eye(2), Zc.T @ (y[tr] - y[tr].mean()))
        b = y[tr].mean() - Z.mean(0) @ w
        p = Zt @ w + b
        ref = 1 - ((y[te] - p) ** 2).sum() / ((y[te] - y[te].mean()) ** 2).sum()
        assert abs(cv_ridge_r2(per, f, 1.0, standardize=True) - ref) < 1e-9


def test_dbscan_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    X = np.round(np.r_[rng.normal(0, 0.3, (40, 2)), rng.normal(3, 0.3, (30, 2)), rng.uniform(-2, 5, (15, 2))], 1)
    df = _points(spark, X).select(F.col("id").alias("flower_id"), "features")
    got = {r["flower_id"]: (r["cluster"], r["is_core"]) for r in clustering.dbscan(df, "flower_id", 0.25 + 1e-9, 5).collect()}
    d2 = ((X[:, None, :] - X[None, :, :]) ** 2).sum(-1)
    nbr = d2 <= 0.25 + 1e-9
    core = nbr.sum(1) >= 5
    label = np.where(core, np.arange(len(X)), -1)
    changed = True
    while changed:
        changed = False
        for i in np.where(core)[0]:
            m = label[nbr[i] & core].min()
            if m < label[i]:
                label[i], changed = m, True
    for i in range(len(X)):
        if not core[i]:
            cl = label[nbr[i] & core]
            label[i] = cl.min() if len(cl) else -1
    assert got == {i: (int(label[i]), bool(core[i])) for i in range(len(X))}


def test_dbscan_joins_a_long_chain(spark):
    # The smallest id lies at one end and all others fall towards the far end.
    rows = [(0, [0.0, 0.0])] + [(300 - i, [float(i), 0.0]) for i in range(1, 300)] + [(900, [900.0, 0.0])]
    df = spark.createDataFrame(rows, "flower_id bigint, features array<double>")
    got = {r["flower_id"]: r["cluster"] for r in clustering.dbscan(df, "flower_id", 1.0, 2).collect()}
    assert got == {i: 0 for i in range(300)} | {900: -1}


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(4)
    v = np.r_[rng.lognormal(size=997), [0.0, 0.0, 0.0]]
    long = spark.createDataFrame([(0, float(x)) for x in v], "pos int, x double")
    q = features.exact_quantiles(long, [0.25, 0.5, 0.75])
    for p in (0.25, 0.5, 0.75):
        assert abs(q[(0, p)] - np.quantile(v, p)) < 1e-12


def test_lloyd_converges_and_logistic_optimum(spark):
    X = np.array([[0.0], [0.1], [5.0], [5.2], [9.9], [10.0]])
    run = clustering.lloyd(_points(spark, X), "features", 1, [[0.0], [5.0], [10.0]])
    assert run.converged and np.allclose(sorted(c[0] for c in run.centres), [0.05, 5.1, 9.95])
    rng = np.random.default_rng(6)
    Z = rng.normal(size=(200, 2))
    s = np.where(Z @ [1.5, -1] + rng.normal(size=200) > 0, 1, 0)
    df = _points(spark, Z).withColumn("diagnosis", F.lit(0))
    df = df.join(spark.createDataFrame([(i, int(v)) for i, v in enumerate(s)], "id long, lab int"), "id")
    w, b = models.logistic(df.drop("diagnosis").withColumnRenamed("lab", "diagnosis"), "features", "diagnosis", 1.0)
    sign = 2 * s - 1
    margin = Z @ w + b
    grad_w = w - (sign / (1 + np.exp(sign * margin))) @ Z
    grad_b = -(sign / (1 + np.exp(sign * margin))).sum()
    assert np.abs(grad_w).max() < 1e-3 and abs(grad_b) < 1e-3


def test_folds_disjoint_complete_and_groups_whole(spark):
    df = spark.createDataFrame([(i, i % 4) for i in range(103)], "id long, g int")
    k = selection.kfold(df, "id", 5, 0).collect()
    sizes = sorted(np.bincount([r["fold"] for r in k]).tolist())
    assert len(k) == 103 and sizes == [20, 20, 21, 21, 21]
    groups = spark.createDataFrame([(i, g) for i, g in enumerate([0, 0, 0, 1, 1, 1, 1, 2, 2, 3, 3, 3])], "face_id long, person_id long")
    folds = {r["person_id"]: r["fold"] for r in selection.group_folds(groups, "person_id", 3).collect()}
    assert folds == {1: 0, 0: 1, 3: 2, 2: 1}


def test_rows_meet_their_positions_without_a_broadcast(spark):
    # Both sides look small here, as arrays and copied rows do in estimates of large tables.
    rows = spark.range(100).withColumn("features", F.array_repeat(F.lit(1.0), 1000))
    for df in (selection.kfold(rows, "id", 5), selection.shuffle_splits(rows, "id")):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_deterministic_after_repartition(spark):
    d = os.path.join(data_root(), "sf0.001")
    a = sorted(tuple(r) for r in flowers.train_test_split(spark, d).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(tuple(r) for r in flowers.train_test_split(spark, d).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_pca_scores_uncorrelated(spark):
    d = os.path.join(data_root(), "sf0.01")
    s = biopsies.pca_whiten(spark, d).toPandas()
    assert abs(s.pc1.mean()) < 1e-9 and abs(s.pc1.var(ddof=1) - 1) < 1e-9 and abs(np.corrcoef(s.pc1, s.pc2)[0, 1]) < 1e-9


def test_tree_importances_sum_to_one(spark):
    d = os.path.join(data_root(), "sf0.01")
    imp = [r["importance"] for r in flowers.tree_importances(spark, d).collect()]
    assert abs(sum(imp) - 1) < 1e-9 and all(0 <= v <= 1 for v in imp)


def _greedy_ward(X, cuts):
    """Labels per cut by always merging the cheapest pair of clusters, named by their smallest row."""
    groups, out = [[i] for i in range(len(X))], {}
    while groups:
        if len(groups) <= cuts:
            out[len(groups)] = {i: min(g) for g in groups for i in g}
        if len(groups) == 1:
            return out
        cost = lambda a, b: len(a) * len(b) / (len(a) + len(b)) * ((X[a].mean(0) - X[b].mean(0)) ** 2).sum()
        _, i, j = min((cost(a, b), i, j) for i, a in enumerate(groups) for j, b in enumerate(groups) if i < j)
        groups[i] += groups.pop(j)


@pytest.mark.parametrize("finish", [10, 2000])
def test_ward_cuts_match_greedy_merging(spark, finish):
    rng = np.random.default_rng(8)
    # Two far rows merge early at a cost above most others; some rows repeat.
    X = np.r_[rng.normal(0, 1, (30, 2)), rng.normal(4, 1, (20, 2)), [[40.0, 0.0], [47.0, 0.0]]]
    X[:3] = X[0]
    got = clustering.ward_cuts(_points(spark, X), "id", 2, 5, finish).collect()
    want = _greedy_ward(X, 5)
    assert {(r["n_clusters"], r["id"], r["cluster"]) for r in got} == {(c, i, g) for c, own in want.items() for i, g in own.items()}
    assert len(got) == 5 * len(X)


def test_ward_cuts_of_few_or_no_rows(spark):
    points = _points(spark, [[1.0], [1.0], [5.0]])
    got = sorted(tuple(r) for r in clustering.ward_cuts(points, "id", 1, 4).collect())
    assert got == [(1, 0, 0), (1, 1, 0), (1, 2, 0), (2, 0, 0), (2, 1, 0), (2, 2, 2)]
    assert clustering.ward_cuts(points.limit(0), "id", 1, 4).count() == 0


def test_ward_merging_holds_few_costs_at_once():
    n = 3000
    points = np.random.default_rng(5).normal(size=(n, 4))
    tracemalloc.start()
    merges, left, *_ = clustering._merge_clusters(np.arange(n), points, np.ones(n), np.zeros(n))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(merges) == n - 1 and left.tolist() == [0]
    # A table of the costs of all pairs is larger.
    assert peak < n * n * 8


def test_ward_query_labels_every_flower(spark):
    d = os.path.join(data_root(), "sf0.001")
    out = flowers.ward_clusters(spark, d).toPandas()
    n = out[out.n_clusters == 1].shape[0]
    assert set(out.n_clusters) == {1, 2, 3}
    assert all(out[out.n_clusters == c].shape[0] == n for c in (1, 2, 3))
    assert (out.groupby(["n_clusters", "cluster"]).size() == out.groupby(["n_clusters", "cluster"]).cluster_size.first()).all()


def test_neighbours_of_rows_far_outside_the_training_data(spark):
    line = [(i, [i / 10]) for i in range(10)]
    same = [(i, [3.0]) for i in range(10)]
    for train, far in ((line, [50.0]), (line, [-50.0]), (same, [9.0]), (line[:2], [7.0])):
        got = nb.knn_join(
            spark.createDataFrame([(1, far)], "q long, features array<double>"),
            spark.createDataFrame(train, "t long, features array<double>"), 3, 1, "q", "t",
        ).orderBy("rank").collect()
        want = sorted((round(abs(x[0] - far[0]), 9), i) for i, x in train)[:3]
        assert [(r["distance"], r["neighbour_id"]) for r in got] == want


def test_linear_svm_is_within_a_thousandth_of_the_minimum(spark):
    """For one feature, every slope of a fine grid is tried with its best intercept, which puts a row on the margin."""
    rng = np.random.default_rng(11)
    x = rng.standard_normal(60)
    s = np.where(x + 0.7 * rng.standard_normal(60) > 0.2, 1.0, -1.0)
    strengths = (0.01, 1.0, 100.0)
    slopes = np.linspace(-1, 6, 3001)[:, None, None]
    edges = s[None, :, None] - slopes * x[None, :, None]
    loss = np.concatenate([np.maximum(0, 1 - s * (part * x + e)).sum(axis=2) for part, e in zip(np.split(slopes, 3001), np.split(edges, 3001))])
    fits = models.linear_svms(_points(spark, x[:, None], (s > 0).astype(float)), "features", "y", strengths)
    for C, (w, b) in zip(strengths, fits):
        value = 0.5 * w @ w + C * np.maximum(0, 1 - s * (x * w[0] + b)).sum()
        assert value <= 1.001 * (0.5 * slopes[:, 0, 0] ** 2 + C * loss.min(axis=1)).min()


def _exact_margins(K, s, C):
    """Margins of the kernel SVM on its own rows, by optimising the worst pair of dual weights at a time."""
    a, slope = np.zeros(len(s)), -np.ones(len(s))
    while True:
        score = -s * slope
        up, down = np.where(s > 0, a < C, a > 0), np.where(s > 0, a > 0, a < C)
        i, j = np.where(up, score, -np.inf).argmax(), np.where(down, score, np.inf).argmin()
        if score[i] - score[j] < 1e-6:
            return K @ (a * s) + (score[i] + score[j]) / 2
        step = (score[i] - score[j]) / (K[i, i] + K[j, j] - 2 * K[i, j])
        step = min(step, C - a[i] if s[i] > 0 else a[i], a[j] if s[j] > 0 else C - a[j])
        a[i], a[j] = a[i] + s[i] * step, a[j] - s[j] * step
        slope += s * (K[:, i] - K[:, j]) * step


def test_kernel_svm_has_the_margins_of_an_exact_solver(spark):
    rng = np.random.default_rng(12)
    X = rng.normal(size=(50, 2))
    s = np.where((X**2).sum(1) + 0.3 * rng.normal(size=50) > 1.2, 1.0, -1.0)
    held = np.arange(50) % 5
    df = _points(spark, X, (s > 0).astype(float)).withColumn("fold", (F.col("id") % 5).cast("int"))
    mapped = models.kernel_features(df, "features", X, 0.5)
    fits = models.linear_svms(mapped, "features", "y", [0.5, 5.0], gap=1e-6, fold="fold", held_out=[None, 3])
    Z = np.array([r["features"] for r in mapped.orderBy("id").collect()])
    K = np.exp(-0.5 * ((X[:, None] - X[None]) ** 2).sum(-1))
    assert np.allclose(Z @ Z.T, K, atol=1e-6)
    cases = [(C, own) for C in (0.5, 5.0) for own in (held >= 0, held != 3)]
    for (w, b), (C, own) in zip(fits, cases, strict=True):
        assert np.abs(Z[own] @ w + b - _exact_margins(K[np.ix_(own, own)], s[own], C)).max() < 0.05


def test_a_step_of_k_means_sends_few_sums(spark):
    X = np.random.default_rng(21).normal(size=(300, 5))
    df = _points(spark, X)
    assert _tasks_of_last_step(spark, lambda: clustering.lloyd(df, "features", 5, X[:3].tolist())) <= 8


def test_a_step_of_the_svm_reads_few_partitions(spark):
    X = np.random.default_rng(22).normal(size=(200, 3))
    df = _points(spark, X, (X[:, 0] > 0.1).astype(float)).repartition(40).persist()
    assert _tasks_of_last_step(spark, lambda: models.linear_svms(df, "features", "y", [1.0])) <= 8
