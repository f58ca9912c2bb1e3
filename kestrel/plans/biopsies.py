"""Queries over biopsy measurements (``biopsies``): scaling, splits, diagnosis models, PCA."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import clustering, decomposition, metrics, models, selection
from kestrel.operators import features as feat
from kestrel.operators import neighbors as nb
from kestrel.session import adaptive_off, work_dir
from kestrel.sources.tables import BIOPSY_DIM, biopsies

_OUT = ["biopsy_id", "features", "diagnosis"]


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature standardised to mean 0 and population deviation 1."""
    return feat.standard_scale(biopsies(spark, data_dir)).select(*_OUT)


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature centred on its exact median and divided by its interquartile range."""
    return feat.robust_scale(biopsies(spark, data_dir), BIOPSY_DIM).select(*_OUT)


def robust_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based quartiles of every feature, for robust scaling at large scale."""
    return feat.approx_quartiles(biopsies(spark, data_dir))


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature mapped onto [0, 1]."""
    return feat.minmax_scale(biopsies(spark, data_dir)).select(*_OUT)


def l2_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row scaled to unit Euclidean length."""
    return feat.l2_normalize(biopsies(spark, data_dir)).select(*_OUT)


def nonnegative_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature divided by its deviation, then all shifted by one global minimum."""
    return feat.nonnegative_scale(biopsies(spark, data_dir)).select(*_OUT)


def split_biopsies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct biopsies with a per-diagnosis quarter ``split`` (seed 66)."""
    return selection.split_test_train(biopsies(spark, data_dir), "biopsy_id", seed=66, group=["diagnosis"])


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """(biopsy_id, diagnosis, split) keeping each diagnosis' share."""
    return split_biopsies(spark, data_dir).select("biopsy_id", "diagnosis", "split")


def stratified_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """(biopsy_id, diagnosis, fold): five folds with an equal share of each diagnosis."""
    return selection.kfold(biopsies(spark, data_dir), "biopsy_id", 5, 0, group=["diagnosis"]).select(
        "biopsy_id", "diagnosis", "fold"
    )


_DISTINCT = "(SELECT DISTINCT * FROM biopsies)"
_LONG = f"(SELECT b.biopsy_id, b.diagnosis, u.pos - 1 AS pos, u.x FROM {_DISTINCT} b, unnest(b.features) WITH ORDINALITY AS u(x, pos))"


def _scaled_sql(expr: str, stats: str) -> str:
    return f"""
WITH l AS {_LONG},
s AS (SELECT pos, {stats} FROM l GROUP BY pos),
z AS (SELECT l.biopsy_id, l.diagnosis, l.pos, {expr} AS v FROM l JOIN s USING (pos))
SELECT biopsy_id, list(v ORDER BY pos) AS features, diagnosis FROM z GROUP BY biopsy_id, diagnosis
"""


STANDARD_SCALE_SQL = _scaled_sql(
    "(l.x - s.m) / CASE WHEN s.sd = 0 THEN 1 ELSE s.sd END", "avg(x) AS m, stddev_pop(x) AS sd"
)
MINMAX_SCALE_SQL = _scaled_sql(
    "(l.x - s.lo) / CASE WHEN s.hi = s.lo THEN 1 ELSE s.hi - s.lo END", "min(x) AS lo, max(x) AS hi"
)
ROBUST_SCALE_SQL = _scaled_sql(
    "(l.x - s.med) / CASE WHEN s.q3 = s.q1 THEN 1 ELSE s.q3 - s.q1 END",
    "quantile_cont(x, 0.5) AS med, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3",
)
L2_NORMALIZE_SQL = _scaled_sql("CASE WHEN s.nrm > 0 THEN l.x / s.nrm ELSE l.x END", "1 AS one").replace(
    "s AS (SELECT pos, 1 AS one FROM l GROUP BY pos),\nz AS (SELECT l.biopsy_id, l.diagnosis, l.pos, CASE WHEN s.nrm > 0 THEN l.x / s.nrm ELSE l.x END AS v FROM l JOIN s USING (pos))",
    "s AS (SELECT biopsy_id, sqrt(sum(x * x)) AS nrm FROM l GROUP BY biopsy_id),\nz AS (SELECT l.biopsy_id, l.diagnosis, l.pos, CASE WHEN s.nrm > 0 THEN l.x / s.nrm ELSE l.x END AS v FROM l JOIN s USING (biopsy_id))",
)
NONNEGATIVE_SCALE_SQL = f"""
WITH l AS {_LONG},
s AS (SELECT pos, stddev_pop(x) AS sd FROM l GROUP BY pos),
d AS (SELECT l.biopsy_id, l.diagnosis, l.pos, l.x / CASE WHEN s.sd = 0 THEN 1 ELSE s.sd END AS v FROM l JOIN s USING (pos)),
m AS (SELECT min(v) AS m FROM d)
SELECT biopsy_id, list(v - m ORDER BY pos) AS features, diagnosis FROM d, m GROUP BY biopsy_id, diagnosis
"""

BIOPSY_SPLIT_SQL = f"""
WITH b AS {_DISTINCT},
r AS (SELECT biopsy_id, diagnosis,
             row_number() OVER (PARTITION BY diagnosis ORDER BY md5('66:' || biopsy_id::VARCHAR), biopsy_id) - 1 AS rk,
             count(*) OVER (PARTITION BY diagnosis) AS n FROM b)
SELECT biopsy_id, diagnosis, CASE WHEN rk < ceil(n / 4) THEN 'test' ELSE 'train' END AS split FROM r
"""

STRATIFIED_KFOLD_SQL = f"""
WITH b AS {_DISTINCT},
r AS (SELECT biopsy_id, diagnosis,
             row_number() OVER (PARTITION BY diagnosis ORDER BY md5('0:' || biopsy_id::VARCHAR), biopsy_id) - 1 AS rk,
             count(*) OVER (PARTITION BY diagnosis) AS n FROM b),
q AS (SELECT *, n // 5 AS q, n % 5 AS rm FROM r)
SELECT biopsy_id, diagnosis,
       CAST(CASE WHEN rk < rm * (q + 1) THEN rk // (q + 1) ELSE rm + (rk - rm * (q + 1)) // greatest(q, 1) END AS INTEGER) AS fold
FROM q
"""


def _standardised_parts(spark: SparkSession, data_dir: str):
    """(train, test) with features standardised by the training rows' means and deviations."""
    df = split_biopsies(spark, data_dir).persist()
    train = df.where(F.col("split") == "train")
    st = feat._stats_arrays(train, "features")
    sd = np.where(st["sd"] == 0, 1.0, st["sd"])
    scaled = feat.apply_affine(df, st["mean"], sd)
    return scaled.where(F.col("split") == "train"), scaled.where(F.col("split") == "test")


def _logistic(spark: SparkSession, data_dir: str):
    train, test = _standardised_parts(spark, data_dir)
    w, b = models.logistic(train, "features", "diagnosis", C=1.0)
    return w, b, models.margins(test, "features", w, b)


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin, probability and class for test biopsies; the fitted model is written as a table."""
    w, b, scored = _logistic(spark, data_dir)
    out = work_dir(spark, "logistic_fit")
    spark.createDataFrame([(w.tolist(), b)], "weights array<double>, intercept double").write.parquet(f"{out}/model")
    return scored.select("biopsy_id", "margin", "probability", "predicted")


def threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the logistic model at margin thresholds 0 and -0.8 and probability 0.5."""
    _, _, scored = _logistic(spark, data_dir)
    rules = [("margin", "margin", 0.0), ("margin", "margin", -0.8), ("probability", "probability", 0.5)]
    return metrics.threshold_counts(scored, "diagnosis", rules)


def confusion_counts_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """(actual, predicted, n) for the logistic model on the test biopsies."""
    return metrics.confusion(_logistic(spark, data_dir)[2], "diagnosis", "predicted")


def linear_svm_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVM weights and intercept for C = 0.01, 1 and 100 on standardised training rows."""
    train, _ = _standardised_parts(spark, data_dir)
    fits = models.linear_svms(train, "features", "diagnosis", SVM_C)
    rows = [(C, w.tolist(), b) for C, (w, b) in zip(SVM_C, fits)]
    return spark.createDataFrame(rows, "C double, weights array<double>, intercept double")


def _knn_parts(spark: SparkSession, data_dir: str):
    df = split_biopsies(spark, data_dir).persist()
    return df.where(F.col("split") == "test"), df.where(F.col("split") == "train")


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(actual, predicted, n) for the three-neighbour classifier on the test biopsies."""
    test, train = _knn_parts(spark, data_dir)
    neigh = nb.knn_join(test, train, 3, BIOPSY_DIM, "biopsy_id", "biopsy_id", carry=["diagnosis"])
    pred = nb.vote(neigh, "diagnosis", 3)
    actual = test.select(F.col("biopsy_id").alias("query_id"), F.col("diagnosis").alias("actual"))
    return metrics.confusion(pred.join(actual, "query_id"), "actual", "predicted")


def _curve(neigh: DataFrame, truth: DataFrame, max_k: int) -> DataFrame:
    votes = nb.cumulative_binary_votes(neigh, "diagnosis", max_k)
    return votes.join(truth, "query_id").groupBy("k").agg(
        F.avg((F.col("predicted") == F.col("actual")).cast("double")).alias("acc")
    )


def knn_validation_curve(spark: SparkSession, data_dir: str, max_k: int = 10) -> DataFrame:
    """Training (self included) and test accuracy of k-NN diagnosis for k = 1..10."""
    test, train = _knn_parts(spark, data_dir)
    truth_tr = train.select(F.col("biopsy_id").alias("query_id"), F.col("diagnosis").alias("actual"))
    truth_te = test.select(F.col("biopsy_id").alias("query_id"), F.col("diagnosis").alias("actual"))
    n_tr = nb.knn_join(train, train, max_k, BIOPSY_DIM, "biopsy_id", "biopsy_id", carry=["diagnosis"])
    n_te = nb.knn_join(test, train, max_k, BIOPSY_DIM, "biopsy_id", "biopsy_id", carry=["diagnosis"])
    tr = _curve(n_tr, truth_tr, max_k).withColumnRenamed("acc", "train_accuracy")
    te = _curve(n_te, truth_te, max_k).withColumnRenamed("acc", "test_accuracy")
    return tr.join(te, "k").select(F.col("k").cast("int"), "train_accuracy", "test_accuracy")


def knn_grid_search(spark: SparkSession, data_dir: str, max_k: int = 10, n_folds: int = 5) -> DataFrame:
    """Five-fold stratified CV of k = 1..10 on the training part, best k, refit test accuracy."""
    test, train = _knn_parts(spark, data_dir)
    folded = selection.kfold(train, "biopsy_id", n_folds, 0, group=["diagnosis"]).persist()
    queries = folded.select("biopsy_id", "features", F.col("fold").alias("part"))
    # Each training row serves every fold other than its own.
    pool = folded.select(
        "biopsy_id", "features", "diagnosis",
        F.explode(F.filter(F.sequence(F.lit(0), F.lit(n_folds - 1)), lambda f: f != F.col("fold"))).alias("part"),
    )
    neigh = nb.knn_join(queries, pool, max_k, BIOPSY_DIM, "biopsy_id", "biopsy_id", part="part", carry=["diagnosis"])
    votes = nb.cumulative_binary_votes(neigh, "diagnosis", max_k)
    truth = folded.select(F.col("biopsy_id").alias("query_id"), F.col("diagnosis").alias("actual"), "fold")
    per_fold = votes.join(truth, "query_id").groupBy("k", "fold").agg(
        F.avg((F.col("predicted") == F.col("actual")).cast("double")).alias("acc")
    )
    cv = {r["k"]: r["m"] for r in per_fold.groupBy("k").agg(F.avg("acc").alias("m")).collect()}
    best = min(cv, key=lambda k: (-cv[k], k))
    n_te = nb.knn_join(test, train, best, BIOPSY_DIM, "biopsy_id", "biopsy_id", carry=["diagnosis"])
    truth_te = test.select(F.col("biopsy_id").alias("query_id"), F.col("diagnosis").alias("actual"))
    te = _curve(n_te, truth_te, best).where(F.col("k") == best).collect()[0]["acc"]
    rows = [(k, float(cv[k]), k == best, float(te) if k == best else None) for k in sorted(cv)]
    return spark.createDataFrame(rows, "k int, mean_cv_accuracy double, best boolean, test_accuracy double")


def _pca(spark: SparkSession, data_dir: str, ddof: int):
    scaled = feat.standard_scale(biopsies(spark, data_dir)).persist()
    model = decomposition.fit_pca(scaled, "features", BIOPSY_DIM, 2, ddof=ddof)
    return scaled, model


def pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores on the first two principal components of the standardised features."""
    scaled, model = _pca(spark, data_dir, 0)
    out = work_dir(spark, "pca_scores")
    spark.createDataFrame(
        [(i, model.components[i].tolist(), float(model.variances[i])) for i in range(len(model.components))],
        "component int, loadings array<double>, variance double",
    ).write.parquet(f"{out}/model")
    return decomposition.project(scaled, "features", model, ["pc1", "pc2"]).select("biopsy_id", "pc1", "pc2")


def score_grid(spark: SparkSession, data_dir: str, side: int = 100) -> DataFrame:
    """Margin and probability of a logistic diagnosis model on a grid over the first two principal components.

    The grid reaches half a deviation beyond the scores. Biopsies of one diagnosis only raise an error.
    """
    scaled, model = _pca(spark, data_dir, 0)
    points = decomposition.project(scaled, "features", model, ["pc1", "pc2"]).select(F.array("pc1", "pc2").alias("point"), "diagnosis")
    both = F.explode(F.col("point")).alias("value")
    margin = points.select(both).agg(F.stddev_pop("value")).first()[0]
    ends = points.agg(F.countDistinct("diagnosis"), *[f(F.get("point", F.lit(j))) for j in (0, 1) for f in (F.min, F.max)]).first()
    if ends[0] < 2:
        raise ValueError("a diagnosis model needs biopsies of both diagnoses")
    w, b = models.logistic(points, "point", "diagnosis")
    place = lambda g, lo, hi: F.lit(lo - margin / 2) + F.col(g) * F.lit(hi - lo + margin) / (side - 1)
    cells = spark.range(side * side).select((F.col("id") / side).cast("int").alias("gx"), (F.col("id") % side).cast("int").alias("gy"))
    cells = cells.withColumns({"x": place("gx", *ends[1:3]), "y": place("gy", *ends[3:5])})
    cells = cells.withColumn("margin", F.lit(float(w[0])) * F.col("x") + F.lit(float(w[1])) * F.col("y") + F.lit(b))
    return cells.withColumn("probability", 1 / (1 + F.exp(-F.col("margin"))))


def pca_whiten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-component scores divided by their sample deviations (unit variance)."""
    scaled, model = _pca(spark, data_dir, 1)
    sd = np.sqrt(model.variances)
    scores = decomposition.project(scaled, "features", model, ["pc1", "pc2"])
    return scores.select("biopsy_id", (F.col("pc1") / F.lit(sd[0])).alias("pc1"), (F.col("pc2") / F.lit(sd[1])).alias("pc2"))


def _landmarks(train: DataFrame, n: int) -> list[list[float]]:
    """A fixed number of different training rows, drawn in MD5 order."""
    return clustering.first_distinct_vectors(train, "features", "biopsy_id", n)


def rbf_svm_approx(spark: SparkSession, data_dir: str, C: float = 1.0, n_landmarks: int = 100) -> DataFrame:
    """Gaussian-kernel SVM, fitted to its minimum on the kernel as seen from ``n_landmarks`` training rows.

    Features are standardised on the training part; gamma is 1 / d (the inverse feature count
    times the unit variance of standardised data). Returns every biopsy with its part, margin,
    predicted diagnosis, and whether it is a support row (training row with s * margin <= 1).
    """
    train, test = _standardised_parts(spark, data_dir)
    mapped = models.kernel_features(train.unionByName(test), "features", _landmarks(train, n_landmarks), 1.0 / BIOPSY_DIM).persist()
    w, b = models.linear_svms(mapped.where(F.col("split") == "train"), "features", "diagnosis", [C])[0]
    scored = models.margins(mapped, "features", w, b)
    s = F.when(F.col("diagnosis") == 1, F.lit(1.0)).otherwise(F.lit(-1.0))
    return scored.select(
        "biopsy_id", "split", "margin", "predicted",
        ((F.col("split") == "train") & (s * F.col("margin") <= 1.0)).alias("support"),
    )


def svm_grid_search(spark: SparkSession, data_dir: str, n_folds: int = 5, n_landmarks: int = 40) -> DataFrame:
    """Grid search of a Gaussian-kernel SVM over C and gamma with five stratified folds.

    For each gamma, one run fits every C without each fold and on all folds. Returns one row per
    (C, gamma) with the mean CV accuracy, the best setting marked, and the refit model's test
    accuracy on that row.
    """
    train, test = _standardised_parts(spark, data_dir)
    folded = selection.kfold(train, "biopsy_id", n_folds, 0, group=["diagnosis"])
    both = folded.unionByName(test.withColumn("fold", F.lit(-1))).withColumn(
        "_y", F.when(F.col("diagnosis") == 1, F.lit(1.0)).otherwise(F.lit(-1.0))
    ).select("features", "fold", "_y").persist()
    landmarks = _landmarks(train, n_landmarks)
    folds = list(range(n_folds))

    def scores(gamma):
        mapped = models.kernel_features(both, "features", landmarks, gamma).persist()
        fits = iter(models.linear_svms(mapped.where("fold >= 0"), "features", "_y", GRID, 1e-2, "fold", [*folds, None]))
        fitted = {(C, fold): next(fits) for C in GRID for fold in [*folds, "all"]}
        return models.grid_accuracy(mapped, "features", "_y", "fold", fitted, GRID, folds)

    # The runs are independent, so their passes share the cores.
    with adaptive_off(spark), ThreadPoolExecutor(max_workers=len(GRID)) as pool:
        found = dict(zip(GRID, pool.map(scores, GRID)))
    mean = {(C, gamma): float(np.mean([acc[(C, f)] for f in folds if (C, f) in acc])) for gamma, acc in found.items() for C in GRID}
    best = max(mean, key=mean.get)
    rows = [(*at, cv, at == best, found[at[1]].get((at[0], "test")) if at == best else None) for at, cv in mean.items()]
    return spark.createDataFrame(rows, "C double, gamma double, mean_cv_accuracy double, best boolean, test_accuracy double")


# Regularisation strengths of the linear SVMs, and the C / gamma values of the kernel grid.
SVM_C = [0.01, 1.0, 100.0]
GRID = [0.001, 0.01, 0.1, 1.0, 10.0, 100.0]

_KNN_BIOPSY = f"""
b AS {_DISTINCT},
r AS (SELECT *, row_number() OVER (PARTITION BY diagnosis ORDER BY md5('66:' || biopsy_id::VARCHAR), biopsy_id) - 1 AS rk,
             count(*) OVER (PARTITION BY diagnosis) AS n FROM b),
te AS (SELECT * FROM r WHERE rk < ceil(n / 4)),
tr AS (SELECT * FROM r WHERE rk >= ceil(n / 4)),
d AS (SELECT te.biopsy_id, te.diagnosis AS actual, tr.diagnosis,
             row_number() OVER (PARTITION BY te.biopsy_id ORDER BY round(sqrt(list_sum(list_transform(list_zip(te.features, tr.features), lambda p: (p[1] - p[2]) * (p[1] - p[2])))), 9), tr.biopsy_id) AS o
      FROM te, tr),
v AS (SELECT biopsy_id, any_value(actual) AS actual, CASE WHEN sum(diagnosis) * 2 > count(*) THEN 1 ELSE 0 END AS predicted FROM d WHERE o <= 3 GROUP BY biopsy_id)
"""

CONFUSION_COUNTS_SQL = f"""
WITH {_KNN_BIOPSY},
pairs AS (SELECT a.a AS actual, p.p AS predicted FROM range(2) a(a), range(2) p(p))
SELECT CAST(pairs.actual AS INTEGER) AS actual, CAST(pairs.predicted AS INTEGER) AS predicted,
       CAST(count(v.biopsy_id) AS BIGINT) AS n
FROM pairs LEFT JOIN v ON v.actual = pairs.actual AND v.predicted = pairs.predicted
GROUP BY pairs.actual, pairs.predicted
"""
