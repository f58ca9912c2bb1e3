"""Queries over house sales (``houses``): extended features, folds, linear models, neighbours."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions import linalg
from kestrel.functions.vectors import as_vector, const_vector, dot
from kestrel.operators import features as feat
from kestrel.operators import linear, metrics, selection
from kestrel.operators import neighbors as nb
from kestrel.session import work_dir
from kestrel.sources.tables import HOUSE_FEATURES, complete_houses


def extended_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    """(house_id, features, price): min-max scaled features then all degree-2 products."""
    df = complete_houses(spark, data_dir, with_price=False).withColumn("features", as_vector(HOUSE_FEATURES))
    scaled = feat.minmax_scale(df)
    return feat.polynomial_expand(scaled).select("house_id", "features", "price")


def polynomial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 104 extended features of every house with all 13 features present."""
    return extended_houses(spark, data_dir)


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """(house_id, fold): five shuffled, balanced folds of the complete priced houses."""
    return selection.kfold(complete_houses(spark, data_dir), "house_id", 5, 0).select("house_id", "fold")


def contiguous_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """(house_id, fold): five unshuffled folds of the complete priced houses, each a run of consecutive ids."""
    return selection.contiguous_kfold(complete_houses(spark, data_dir), "house_id", 5).select("house_id", "fold")


_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in HOUSE_FEATURES)

POLYNOMIAL_FEATURES_SQL = f"""
WITH h AS (SELECT * FROM houses WHERE {_COMPLETE}),
l AS (SELECT h.house_id, h.price, u.pos - 1 AS pos, u.x FROM h, unnest([{", ".join(HOUSE_FEATURES)}]) WITH ORDINALITY AS u(x, pos)),
s AS (SELECT pos, min(x) AS lo, max(x) AS hi FROM l GROUP BY pos),
z AS (SELECT l.house_id, l.price, l.pos, (l.x - s.lo) / CASE WHEN s.hi = s.lo THEN 1 ELSE s.hi - s.lo END AS v FROM l JOIN s USING (pos)),
p AS (
  SELECT a.house_id, a.price, 13 + (a.pos * 13 - a.pos * (a.pos - 1) // 2) + (b.pos - a.pos) AS pos, a.v * b.v AS v
  FROM z a JOIN z b ON a.house_id = b.house_id AND a.pos <= b.pos
),
u AS (SELECT house_id, price, pos, v FROM z UNION ALL SELECT house_id, price, pos, v FROM p)
SELECT house_id, list(v ORDER BY pos) AS features, price FROM u GROUP BY house_id, price
"""

KFOLD_ASSIGN_SQL = f"""
WITH h AS (SELECT * FROM houses WHERE {_COMPLETE} AND price IS NOT NULL),
r AS (SELECT house_id, row_number() OVER (ORDER BY md5('0:' || house_id::VARCHAR), house_id) - 1 AS rk, count(*) OVER () AS n FROM h),
q AS (SELECT *, n // 5 AS q, n % 5 AS rm FROM r)
SELECT house_id, CAST(CASE WHEN rk < rm * (q + 1) THEN rk // (q + 1) ELSE rm + (rk - rm * (q + 1)) // greatest(q, 1) END AS INTEGER) AS fold FROM q
"""

CONTIGUOUS_KFOLD_SQL = f"""
SELECT house_id, CAST(ntile(5) OVER (ORDER BY house_id) - 1 AS INTEGER) AS fold
FROM houses WHERE {_COMPLETE} AND price IS NOT NULL
"""


def _priced(spark: SparkSession, data_dir: str) -> DataFrame:
    return complete_houses(spark, data_dir).withColumn("features", as_vector(HOUSE_FEATURES))


def _split(df: DataFrame) -> DataFrame:
    return selection.split_test_train(df, "house_id", seed=0, test_frac=0.25)


def knn_regress(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """(house_id, predicted): mean price of the 3 nearest training houses on raw features."""
    df = _split(_priced(spark, data_dir)).persist()
    test, train = df.where(F.col("split") == "test"), df.where(F.col("split") == "train")
    neigh = nb.knn_join(test, train, k, len(HOUSE_FEATURES), "house_id", "house_id", carry=["price"])
    return neigh.groupBy(F.col("query_id").alias("house_id")).agg(F.avg("price").alias("predicted"))


def regression_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """(n_test, r2) of the three-neighbour price predictions on the test houses."""
    pred = knn_regress(spark, data_dir)
    actual = complete_houses(spark, data_dir).select("house_id", "price")
    return metrics.r2(pred.join(actual, "house_id"), "price", "predicted")


def _coef_frame(spark: SparkSession, names, w, b) -> DataFrame:
    rows = [(n, float(v)) for n, v in zip(names, w)] + [("(intercept)", float(b))]
    return spark.createDataFrame(rows, "term string, coefficient double")


def linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares coefficients on the 13 raw features (minimum norm if not unique)."""
    m = linalg.moments(_priced(spark, data_dir), "features", len(HOUSE_FEATURES), "price")[()]
    w, b = linalg.ridge_solve(m, 0.0)
    return _coef_frame(spark, HOUSE_FEATURES, w, b)


def _ridge_terms(spark: SparkSession, data_dir: str, alpha: float = 1.0):
    ext = extended_houses(spark, data_dir).where(F.col("price").isNotNull())
    m = linalg.moments(ext, "features", N_EXTENDED, "price")[()]
    w, b = linalg.ridge_solve(m, alpha)
    return feat.polynomial_names(HOUSE_FEATURES), w, b


def ridge_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge (alpha 1, intercept unpenalised) on the 104 extended features."""
    names, w, b = _ridge_terms(spark, data_dir)
    return _coef_frame(spark, names, w, b)


def top_coefficients(spark: SparkSession, data_dir: str, n: int = 25) -> DataFrame:
    """The n most negative and n most positive ridge coefficients, ranked from the extremes."""
    return linear.top_coefficients(ridge_fit(spark, data_dir).where(F.col("term") != "(intercept)"), n)


def _fold_moments(df: DataFrame, dim: int, seed: int = 0, k: int = 5) -> dict[int, linalg.Moments]:
    folds = selection.kfold(df, "house_id", k, seed)
    return {key[0]: m for key, m in linalg.moments(folds, "features", dim, "price", ["fold"]).items()}


def cross_validated_ridge(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    """Per held-out fold: R^2 of ridge fitted on the other folds after scaling with their statistics."""
    per_fold = _fold_moments(_priced(spark, data_dir), len(HOUSE_FEATURES))
    rows = [(f, linear.cv_ridge_r2(per_fold, f, alpha, standardize=True)) for f in sorted(per_fold)]
    return spark.createDataFrame(rows, "fold int, r2 double")


def ridge_score_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean five-fold R^2 of ridge for each alpha and feature degree (1: 13 terms, 2: 104)."""
    ext = extended_houses(spark, data_dir).where(F.col("price").isNotNull())
    per_fold = _fold_moments(ext, N_EXTENDED)
    deg1 = {f: m.take(range(len(HOUSE_FEATURES))) for f, m in per_fold.items()}
    rows = []
    for alpha in ALPHAS:
        s1 = [linear.cv_ridge_r2(deg1, f, alpha) for f in sorted(deg1)]
        s2 = [linear.cv_ridge_r2(per_fold, f, alpha) for f in sorted(per_fold)]
        rows.append((alpha, _mean(s1), _mean(s2)))
    return spark.createDataFrame(rows, "alpha double, degree_1 double, degree_2 double")


def house_valuation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole job: choose the ridge strength by cross-validation, then price every house by a model that never saw it.

    Each model scales the features by the houses it is fitted on. That only maps the degree-2 features linearly,
    so all models come from one pass of sums per fold. Writes the mean R^2 of every strength and the valuation.
    Houses need sales in at least two folds.
    """
    houses = extended_houses(spark, data_dir)
    sold, d = selection.kfold(houses.where("price is not null"), "house_id", 5, 0), len(HOUSE_FEATURES)
    at = lambda j: F.get("features", F.lit(j))
    ends = sold.groupBy("fold").agg(F.array(*[F.min(at(j)) for j in range(d)]).alias("lo"), F.array(*[F.max(at(j)) for j in range(d)]).alias("hi"))
    ends = {r["fold"]: (np.array(r["lo"]), np.array(r["hi"])) for r in ends.collect()}
    sums = {key[0]: m for key, m in linalg.moments(sold, "features", N_EXTENDED, "price", ["fold"]).items()}
    if len(sums) < 2:
        raise ValueError("a valuation needs sold houses in at least two folds")

    def fits(held: int | None) -> dict[float, tuple[np.ndarray, float]]:
        """Weights and intercept on the given features, for every strength, of the model without a fold."""
        own = [f for f in sums if f != held]
        a, c = linear.rescaled_products(np.min([ends[f][0] for f in own], axis=0), np.max([ends[f][1] for f in own], axis=0))
        train = linear.total(sums[f] for f in own).mapped(a, c)
        solved = {alpha: linalg.ridge_solve(train, alpha) for alpha in ALPHAS}
        return {alpha: (a.T @ w, b + float(c @ w)) for alpha, (w, b) in solved.items()}

    models = {f: fits(f) for f in sorted(sums)}
    score = {alpha: _mean([linalg.r2_from_moments(sums[f], *models[f][alpha]) for f in models]) for alpha in ALPHAS}
    best = max(ALPHAS, key=lambda alpha: (-math.inf if score[alpha] is None else score[alpha], alpha))
    out = work_dir(spark, "house_valuation_job")
    report = [(alpha, score[alpha], alpha == best) for alpha in ALPHAS]
    spark.createDataFrame(report, "alpha double, mean_r2 double, chosen boolean").write.parquet(f"{out}/scores")
    price = lambda model: dot("features", const_vector(model[0])) + F.lit(model[1])
    unseen = F.lit(None).cast("double")
    for fold, model in models.items():
        unseen = F.when(F.col("fold") == fold, price(model[best])).otherwise(unseen)
    unsold = houses.where("price is null").withColumn("predicted", price(fits(None)[best]))
    columns = ["house_id", "price", "predicted"]
    valued = sold.withColumn("predicted", unseen).select(columns).unionByName(unsold.select(columns))
    valued.write.parquet(f"{out}/valuation")
    return spark.read.parquet(f"{out}/valuation")


def ridge_learning_curve(spark: SparkSession, data_dir: str, k: int = 20, n_sizes: int = 20) -> DataFrame:
    """Mean training and held-out R^2 of ridge and least squares for 20 training sizes over 20 folds."""
    ext = extended_houses(spark, data_dir).where(F.col("price").isNotNull())
    return linear.learning_curve(ext, "house_id", N_EXTENDED, k, n_sizes, seed=1)


def _mean(xs):
    xs = [x for x in xs if x is not None]
    return float(sum(xs) / len(xs)) if xs else None


# Regularisation strengths of the score matrix.
ALPHAS = [0.001, 0.01, 0.1, 1.0, 10.0, 100.0]
N_EXTENDED = 104

_KNN_HOUSES = f"""
h AS (SELECT *, [{", ".join(HOUSE_FEATURES)}] AS v FROM houses WHERE {_COMPLETE} AND price IS NOT NULL),
r AS (SELECT *, row_number() OVER (ORDER BY md5('0:' || house_id::VARCHAR), house_id) - 1 AS rk, count(*) OVER () AS n FROM h),
te AS (SELECT * FROM r WHERE rk < ceil(n / 4)),
tr AS (SELECT * FROM r WHERE rk >= ceil(n / 4)),
d AS (SELECT te.house_id, te.price AS actual, tr.price,
             row_number() OVER (PARTITION BY te.house_id ORDER BY round(sqrt({" + ".join(f"(te.v[{j+1}] - tr.v[{j+1}]) * (te.v[{j+1}] - tr.v[{j+1}])" for j in range(13))}), 9), tr.house_id) AS o
      FROM te, tr),
p AS (SELECT house_id, any_value(actual) AS actual, avg(price) AS predicted FROM d WHERE o <= 3 GROUP BY house_id)
"""

KNN_REGRESS_SQL = f"WITH {_KNN_HOUSES} SELECT house_id, predicted FROM p"

REGRESSION_R2_SQL = f"""
WITH {_KNN_HOUSES}
SELECT CAST(count(*) AS BIGINT) AS n_test,
       CASE WHEN var_pop(actual) > 0 THEN 1 - sum((actual - predicted) ^ 2) / (var_pop(actual) * count(*)) END AS r2
FROM p
"""
