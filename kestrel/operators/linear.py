"""Linear models from distributed moments: ridge, least squares, cross-validation, learning curves.

Rows are reduced to per-group sums (n, x, x x^T, y, x y, y^2) in one pass; every fit, fold
combination, standardisation and R^2 below is algebra on those d x d sums, so the work on the
driver depends on the number of features, never on the number of rows.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions import linalg
from kestrel.functions.ordering import exact_rank, md5_rank, consecutive_fold, numeric_bucket


def top_coefficients(coefs: DataFrame, n: int) -> DataFrame:
    """(side, rank, term, coefficient): n lowest and n highest signed coefficients."""
    low = Window.orderBy(F.col("coefficient"), F.col("term"))
    high = Window.orderBy(F.col("coefficient").desc(), F.col("term"))
    # Coefficient tables have one row per model term, so these windows are model-sized.
    lo = coefs.withColumn("rank", F.row_number().over(low)).where(F.col("rank") <= n).withColumn("side", F.lit("low"))
    hi = coefs.withColumn("rank", F.row_number().over(high)).where(F.col("rank") <= n).withColumn("side", F.lit("high"))
    return lo.unionByName(hi).select("side", F.col("rank").cast("int"), "term", "coefficient")


def total(ms) -> linalg.Moments:
    """Moments of several sets of rows together."""
    ms = list(ms)
    out = ms[0]
    for m in ms[1:]:
        out = out + m
    return out


def rescaled_products(lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(a, c) such that a e + c are the degree-2 features of z = (x - lo) / (hi - lo), for e those of x.

    Degree-2 features are the values, then every product of two in order. A value with hi = lo becomes 0.
    """
    d = len(lo)
    scale = np.array([0.0 if h == l else 1 / (h - l) for l, h in zip(lo, hi)])
    first, second = np.triu_indices(d)
    both = scale[first] * scale[second]
    a, c = np.diag(np.concatenate([scale, both])), np.concatenate([-lo * scale, lo[first] * lo[second] * both])
    rows = d + np.arange(len(first))
    np.add.at(a, (rows, first), -lo[second] * both)
    np.add.at(a, (rows, second), -lo[first] * both)
    return a, c


def cv_ridge_r2(per_fold: dict[int, linalg.Moments], held: int, alpha: float, standardize: bool = False) -> float | None:
    """R^2 on fold ``held`` of ridge fitted on the other folds (optionally standardised with
    the training folds' means and population deviations, zero deviation as 1)."""
    train = total(m for f, m in per_fold.items() if f != held)
    test = per_fold[held]
    if standardize:
        mu = train.mean
        sd = np.sqrt(np.clip(np.diag(train.covariance(0)), 0, None))
        sd = np.where(sd == 0, 1.0, sd)
        train, test = train.scaled(mu, sd), test.scaled(mu, sd)
    w, b = linalg.ridge_solve(train, alpha)
    return linalg.r2_from_moments(test, w, b)


def learning_curve(df: DataFrame, id_col: str, dim: int, k: int, n_sizes: int, seed: int) -> DataFrame:
    """Mean training and held-out R^2 of ridge (alpha 1) and least squares per training size.

    Folds are consecutive runs of the MD5 order; the training rows of fold f are taken in
    ascending id order and the first m of them are used. Only ids are ranked within each fold's
    training set; the id at every size then tells, for a row and each fold that it trains, the
    smallest size that includes it. Rows are sorted by id first, so that a task holds the sums of
    few sizes, and per (fold, size bucket) moments are accumulated over buckets.
    """
    spark = df.sparkSession
    folds = md5_rank(df.select(id_col), str(seed), id_col)
    folds = folds.select(id_col, consecutive_fold(F.col("_rank"), F.col("_n"), k).alias("fold")).persist()
    sizes_n = folds.groupBy("fold").count().collect()
    n = sum(r["count"] for r in sizes_n)
    m_max = n - max(r["count"] for r in sizes_n)
    sizes = sorted({math.floor((0.1 + 0.9 * s / (n_sizes - 1)) * m_max) for s in range(n_sizes)})
    sizes = [m for m in sizes if m > 0]
    others = F.filter(F.sequence(F.lit(0), F.lit(k - 1)), lambda f: f != F.col("fold"))
    copies = folds.select(id_col, F.explode(others).alias("train_of"))
    bounds = folds.agg(F.min(id_col), F.max(id_col)).collect()[0]
    ranked = exact_rank(
        copies, [F.col(id_col)], numeric_bucket(F.col(id_col), bounds[0], bounds[1]), group=["train_of"]
    )
    ends: dict[int, list] = {f: [] for f in range(k)}
    for r in ranked.where(F.col("_rank").isin(sizes)).select("train_of", id_col).collect():
        ends[r["train_of"]].append(r[id_col])
    rows = df.join(folds.hint("merge"), id_col).repartitionByRange(id_col).persist(StorageLevel.DISK_ONLY)
    # Ids from which on a row belongs to the next size, for every fold.
    starts = F.array(*[F.array(*[F.lit(i) for i in sorted(ends[f])]).cast("array<bigint>") for f in range(k)])
    bucket = F.size(F.filter(F.get(starts, F.col("train_of")), lambda i: i <= F.col(id_col)))
    tagged = rows.withColumn("train_of", F.explode(others)).withColumn("_b", bucket).where(F.col("_b") < len(sizes))
    per = linalg.moments(tagged, "features", dim, "price", ["train_of", "_b"])
    held = {key[0]: m for key, m in linalg.moments(rows, "features", dim, "price", ["fold"]).items()}
    rows = []
    for model, alpha in (("ridge", 1.0), ("linear", 0.0)):
        for bi, m in enumerate(sizes):
            tr_scores, te_scores = [], []
            for f in range(k):
                parts = [per[(f, b)] for b in range(bi + 1) if (f, b) in per]
                if not parts or f not in held:
                    continue
                tm = total(parts)
                w, b0 = linalg.ridge_solve(tm, alpha)
                tr_scores.append(linalg.r2_from_moments(tm, w, b0))
                te_scores.append(linalg.r2_from_moments(held[f], w, b0))
            rows.append((model, int(m), _mean(tr_scores), _mean(te_scores)))
    return spark.createDataFrame(rows, "model string, train_size bigint, train_r2 double, test_r2 double")


def _mean(xs):
    xs = [x for x in xs if x is not None]
    return float(sum(xs) / len(xs)) if xs else None
