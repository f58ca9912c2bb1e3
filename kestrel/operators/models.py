"""Classifiers fitted with MLlib on ``array<double>`` features.

Objectives are stated with a per-row weight C on the loss and 0.5 |w|^2 on the weights, with
an unpenalised intercept. MLlib averages the loss over n rows, so its ``regParam`` is 1 / (n C);
features are passed unstandardised so that the penalty applies to the given scale.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.vectors import const_vector, dot
from kestrel.session import adaptive_off, checkpoint_root, packed


def _vec(df: DataFrame, features: str) -> DataFrame:
    return df.withColumn("_v", array_to_vector(F.col(features)))


def logistic(train: DataFrame, features: str, label: str, C: float = 1.0) -> tuple[np.ndarray, float]:
    """Weights and intercept minimising 0.5 |w|^2 + C * sum log(1 + exp(-s (w.x + b)))."""
    n = train.count()
    lr = LogisticRegression(
        featuresCol="_v", labelCol=label, regParam=1.0 / (n * C), elasticNetParam=0.0,
        standardization=False, fitIntercept=True, maxIter=1000, tol=1e-12, family="binomial",
    )
    model = lr.fit(_vec(train, features).withColumn(label, F.col(label).cast("double")))
    return np.array(model.coefficients.toArray()), float(model.intercept)


def _hinge_sums(data: DataFrame, tries: dict[int, list[tuple[np.ndarray, float]]], held_out: dict[int, int | None]) -> dict[int, np.ndarray]:
    """For each fit, the smoothed loss of every (weights, width) that it tries, then for the first of them
    the hinge loss and the slope and curvature of the smoothed loss.

    All are sums over the rows (``x``, ``y``) outside the fold that the fit holds out, made in one pass. The
    smoothed form is quadratic within ``width`` of the hinge's kink and equal to it elsewhere.
    """

    def partial(batches):
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            x = np.column_stack([x, np.ones(len(x))]) * np.where(batch.column("y").to_numpy() > 0, 1.0, -1.0)[:, None]
            folds = batch.column("fold").to_numpy(zero_copy_only=False)
            parts = {fold: x if fold is None else x[folds != fold] for fold in set(held_out.values())}
            for fit, each in tries.items():
                x, width = parts[held_out[fit]], each[0][1]
                short = 1 - np.array([theta for theta, _ in each]) @ x.T
                # The smoothed hinge is the part above -width, squared up to width and straight beyond.
                above = np.maximum(short + width, 0)
                bent = np.minimum(above, 2 * width)
                smooth = (bent * (above - bent / 2)).sum(axis=1) / (2 * width)
                near = x[np.abs(short[0]) < width]
                slope, curve = -(bent[0] / (2 * width)) @ x, (near.T @ near / (2 * width)).ravel()
                total = np.concatenate([smooth, [np.maximum(short[0], 0).sum()], slope, curve])
                totals[fit] = totals.get(fit, 0) + total
        if totals:
            yield pa.RecordBatch.from_arrays([pa.array(totals, pa.int32()), pa.array(list(totals.values()))], ["fit", "v"])

    sums = data.mapInArrow(partial, "fit int, v array<double>").select("fit", array_to_vector("v").alias("v"))
    sums = sums.repartition(min(len(tries), data.sparkSession.sparkContext.defaultParallelism), "fit")
    return {r["fit"]: r["v"].toArray() for r in sums.groupBy("fit").agg(Summarizer.sum(F.col("v")).alias("v")).collect()}


# Shares of a Newton step that are tried in one pass.
SHARES = (1.0, 0.5, 0.2, 0.05, 0.01, 1e-3, 1e-4, 1e-5)
# A pass that improves the smoothed objective by less than this share ends a width.
STALL = 1e-9


def _newton(size: int, C: float, gap: float):
    """Steps of one fit: yields a list of (weights, width) to try, is sent their sums, and returns the weights.

    Slope and curvature come with the first try only, the full step. A shorter step that is better is
    measured once more.
    """
    penalty = np.diag([1.0] * (size - 1) + [0.0])
    norm = lambda theta: 0.5 * theta @ penalty @ theta
    theta, width, before, stalled = np.zeros(size), 2.0, math.inf, False
    smooth, hinge, slope, curve = _split_sums((yield [(theta, width)]), size)
    for _ in range(1000):
        value = norm(theta) + C * smooth[0]
        gradient = penalty @ theta + C * slope
        step = -np.linalg.solve(penalty + C * curve + 1e-9 * np.eye(size), gradient)
        if stalled or -gradient @ step / 2 <= gap / 10 * value:
            # The error falls with the width, so the last gain is about three times what is left.
            exact = norm(theta) + C * hinge
            if before - exact <= gap * exact:
                return theta
            before, width, stalled = exact, width / 4, False
            smooth, hinge, slope, curve = _split_sums((yield [(theta, width)]), size)
            continue
        tries = [theta + share * step for share in SHARES]
        found = _split_sums((yield [(one, width) for one in tries]), size)
        values = [norm(one) + C * own for one, own in zip(tries, found[0])]
        best = int(np.argmin(values))
        stalled = values[best] >= value * (1 - STALL)
        if values[best] < value:
            theta = tries[best]
            smooth, hinge, slope, curve = found if best == 0 else _split_sums((yield [(theta, width)]), size)
    raise RuntimeError("the support-vector fit did not reach its bound")


def _split_sums(sums: np.ndarray, size: int) -> tuple[np.ndarray, float, np.ndarray, np.ndarray]:
    """Smoothed losses, hinge loss, slope and curvature of one fit from the sums of a pass."""
    n = len(sums) - 1 - size - size * size
    return sums[:n], sums[n], sums[n + 1 : n + 1 + size], sums[n + 1 + size :].reshape(size, size)


def linear_svms(
    train: DataFrame, features: str, label: str, strengths: Sequence[float], gap: float = 1e-3,
    fold: str | None = None, held_out: Sequence[int | None] = (None,),
) -> list[tuple[np.ndarray, float]]:
    """For each C, weights and intercept minimising 0.5 |w|^2 + C * sum max(0, 1 - s (w.x + b)).

    Newton steps on a smoothed hinge whose width shrinks until that improves the objective by no
    more than the share ``gap``. A step is one pass over the rows for all fits together. With ``fold``,
    every C is fitted once per value of ``held_out``, without the rows of that fold.
    """
    checkpoint_root(train.sparkSession)
    part = F.col(fold).cast("int") if fold else F.lit(-1)
    data = train.select(F.col(features).alias("x"), F.col(label).cast("double").alias("y"), part.alias("fold"))
    # Every step is a pass, so the rows lie in no more partitions than they need.
    data = packed(data, train.count(), 50_000).checkpoint()
    size = len(data.first()["x"]) + 1
    cases = [(C, without) for C in strengths for without in held_out]
    fits = {k: _newton(size, C, gap) for k, (C, _) in enumerate(cases)}
    tries, found = {k: next(fit) for k, fit in fits.items()}, {}
    with adaptive_off(train.sparkSession):
        while tries:
            sums, after = _hinge_sums(data, tries, {k: cases[k][1] for k in tries}), {}
            for k in tries:
                try:
                    after[k] = fits[k].send(sums[k])
                except StopIteration as done:
                    found[k] = done.value
            tries = after
    return [(found[k][:-1], float(found[k][-1])) for k in range(len(cases))]


def margins(df: DataFrame, features: str, w: Sequence[float], b: float) -> DataFrame:
    """Add ``margin`` = w.x + b, ``probability`` = logistic(margin), ``predicted`` = margin > 0."""
    m = dot(features, const_vector(w)) + F.lit(float(b))
    return (
        df.withColumn("margin", m)
        .withColumn("probability", F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin"))))
        .withColumn("predicted", (F.col("margin") > 0).cast("int"))
    )


def hinge_objective(df: DataFrame, features: str, label: str, w: Sequence[float], b: float, C: float) -> float:
    """0.5 |w|^2 + C * sum of hinge losses over ``df``."""
    s = F.when(F.col(label) == 1, F.lit(1.0)).otherwise(F.lit(-1.0))
    m = dot(features, const_vector(w)) + F.lit(float(b))
    loss = df.agg(F.sum(F.greatest(F.lit(0.0), F.lit(1.0) - s * m))).collect()[0][0] or 0.0
    return 0.5 * float(np.dot(w, w)) + C * float(loss)


def kernel_features(df: DataFrame, features: str, landmarks: Sequence[Sequence[float]], gamma: float) -> DataFrame:
    """Replace x by coordinates whose inner products are the kernel exp(-gamma |x - y|^2) as seen from ``landmarks``.

    This is Nystroem's method: exact between landmarks, and the closest fit by them for all other rows.
    Directions in which the landmarks hardly differ are left out.
    """
    marks = np.unique(np.asarray(landmarks, dtype=np.float64), axis=0)

    def kernel(x):
        d2 = (x**2).sum(1)[:, None] + (marks**2).sum(1) - 2 * x @ marks.T
        return np.exp(-gamma * np.maximum(d2, 0))

    values, vectors = np.linalg.eigh(kernel(marks))
    wide = values > 1e-9 * values[-1]
    turn = vectors[:, wide] / np.sqrt(values[wide])
    keep = [c for c in df.columns if c != features]
    schema = T.StructType([df.schema[c] for c in keep] + [T.StructField(features, T.ArrayType(T.DoubleType()))])

    def run(batches):
        for pdf in batches:
            if len(pdf):
                yield pdf[keep].assign(**{features: list(kernel(np.stack(pdf[features].to_numpy())) @ turn)})

    return df.select(*keep, features).mapInPandas(run, schema)


def decision_tree(train: DataFrame, features: str, label: str, depth: int, max_bins: int = 1024):
    """MLlib Gini tree with the given depth; bins wide enough to test every distinct value."""
    dt = DecisionTreeClassifier(
        featuresCol="_v", labelCol=label, maxDepth=depth, maxBins=max_bins, impurity="gini",
        leafCol="leaf", minInstancesPerNode=1, minInfoGain=0.0, seed=0,
    )
    return dt.fit(_vec(train, features).withColumn(label, F.col(label).cast("double")))


def tree_predict(model, df: DataFrame, features: str) -> DataFrame:
    out = model.transform(_vec(df, features))
    return out.withColumn("leaf", F.col("leaf").cast("int")).withColumn("prediction", F.col("prediction").cast("int"))


def to_array(col: str) -> F.Column:
    return vector_to_array(F.col(col))


def grid_accuracy(df: DataFrame, features: str, label: str, fold: str, fitted: dict, Cs, folds) -> dict:
    """Accuracy of many linear models in one pass: per row, the model trained without its fold
    (or on all folds, for test rows with fold -1) for every C; sign of w.z + b against the label."""
    import pandas as pd

    keys = [(C, f) for C in Cs for f in folds] + [(C, "all") for C in Cs]
    Ws = {k: fitted[k] for k in keys}
    schema = T.StructType([T.StructField("_k", T.StringType()), T.StructField("n", T.LongType()), T.StructField("ok", T.LongType())])

    def run(batches):
        acc: dict[str, list[int]] = {}
        for pdf in batches:
            if pdf.empty:
                continue
            z = np.stack(pdf[features].to_numpy()).astype(np.float64)
            y = pdf[label].to_numpy()
            fo = pdf[fold].to_numpy()
            for C in Cs:
                for f in set(fo.tolist()):
                    key = (C, "all") if f < 0 else (C, int(f))
                    w, b = Ws[key]
                    sel = fo == f
                    pred = np.where(z[sel] @ w + b > 0, 1.0, -1.0)
                    name = f"{C}|{'test' if f < 0 else int(f)}"
                    a = acc.setdefault(name, [0, 0])
                    a[0] += int(sel.sum())
                    a[1] += int((pred == y[sel]).sum())
        yield pd.DataFrame([(k, v[0], v[1]) for k, v in acc.items()], columns=["_k", "n", "ok"])

    agg = df.select(features, label, fold).mapInPandas(run, schema).groupBy("_k").agg(F.sum("n").alias("n"), F.sum("ok").alias("ok"))
    out = {}
    for r in agg.collect():
        c, f = r["_k"].split("|")
        out[(float(c), f if f == "test" else int(f))] = r["ok"] / r["n"]
    return out
