"""Distributed sufficient statistics for linear models and decompositions.

Every partition reduces its rows to per-group sums (count, x, x x^T, y, x y, y^2) with numpy;
the partial sums are combined by Spark's aggregation of vectors. Only the d x d result per group
reaches the driver, so the cost on the driver does not grow with the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass
class Moments:
    """Sums over a set of rows: n, sum x, sum x x^T, sum y, sum x y, sum y^2."""

    n: float
    sx: np.ndarray
    sxx: np.ndarray
    sy: float
    sxy: np.ndarray
    syy: float

    def __add__(self, o: "Moments") -> "Moments":
        return Moments(self.n + o.n, self.sx + o.sx, self.sxx + o.sxx, self.sy + o.sy, self.sxy + o.sxy, self.syy + o.syy)

    def __sub__(self, o: "Moments") -> "Moments":
        return Moments(self.n - o.n, self.sx - o.sx, self.sxx - o.sxx, self.sy - o.sy, self.sxy - o.sxy, self.syy - o.syy)

    @property
    def mean(self) -> np.ndarray:
        return self.sx / self.n

    def centered_gram(self) -> np.ndarray:
        m = self.mean
        return self.sxx - self.n * np.outer(m, m)

    def covariance(self, ddof: int = 0) -> np.ndarray:
        return self.centered_gram() / (self.n - ddof)

    def take(self, idx: Sequence[int]) -> "Moments":
        """Moments of a subset of the features."""
        i = np.asarray(idx)
        return Moments(self.n, self.sx[i], self.sxx[np.ix_(i, i)], self.sy, self.sxy[i], self.syy)

    def scaled(self, shift: np.ndarray, scale: np.ndarray) -> "Moments":
        """Moments of z = (x - shift) / scale, derived without touching the rows again."""
        a = 1.0 / scale
        sz = (self.sx - self.n * shift) * a
        sxx = self.sxx - np.outer(self.sx, shift) - np.outer(shift, self.sx) + self.n * np.outer(shift, shift)
        szz = sxx * np.outer(a, a)
        szy = (self.sxy - shift * self.sy) * a
        return Moments(self.n, sz, szz, self.sy, szy, self.syy)


    def mapped(self, a: np.ndarray, c: np.ndarray) -> "Moments":
        """Moments of z = a x + c, derived without touching the rows again."""
        ax = a @ self.sx
        szz = a @ self.sxx @ a.T + np.outer(ax, c) + np.outer(c, ax) + self.n * np.outer(c, c)
        return Moments(self.n, ax + self.n * c, szz, self.sy, a @ self.sxy + c * self.sy, self.syy)


def _partial_schema(group: Sequence[str], df: DataFrame) -> T.StructType:
    fields = [df.schema[g] for g in group]
    return T.StructType(fields + [T.StructField("_flat", T.ArrayType(T.DoubleType()), False)])


def moments(
    df: DataFrame,
    features: str,
    dim: int,
    label: str | None = None,
    group: Sequence[str] = (),
) -> dict[tuple, Moments]:
    """Per-group Moments of an ``array<double>`` column (and an optional label)."""
    group = list(group)
    d = dim
    size = 1 + d + d * d + 1 + d + 1
    cols = [*group, features] + ([label] if label else [])

    def partial(batches):
        acc: dict[tuple, np.ndarray] = {}
        for pdf in batches:
            if pdf.empty:
                continue
            keys = [tuple(r) for r in pdf[group].itertuples(index=False)] if group else [()] * len(pdf)
            pdf = pdf.assign(_k=keys)
            for k, part in pdf.groupby("_k", sort=False):
                x = np.stack(part[features].to_numpy()).astype(np.float64).reshape(len(part), d)
                y = part[label].to_numpy(dtype=np.float64) if label else np.zeros(len(part))
                v = np.concatenate(
                    [[len(part)], x.sum(0), (x.T @ x).ravel(), [y.sum()], x.T @ y, [float(y @ y)]]
                )
                acc[k] = acc[k] + v if k in acc else v
        rows = [list(k) + [v.tolist()] for k, v in acc.items()]
        yield pd.DataFrame(rows, columns=[*group, "_flat"])

    parts = df.select(*cols).mapInPandas(partial, _partial_schema(group, df))
    summed = parts.groupBy(*group).agg(Summarizer.sum(array_to_vector(F.col("_flat"))).alias("_s"))
    out: dict[tuple, Moments] = {}
    # As Arrow columns, wide sums take a quarter of the memory that lists of numbers do.
    sums = summed.select(*group, vector_to_array("_s").alias("_s")).toArrow()
    keys = zip(*(sums[g].to_pylist() for g in group)) if group else [()] * len(sums)
    for key, flat in zip(keys, sums["_s"]):
        v = flat.values.to_numpy(zero_copy_only=False)
        o = 1
        sx = v[o : o + d]
        o += d
        sxx = v[o : o + d * d].reshape(d, d)
        o += d * d
        sy = v[o]
        o += 1
        sxy = v[o : o + d]
        o += d
        out[key] = Moments(v[0], sx, sxx, sy, sxy, v[o])
    assert all(len(k) == len(group) for k in out)
    assert size == o + 1 if out else True
    return out


def ridge_solve(m: Moments, alpha: float) -> tuple[np.ndarray, float]:
    """Weights and intercept minimising squared error + alpha |w|^2, intercept unpenalised.

    With alpha 0 the minimum-norm least-squares solution is returned.
    """
    g = m.centered_gram()
    xy = m.sxy - m.mean * m.sy
    if alpha > 0:
        w = np.linalg.solve(g + alpha * np.eye(len(g)), xy)
    else:
        w = np.linalg.pinv(g, rcond=1e-12, hermitian=True) @ xy
    b = m.sy / m.n - float(m.mean @ w)
    return w, b


def r2_from_moments(m: Moments, w: np.ndarray, b: float) -> float | None:
    """1 - RSS / TSS of the prediction b + x.w over the rows summarised by m."""
    rss = m.syy - 2 * (b * m.sy + w @ m.sxy) + m.n * b * b + 2 * b * (w @ m.sx) + w @ m.sxx @ w
    tss = m.syy - m.sy * m.sy / m.n
    if tss <= 0:
        return None
    return float(1.0 - rss / tss)
