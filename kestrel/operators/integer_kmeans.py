"""Integer k-means over 2-D integer points (language position x spread, best score).

Distances are squared and computed in 64-bit integers; the lowest centre index wins ties.
New centres are member sums divided by the count, truncated toward zero; an empty cluster
keeps its centre. Identical points are collapsed to (x, y, weight) once, so each step is an
aggregation over distinct points; only the k centres travel to the driver between steps.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.text import LANGUAGES
from kestrel.session import adaptive_off

Centre = tuple[int, int]


def centres_literal(centres: Sequence[Centre]) -> F.Column:
    """Centres as one constant ``array<struct<cx, cy>>``.

    The optimizer folds it into a single literal held by reference, so the generated code
    is the same for every set of centres and is compiled once for the whole iteration.
    """
    items = ", ".join(f"named_struct('cx', {int(cx)}L, 'cy', {int(cy)}L)" for cx, cy in centres)
    return F.expr(f"array({items})")


def nearest_center(x: F.Column, y: F.Column, centres: Sequence[Centre]) -> F.Column:
    """Struct (distance, center) of the nearest centre; the lowest index wins ties."""
    x, y = x.cast("long"), y.cast("long")

    def cand(c, i):
        dx, dy = x - c["cx"], y - c["cy"]
        return F.struct((dx * dx + dy * dy).alias("distance"), i.alias("center"))

    return F.array_min(F.transform(centres_literal(centres), cand))


def collapse(points: DataFrame) -> DataFrame:
    """Identical (x, y) points as one weighted row."""
    return points.groupBy("x", "y").agg(F.count(F.lit(1)).alias("w"))


def _trunc_div(a: int, b: int) -> int:
    q = abs(a) // abs(b)
    return q if (a >= 0) == (b > 0) else -q


@dataclass
class StepResult:
    centres: list[Centre]
    sizes: list[int]
    shifts: list[int]


def kmeans_step(weighted: DataFrame, centres: Sequence[Centre]) -> StepResult:
    """One assign-and-average step over weighted points (x, y, w)."""
    near = nearest_center(F.col("x"), F.col("y"), centres)
    sums = (
        weighted.select(near["center"].alias("c"), "x", "y", "w")
        .groupBy("c")
        .agg(
            F.sum(F.col("x") * F.col("w")).alias("sx"),
            F.sum(F.col("y") * F.col("w")).alias("sy"),
            F.sum("w").alias("n"),
        )
        .collect()
    )
    by_c = {r["c"]: r for r in sums}
    new, sizes, shifts = [], [], []
    for i, (cx, cy) in enumerate(centres):
        r = by_c.get(i)
        if r is None or r["n"] == 0:
            nx, ny, n = cx, cy, 0
        else:
            n = int(r["n"])
            nx, ny = _trunc_div(int(r["sx"]), n), _trunc_div(int(r["sy"]), n)
        new.append((nx, ny))
        sizes.append(n)
        shifts.append((nx - cx) ** 2 + (ny - cy) ** 2)
    return StepResult(new, sizes, shifts)


@dataclass
class KMeansRun:
    centres: list[Centre]
    steps: int
    converged: bool


def integer_kmeans(points: DataFrame, centres: Sequence[Centre], max_steps: int = 120, eta: int = 20) -> KMeansRun:
    """Repeat steps until the total squared shift is below ``eta`` or ``max_steps`` pass."""
    weighted = collapse(points).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        with adaptive_off(points.sparkSession):
            current = [tuple(map(int, c)) for c in centres]
            steps, converged = 0, False
            while steps < max_steps:
                res = kmeans_step(weighted, current)
                steps += 1
                current = res.centres
                if sum(res.shifts) < eta:
                    converged = True
                    break
        return KMeansRun(current, steps, converged)
    finally:
        weighted.unpersist()


def assign(vectors: DataFrame, centres: Sequence[Centre]) -> DataFrame:
    """Add ``center`` and squared ``distance`` of the nearest centre; no shuffle."""
    near = nearest_center(F.col("x"), F.col("y"), centres)
    return vectors.withColumn("_near", near).select(
        "*", F.col("_near.center").alias("center"), F.col("_near.distance").alias("distance")
    ).drop("_near")


def cluster_profile(vectors: DataFrame, centres: Sequence[Centre], vocab: Sequence[str] = LANGUAGES) -> DataFrame:
    """Per non-empty cluster: dominant language, its true percent, size, truncated median y, order."""
    a = assign(vectors, centres)
    per_lang = a.groupBy("center", "lang_index").agg(F.count(F.lit(1)).alias("k"))
    dom = per_lang.groupBy("center").agg(
        F.max(F.struct(F.col("k"), (-F.col("lang_index")).alias("neg"))).alias("best"),
        F.sum("k").alias("cluster_size"),
    )
    med = a.groupBy("center").agg(F.percentile(F.col("y"), 0.5).alias("_med"))
    names = F.array(*[F.lit(t) for t in vocab])
    prof = dom.join(med, "center").select(
        F.col("center").cast("int").alias("center"),
        F.element_at(names, (-F.col("best.neg") + 1).cast("int")).alias("dominant_language"),
        (F.lit(100.0) * F.col("best.k") / F.col("cluster_size")).alias("lang_percent"),
        F.col("cluster_size").cast("long").alias("cluster_size"),
        F.col("_med").cast("long").alias("median_score"),
    )
    # At most k rows remain, so the ordering window is bounded.
    w = Window.orderBy("median_score", "center")
    return prof.withColumn("order", F.row_number().over(w).cast("int"))
