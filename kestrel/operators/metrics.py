"""Evaluation aggregates: accuracy, R^2, confusion counts, thresholds and grid borders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def accuracy(df: DataFrame, label: str, predicted: str) -> DataFrame:
    """One row: n_test and the share of rows whose prediction equals the label exactly."""
    return df.agg(
        F.count(F.lit(1)).cast("long").alias("n_test"),
        F.avg((F.col(predicted) == F.col(label)).cast("double")).alias("accuracy"),
    )


def r2(df: DataFrame, label: str, predicted: str) -> DataFrame:
    """One row: n_test and 1 - RSS / TSS about the rows' own mean (null when TSS is 0)."""
    m = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col(label) - F.col(predicted)) ** 2).alias("rss"),
        F.var_pop(label).alias("vp"),
    )
    return m.select(
        F.col("n").cast("long").alias("n_test"),
        F.when(F.col("vp") > 0, F.lit(1.0) - F.col("rss") / (F.col("vp") * F.col("n"))).alias("r2"),
    )


def confusion(df: DataFrame, label: str, predicted: str, classes: Sequence[int] = (0, 1)) -> DataFrame:
    """(actual, predicted, n) for every pair of classes, zero counts included."""
    counts = df.groupBy(F.col(label).alias("actual"), F.col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).alias("n")
    )
    spark = df.sparkSession
    pairs = spark.createDataFrame([(a, p) for a in classes for p in classes], "actual int, predicted int")
    return pairs.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )


def threshold_counts(df: DataFrame, label: str, rules: Sequence[tuple[str, str, float]]) -> DataFrame:
    """(kind, threshold, tp, fp, tn, fn) for each rule (kind, score column, threshold).

    A row is predicted positive when its score is strictly above the threshold.
    """
    aggs = []
    for i, (_, col, t) in enumerate(rules):
        pos = F.col(col) > F.lit(float(t))
        y = F.col(label) == 1
        aggs += [
            F.sum((pos & y).cast("long")).alias(f"tp{i}"),
            F.sum((pos & ~y).cast("long")).alias(f"fp{i}"),
            F.sum((~pos & ~y).cast("long")).alias(f"tn{i}"),
            F.sum((~pos & y).cast("long")).alias(f"fn{i}"),
        ]
    row = df.agg(*aggs)
    parts = [
        row.select(
            F.lit(kind).alias("kind"),
            F.lit(float(t)).alias("threshold"),
            *[F.coalesce(F.col(f"{m}{i}"), F.lit(0)).cast("long").alias(m) for m in ("tp", "fp", "tn", "fn")],
        )
        for i, (kind, _, t) in enumerate(rules)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def grid_borders(grid: DataFrame) -> DataFrame:
    """Cells (gx, gy, predicted) with an edge neighbour inside the grid predicting otherwise."""
    by_x = Window.partitionBy("gy").orderBy("gx")
    by_y = Window.partitionBy("gx").orderBy("gy")
    p = F.col("predicted")
    nbrs = [
        F.lag("predicted").over(by_x),
        F.lead("predicted").over(by_x),
        F.lag("predicted").over(by_y),
        F.lead("predicted").over(by_y),
    ]
    differs = F.lit(False)
    for n in nbrs:
        differs = differs | (n.isNotNull() & (n != p))
    return grid.select("gx", "gy", "predicted", differs.alias("_b")).where("_b").select("gx", "gy", "predicted")
