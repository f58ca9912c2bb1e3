"""Reproducible splits and cross-validation folds.

Rows are ordered by the MD5 of ``seed:id`` (ties by id) and cut at exact positions. The
positions come from ``exact_rank``, so no global window ever runs in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.ordering import consecutive_fold, exact_rank, md5_rank


def _ceil_frac(n: F.Column, frac: float) -> F.Column:
    return F.ceil(n * F.lit(frac))


def split_test_train(
    df: DataFrame, id_col: str, seed: int = 0, test_frac: float = 0.25, group: Sequence[str] = ()
) -> DataFrame:
    """Add ``split``: the first ceil(test_frac * n) rows (per group) in MD5 order are 'test'."""
    r = md5_rank(df, str(seed), id_col, group=group)
    return r.withColumn(
        "split", F.when(F.col("_rank") < _ceil_frac(F.col("_n"), test_frac), F.lit("test")).otherwise(F.lit("train"))
    ).drop("_rank", "_n")


def split_three_way(df: DataFrame, id_col: str, seed: int = 0, test_frac: float = 0.25, val_frac: float = 0.2) -> DataFrame:
    """'test' for the first t = ceil(n / 4), 'validation' for the next ceil((n - t) / 5), else 'train'."""
    r = md5_rank(df, str(seed), id_col)
    t = _ceil_frac(F.col("_n"), test_frac)
    v = F.ceil((F.col("_n") - t) * F.lit(val_frac))
    return r.withColumn(
        "split",
        F.when(F.col("_rank") < t, F.lit("test"))
        .when(F.col("_rank") < t + v, F.lit("validation"))
        .otherwise(F.lit("train")),
    ).drop("_rank", "_n")


def kfold(df: DataFrame, id_col: str, k: int = 5, seed: int = 0, group: Sequence[str] = ()) -> DataFrame:
    """Add ``fold``: consecutive runs of the MD5 order (per group), first n mod k runs one larger."""
    r = md5_rank(df, str(seed), id_col, group=group)
    return r.withColumn("fold", consecutive_fold(F.col("_rank"), F.col("_n"), k)).drop("_rank", "_n")


def contiguous_kfold(df: DataFrame, id_col: str, k: int = 5) -> DataFrame:
    """Add ``fold``: consecutive runs of the rows in ascending order of an integer id, first n mod k runs one larger.

    Ids are unique, so a range of 2**16 ids, the share of one task, holds at most that many rows.
    """
    r = exact_rank(df, [F.col(id_col)], F.shiftright(F.col(id_col), 16))
    return r.withColumn("fold", consecutive_fold(F.col("_rank"), F.col("_n"), k)).drop("_rank", "_n")


def shuffle_splits(
    df: DataFrame, id_col: str, n_splits: int = 4, seed: int = 0, train_size: float = 0.5, test_size: float = 0.2
) -> DataFrame:
    """(split, id, role): per split s, MD5 order of ``seed:s:id``; ceil(test n) test, then floor(train n) train."""
    copies = df.select(F.explode(F.sequence(F.lit(0), F.lit(n_splits - 1))).alias("split"), id_col)
    r = md5_rank(copies, str(seed), id_col, group=["split"], extra=[F.col("split")])
    t = F.ceil(F.col("_n") * F.lit(test_size))
    tr = F.floor(F.col("_n") * F.lit(train_size))
    return (
        r.withColumn(
            "role",
            F.when(F.col("_rank") < t, F.lit("test")).when(F.col("_rank") < t + tr, F.lit("train")),
        )
        .where(F.col("role").isNotNull())
        .select(F.col("split").cast("int").alias("split"), id_col, "role")
    )


def group_folds(df: DataFrame, group: str, k: int) -> DataFrame:
    """(group, fold): groups by size descending (ties by key), each to the least-filled fold.

    Group sizes are one aggregated row per group; the greedy deal is sequential by nature and
    runs over those rows on the driver.
    """
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("n")).collect()
    if len(sizes) < k:
        raise ValueError(f"{len(sizes)} groups cannot fill {k} folds")
    order = sorted(sizes, key=lambda r: (-r["n"], r[group]))
    loads = [0] * k
    out = []
    for r in order:
        f = min(range(k), key=lambda i: (loads[i], i))
        loads[f] += r["n"]
        out.append((r[group], f))
    schema = f"{group} {df.schema[group].dataType.simpleString()}, fold int"
    return df.sparkSession.createDataFrame(out, schema)
