"""Reproducible samples: rows ordered by the MD5 of ``seed:id``, ties by id.

Both samples are top-n selections, so Spark keeps only n candidates per partition (and per
group) before any exchange; nothing proportional to the input reaches one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.ordering import md5_key


def per_group_sample(df: DataFrame, k: int, n_groups: int, group: str, id_col: str, seed: int = 42) -> DataFrame:
    """Exactly ``k / n_groups`` rows of each group, first in MD5 order; ``_r`` is the position.

    Fails when ``k`` is not divisible by the number of groups or a group is too small.
    """
    if k % n_groups:
        raise ValueError(f"sample size {k} is not divisible by {n_groups} groups")
    per = k // n_groups
    sizes = {r[group]: r["n"] for r in df.groupBy(group).agg(F.count(F.lit(1)).alias("n")).collect()}
    short = [g for g in range(n_groups) if sizes.get(g, 0) < per]
    if short:
        raise ValueError(f"groups {short} have fewer than {per} rows")
    keyed = df.withColumn("_md5", md5_key(str(seed), id_col))
    w = Window.partitionBy(group).orderBy("_md5", id_col)
    return keyed.withColumn("_r", F.row_number().over(w) - 1).where(F.col("_r") < per).drop("_md5")


def fixed_size_sample(df: DataFrame, k: int, id_col: str, seed: int = 42) -> DataFrame:
    """The first ``k`` rows in MD5 order (all rows when fewer); ``sample_rank`` is 1-based."""
    keyed = df.withColumn("_md5", md5_key(str(seed), id_col))
    top = keyed.orderBy("_md5", id_col).limit(k)
    w = Window.orderBy("_md5", id_col)
    # ``top`` holds at most k rows, so ranking it in one partition is bounded.
    return top.withColumn("sample_rank", F.row_number().over(w).cast("int")).drop("_md5")
