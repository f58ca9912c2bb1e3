"""Reproducible orderings and exact ranks without a single-task global window.

A reproducible shuffle orders rows by the lowercase hexadecimal MD5 of ``"<seed>:<id>"``;
DuckDB and any other engine can recompute it. Exact positions in such an order are found
by counting rows per hash-prefix bucket, adding cumulative bucket offsets, and ranking
only inside each bucket, so no task ever holds more than one bucket of one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Number of leading hex digits of the MD5 used to spread a group over buckets (16**4 buckets).
PREFIX_DIGITS = 4


def md5_key(seed: str, *parts) -> Column:
    """Lowercase hex MD5 of ``seed:part1:part2...`` with numbers in decimal."""
    pieces: list[Column] = [F.lit(f"{seed}:")]
    for k, p in enumerate(parts):
        if k:
            pieces.append(F.lit(":"))
        pieces.append((F.col(p) if isinstance(p, str) else p).cast("string"))
    return F.md5(F.concat(*pieces))


def hex_bucket(key: Column, digits: int = PREFIX_DIGITS) -> Column:
    """Monotone bucket of a hex string: its first ``digits`` digits as an integer."""
    return F.conv(F.substring(key, 1, digits), 16, 10).cast("int")


def numeric_bucket(value: Column, lo: float, hi: float, n_buckets: int = 16**PREFIX_DIGITS) -> Column:
    """Monotone equal-width bucket of a numeric column between known bounds."""
    width = (float(hi) - float(lo)) / n_buckets or 1.0
    b = F.floor((value.cast("double") - F.lit(float(lo))) / F.lit(width))
    return F.least(F.greatest(b, F.lit(0)), F.lit(n_buckets - 1)).cast("int")


def exact_rank(
    df: DataFrame,
    order: Sequence[Column],
    bucket: Column,
    group: Sequence[str] = (),
    rank_col: str = "_rank",
    size_col: str = "_n",
) -> DataFrame:
    """Add the 0-based position of each row in ``order`` within ``group`` and the group size.

    ``bucket`` must be monotone in ``order`` (equal sort keys share a bucket). Work per task
    is bounded by one bucket of one group; the bucket-count table is aggregated, not collected.
    The rows have to meet by bucket for the ranking anyway, so they also meet the counts there:
    sizes estimated for arrays and copied rows are far too low to let either side be broadcast.
    """
    group = list(group)
    b = df.withColumn("_bkt", bucket)
    counts = b.groupBy(*group, "_bkt").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*group).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    offsets = counts.select(
        *group,
        "_bkt",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"),
        F.sum("_cnt").over(whole).alias(size_col),
    )
    inner = Window.partitionBy(*group, "_bkt").orderBy(*order)
    ranked = b.join(offsets.hint("merge"), on=[*group, "_bkt"], how="inner")
    return ranked.withColumn(rank_col, (F.col("_off") + F.row_number().over(inner) - 1).cast("long")).drop(
        "_bkt", "_off"
    )


def md5_rank(
    df: DataFrame,
    seed: str,
    id_col: str,
    group: Sequence[str] = (),
    extra: Sequence = (),
    rank_col: str = "_rank",
    size_col: str = "_n",
) -> DataFrame:
    """Exact rank by MD5 of ``seed:[extra:]id`` ascending, ties by id, within ``group``."""
    key = md5_key(seed, *extra, id_col)
    keyed = df.withColumn("_md5", key)
    out = exact_rank(
        keyed,
        [F.col("_md5"), F.col(id_col)],
        hex_bucket(F.col("_md5")),
        group=group,
        rank_col=rank_col,
        size_col=size_col,
    )
    return out.drop("_md5")


def consecutive_fold(rank: Column, n: Column, k: int) -> Column:
    """Fold of a 0-based rank when n rows are dealt into k consecutive runs.

    The first ``n mod k`` folds hold ``floor(n / k) + 1`` rows, the others ``floor(n / k)``.
    """
    q = F.floor(n / F.lit(k))
    r = n - q * F.lit(k)
    big = r * (q + F.lit(1))
    return F.when(rank < big, F.floor(rank / (q + F.lit(1)))).otherwise(
        r + F.floor((rank - big) / F.greatest(q, F.lit(1)))
    ).cast("int")
