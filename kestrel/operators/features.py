"""Feature preparation over ``array<double>`` feature columns.

Per-position statistics are one distributed aggregation over (position, value) rows; the
resulting d numbers are applied back with constant arrays, so no row is shuffled to scale it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.ordering import exact_rank, numeric_bucket
from kestrel.functions.vectors import as_vector, const_vector


def feature_table(df: DataFrame, columns: Sequence[str], class_col: str) -> tuple[DataFrame, list[str]]:
    """Named columns into one ``features`` array plus a 0-based class index.

    The class index is the position of the class value in the sorted distinct values
    (code-point order); the class list is model state and is returned with the table.
    """
    classes = sorted(r[0] for r in df.select(class_col).where(F.col(class_col).isNotNull()).distinct().collect())
    names = F.array(*[F.lit(c) for c in classes]) if classes else F.array().cast("array<string>")
    out = df.select(
        "*",
        as_vector(columns).alias("features"),
        (F.array_position(names, F.col(class_col)) - 1).cast("int").alias("label"),
    )
    return out, classes


def position_stats(df: DataFrame, features: str = "features") -> DataFrame:
    """Per array position: n, mean, population deviation, min and max."""
    long = df.select(F.posexplode(features).alias("pos", "x"))
    return long.groupBy("pos").agg(
        F.count("x").alias("n"),
        F.avg("x").alias("mean"),
        F.stddev_pop("x").alias("sd"),
        F.min("x").alias("lo"),
        F.max("x").alias("hi"),
    )


def _stats_arrays(df: DataFrame, features: str) -> dict[str, np.ndarray]:
    rows = sorted(position_stats(df, features).collect(), key=lambda r: r["pos"])
    return {k: np.array([r[k] for r in rows], dtype=np.float64) for k in ("n", "mean", "sd", "lo", "hi")}


def _nonzero(v: np.ndarray) -> np.ndarray:
    return np.where(v == 0, 1.0, v)


def apply_affine(df: DataFrame, shift: Sequence[float], scale: Sequence[float], features: str = "features") -> DataFrame:
    """Replace ``features`` by (x - shift) / scale elementwise."""
    sh, sc = const_vector(shift), const_vector(scale)
    scaled = F.zip_with(F.zip_with(F.col(features), sh, lambda x, m: x - m), sc, lambda x, s: x / s)
    return df.withColumn(features, scaled)


def standard_scale(df: DataFrame, features: str = "features") -> DataFrame:
    """(x - mean) / population deviation per position; a zero deviation divides by 1."""
    st = _stats_arrays(df, features)
    return apply_affine(df, st["mean"], _nonzero(st["sd"]), features)


def minmax_scale(df: DataFrame, features: str = "features") -> DataFrame:
    """(x - min) / (max - min) per position; a constant position becomes 0."""
    st = _stats_arrays(df, features)
    return apply_affine(df, st["lo"], _nonzero(st["hi"] - st["lo"]), features)


def l2_normalize(df: DataFrame, features: str = "features") -> DataFrame:
    """Each row divided by its Euclidean length; all-zero rows unchanged."""
    norm = F.sqrt(F.aggregate(F.col(features), F.lit(0.0), lambda s, x: s + x * x))
    return df.withColumn(
        features, F.when(norm > 0, F.transform(F.col(features), lambda x: x / norm)).otherwise(F.col(features))
    )


def nonnegative_scale(df: DataFrame, features: str = "features") -> DataFrame:
    """x / population deviation per position, then minus the single global minimum."""
    st = _stats_arrays(df, features)
    sd = _nonzero(st["sd"])
    scaled = apply_affine(df, np.zeros_like(sd), sd, features)
    m = scaled.select(F.array_min(features).alias("m")).agg(F.min("m")).collect()[0][0]
    return scaled.withColumn(features, F.transform(F.col(features), lambda x: x - F.lit(float(m))))


def polynomial_expand(df: DataFrame, features: str = "features") -> DataFrame:
    """Degree-2 expansion without bias: x_0..x_{d-1}, then x_i x_j for i <= j by i then j."""
    d = df.select(F.size(features).alias("d")).first()["d"]
    x = F.col(features)
    prods = [F.get(x, i) * F.get(x, j) for i in range(d) for j in range(i, d)]
    return df.withColumn(features, F.concat(x, F.array(*prods)))


def polynomial_names(names: Sequence[str]) -> list[str]:
    """Term names of ``polynomial_expand``: 'a', then 'a^2' and 'a*b'."""
    out = list(names)
    for i, a in enumerate(names):
        for b in names[i:]:
            out.append(f"{a}^2" if a == b else f"{a}*{b}")
    return out


def exact_quantiles(long: DataFrame, qs: Sequence[float], accuracy: int = 10000) -> dict[tuple[int, float], float]:
    """Exact linear-interpolation quantiles per ``pos`` of (pos, x) rows, at rank q (n - 1).

    A sketch first brackets each target rank in a narrow value window; only rows inside the
    windows are ranked exactly (bucketed inside each window), and rows below are counted.
    """
    long = long.where(F.col("x").isNotNull())
    margin = 3.0 / accuracy
    probes = sorted({min(1.0, max(0.0, q + s * margin)) for q in qs for s in (-1, 1)} | {0.0, 1.0})
    sk = long.groupBy("pos").agg(
        F.count("x").alias("n"), F.percentile_approx("x", probes, accuracy).alias("v")
    ).collect()
    info = {r["pos"]: (int(r["n"]), dict(zip(probes, r["v"]))) for r in sk}
    windows = []
    for pos, (n, v) in info.items():
        for qi, q in enumerate(qs):
            lo = v[0.0] if q - margin <= 0 else v[max(0.0, q - margin)]
            hi = v[1.0] if q + margin >= 1 else v[min(1.0, q + margin)]
            windows.append((pos, qi, float(lo), float(hi)))
    spark = long.sparkSession
    win = spark.createDataFrame(windows, "pos int, qi int, lo double, hi double")
    tagged = long.join(F.broadcast(win), "pos")
    below = tagged.groupBy("pos", "qi").agg(F.sum((F.col("x") < F.col("lo")).cast("long")).alias("below"))
    inside = tagged.where((F.col("x") >= F.col("lo")) & (F.col("x") <= F.col("hi")))
    width = (F.col("hi") - F.col("lo")) / F.lit(4096.0)
    bucket = F.least(
        F.floor((F.col("x") - F.col("lo")) / F.when(width > 0, width).otherwise(F.lit(1.0))), F.lit(4095)
    ).cast("int")
    ranked = exact_rank(inside, [F.col("x")], bucket, group=["pos", "qi"])
    counts = {(r["pos"], r["qi"]): int(r["below"]) for r in below.collect()}
    want = []
    for pos, qi, _, _ in windows:
        n = info[pos][0]
        r = qs[qi] * (n - 1)
        lo_r, hi_r = int(np.floor(r)), int(np.ceil(r))
        want.append((pos, qi, lo_r - counts[(pos, qi)], hi_r - counts[(pos, qi)], float(r - lo_r)))
    wdf = spark.createDataFrame(want, "pos int, qi int, r0 long, r1 long, frac double")
    picked = ranked.join(F.broadcast(wdf), ["pos", "qi"]).where(
        (F.col("_rank") == F.col("r0")) | (F.col("_rank") == F.col("r1"))
    )
    vals: dict[tuple[int, int], dict[int, float]] = {}
    for r in picked.select("pos", "qi", "_rank", "x", "r0", "r1", "frac").collect():
        vals.setdefault((r["pos"], r["qi"]), {"frac": r["frac"], "r0": r["r0"], "r1": r["r1"]})[r["_rank"]] = r["x"]
    out = {}
    for (pos, qi), v in vals.items():
        a, b = v[v["r0"]], v[v["r1"]]
        out[(pos, qs[qi])] = a + (b - a) * v["frac"]
    return out


def robust_scale(df: DataFrame, dim: int, features: str = "features") -> DataFrame:
    """(x - median) / (q75 - q25) per position; a zero range divides by 1."""
    long = df.select(F.posexplode(features).alias("pos", "x"))
    q = exact_quantiles(long, [0.25, 0.5, 0.75])
    med = np.array([q[(j, 0.5)] for j in range(dim)])
    iqr = np.array([q[(j, 0.75)] - q[(j, 0.25)] for j in range(dim)])
    return apply_affine(df, med, _nonzero(iqr), features)


def approx_quartiles(df: DataFrame, features: str = "features", accuracy: int = 10000) -> DataFrame:
    """Per position: sketch-based q25, median, q75 with rank error at most n / accuracy."""
    long = df.select(F.posexplode(features).alias("feature", "x"))
    return long.groupBy("feature").agg(F.percentile_approx("x", [0.25, 0.5, 0.75], accuracy).alias("q")).select(
        F.col("feature").cast("int").alias("feature"),
        F.col("q")[0].alias("q25"),
        F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q75"),
    )


def bin_bounds(df: DataFrame, columns: Sequence[str], bins: int) -> dict[str, tuple[float, float, float]]:
    """Lower bound, upper bound and bin width of every column; a constant column gets half a unit on either side."""
    aggs = []
    for c in columns:
        aggs += [F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}")]
    b = df.agg(*aggs).collect()[0]
    bounds = {}
    for c in columns:
        lo, hi = float(b[f"lo_{c}"]), float(b[f"hi_{c}"])
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        bounds[c] = (lo, hi, (hi - lo) / bins)
    return bounds


def pair_histograms(df: DataFrame, columns: Sequence[str], group: str, bins: int = 20) -> DataFrame:
    """Joint histograms of every two columns per group value (null is a group), empty cells kept."""
    bounds = bin_bounds(df, columns, bins)
    place = {c: F.least(F.floor((F.col(c) - F.lit(lo)) / F.lit(w)), F.lit(bins - 1)).cast("int") for c, (lo, _, w) in bounds.items()}
    pairs = [(x, y) for k, x in enumerate(columns) for y in columns[k + 1 :]]
    cells = F.array(*(F.struct(F.lit(x).alias("feature_x"), F.lit(y).alias("feature_y"), place[x].alias("bin_x"), place[y].alias("bin_y")) for x, y in pairs))
    counts = df.select(F.col(group).alias("species"), F.inline(cells)).groupBy("species", "feature_x", "feature_y", "bin_x", "bin_y")
    every = F.array(*(F.struct(F.lit(x).alias("feature_x"), F.lit(y).alias("feature_y")) for x, y in pairs))
    # Every cell of every group once with a count of zero, so that empty ones are kept.
    spine = df.select(F.col(group).alias("species")).distinct().select("species", F.inline(every))
    for axis in ("bin_x", "bin_y"):
        spine = spine.withColumn(axis, F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    zero = spine.withColumn("n", F.lit(0).cast("bigint"))
    found = counts.agg(F.count("*").alias("n")).unionByName(zero)
    keys = ["feature_x", "feature_y", "species", "bin_x", "bin_y"]
    return found.groupBy(*keys).agg(F.sum("n").alias("n"))


def feature_histograms(df: DataFrame, columns: Sequence[str], group: str, bins: int = 20) -> DataFrame:
    """Equal-width histograms per named column and group value (null is a group), empty bins kept."""
    bounds = bin_bounds(df, columns, bins)
    long = df.select(
        F.col(group).alias("species"),
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("feature"),
                        F.least(
                            F.floor((F.col(c) - F.lit(bounds[c][0])) / F.lit(bounds[c][2])), F.lit(bins - 1)
                        ).cast("int").alias("bin"),
                    )
                    for c in columns
                ]
            )
        ).alias("fb"),
    ).select("species", "fb.feature", "fb.bin")
    counts = long.groupBy("feature", "species", "bin").agg(F.count(F.lit(1)).alias("n"))
    lo_map = F.create_map(*[x for c in columns for x in (F.lit(c), F.lit(bounds[c][0]))])
    w_map = F.create_map(*[x for c in columns for x in (F.lit(c), F.lit(bounds[c][2]))])
    groups = df.select(F.col(group).alias("species")).distinct()
    spine = groups.select(
        "species", F.explode(F.array(*[F.lit(c) for c in columns])).alias("feature")
    ).select("feature", "species", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    c = counts.select(
        F.col("feature").alias("c_feature"), F.col("species").alias("c_species"), F.col("bin").alias("c_bin"), "n"
    )
    # Null-safe on the group: unlabelled rows form their own group.
    cond = (
        (spine.feature == c.c_feature) & spine.species.eqNullSafe(c.c_species) & (spine.bin == c.c_bin)
    )
    return spine.join(c, cond, "left").select(
        "feature",
        "species",
        F.col("bin").cast("int").alias("bin"),
        (lo_map[F.col("feature")] + F.col("bin") * w_map[F.col("feature")]).alias("lower"),
        (lo_map[F.col("feature")] + (F.col("bin") + 1) * w_map[F.col("feature")]).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )
