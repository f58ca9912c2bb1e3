"""Real-valued k-means, density-based clustering and kernel density estimation.

Iterations keep only model-sized state on the driver (k centres); every pass over the rows is
a distributed aggregation. Neighbourhoods come from the grid-blocked joins of ``neighbors``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.ordering import md5_key
from kestrel.functions.vectors import const_matrix
from kestrel.operators.components import connected_components
from kestrel.operators import neighbors as nb
from kestrel.session import adaptive_off, checkpoint_root


def nearest(features: str, centres: Sequence[Sequence[float]]) -> F.Column:
    """Struct (d2, cluster) of the nearest centre by squared distance; lowest index on ties."""
    cm = const_matrix(centres)

    def cand(c, i):
        d2 = F.aggregate(F.zip_with(F.col(features), c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, v: s + v)
        return F.struct(d2.alias("d2"), i.alias("cluster"))

    return F.array_min(F.transform(cm, cand))


def first_distinct_vectors(df: DataFrame, features: str, id_col: str, k: int, seed: int = 0) -> list[list[float]]:
    """The first k distinct vectors in MD5 order of ``seed:id`` (ties by id)."""
    key = F.struct(md5_key(str(seed), id_col).alias("m"), F.col(id_col).alias("i"))
    firsts = df.groupBy(features).agg(F.min(key).alias("_first"))
    rows = firsts.orderBy("_first").limit(k).collect()
    return [list(map(float, r[features])) for r in rows]


@dataclass
class LloydRun:
    centres: list[list[float]]
    steps: int
    converged: bool


def _nearest_centres(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Index of the nearest centre of every row, summed as ``nearest`` does; lowest index on ties."""
    d2 = np.zeros((len(centres), len(x)))
    for column, at in zip(x.T, centres.T):
        gap = column - at[:, None]
        d2 += gap * gap
    return d2.argmin(axis=0)


def _cluster_sums(dim: int, centres: Sequence[Sequence[float]], before: Sequence[Sequence[float]] | None):
    """Per nearest centre: its rows, those that were nearest to another one ``before``, and the sum of their vectors."""
    now, then = np.array(centres), None if before is None else np.array(before)

    def run(batches):
        n, changed, total = np.zeros(len(now), int), np.zeros(len(now), int), np.zeros((len(now), dim))
        for batch in batches:
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False).reshape(-1, dim)
            own = _nearest_centres(x, now)
            moved = np.ones(len(x), bool) if then is None else own != _nearest_centres(x, then)
            n += np.bincount(own, minlength=len(now))
            changed += np.bincount(own[moved], minlength=len(now))
            for c in np.unique(own):
                total[c] += x[own == c].sum(axis=0)
        held = np.flatnonzero(n)
        columns = [pa.array(held, pa.int32()), pa.array(n[held]), pa.array(changed[held]), pa.array(list(total[held]), pa.list_(pa.float64()))]
        yield pa.RecordBatch.from_arrays(columns, ["c", "n", "ch", "v"])

    return run


def lloyd(df: DataFrame, features: str, dim: int, centres: Sequence[Sequence[float]], max_steps: int = 300) -> LloydRun:
    """Lloyd iterations until a step changes no assignment, or ``max_steps``.

    Each pass assigns rows with the current centres and, in the same scan, with the previous
    ones, so the number of changed assignments is counted without storing assignments. Only the
    sums of every cluster leave a task.
    """
    data = df.select(features).persist(StorageLevel.MEMORY_AND_DISK)
    cur = [list(map(float, c)) for c in centres]
    prev: list[list[float]] | None = None
    steps, converged = 0, False
    try:
        with adaptive_off(df.sparkSession):
            while steps < max_steps:
                sums = data.mapInArrow(_cluster_sums(dim, cur, prev), "c int, n long, ch long, v array<double>")
                sums = sums.select("c", "n", "ch", array_to_vector("v").alias("v"))
                sums = sums.repartition(min(len(cur), df.sparkSession.sparkContext.defaultParallelism), "c").groupBy("c")
                agg = sums.agg(F.sum("n").alias("n"), F.sum("ch").alias("ch"), Summarizer.sum(F.col("v")).alias("s")).collect()
                steps += 1
                n_changed = sum(int(r["ch"]) for r in agg)
                new = [list(c) for c in cur]
                for r in agg:
                    new[r["c"]] = (r["s"].toArray() / r["n"]).tolist()
                if prev is not None and n_changed == 0:
                    converged = True
                    break
                prev, cur = cur, new
    finally:
        data.unpersist()
    return LloydRun(cur, steps, converged)


def assign_real(df: DataFrame, features: str, centres: Sequence[Sequence[float]]) -> DataFrame:
    """Add ``cluster`` and squared distance ``d2`` to the nearest centre."""
    return df.withColumn("_n", nearest(features, centres)).select(
        "*", F.col("_n.cluster").alias("cluster"), F.col("_n.d2").alias("d2")
    ).drop("_n")


def exemplars(assigned: DataFrame, id_col: str, n: int = 5, digits: int | None = None) -> DataFrame:
    """(cluster, kind, rank, id, distance): the n nearest and n farthest members per cluster.

    Equal distances go by id; with ``digits``, those equal to so many decimals.
    """
    distance = F.col("d2") if digits is None else F.round(F.sqrt("d2"), digits)
    near = Window.partitionBy("cluster").orderBy(distance, F.col(id_col))
    far = Window.partitionBy("cluster").orderBy(distance.desc(), F.col(id_col))
    a = assigned.select("cluster", id_col, "d2")
    lo = a.withColumn("rank", F.row_number().over(near)).where(F.col("rank") <= n).withColumn("kind", F.lit("nearest"))
    hi = a.withColumn("rank", F.row_number().over(far)).where(F.col("rank") <= n).withColumn("kind", F.lit("farthest"))
    return lo.unionByName(hi).select(
        F.col("cluster").cast("int"), "kind", F.col("rank").cast("int"), F.col(id_col), F.sqrt("d2").alias("distance")
    )


def dbscan(points: DataFrame, id_col: str, eps2: float, min_samples: int, dim: int = 2) -> DataFrame:
    """(id, cluster, is_core) by density-based clustering; noise is -1.

    Identical points are collapsed to weighted locations first; neighbours are pairs of
    locations with squared distance <= eps2 (grid cells of side sqrt(eps2)). Clusters are the
    connected components of core locations, however long their chains are.
    """
    checkpoint_root(points.sparkSession)
    locs = points.groupBy("features").agg(F.count(F.lit(1)).alias("w"), F.min(id_col).alias("loc")).persist()
    eps = math.sqrt(eps2)
    grid = nb.Grid(list(range(dim)), eps, *_bounds(locs, dim))
    pairs = nb.radius_join(locs, locs, F.lit(eps * (1 + 1e-9) + 1e-12), dim, "loc", "loc", grid, carry=["w"])
    pairs = pairs.where(F.col("d2") <= F.lit(eps2)).select(F.col("query_id").alias("a"), F.col("neighbour_id").alias("b"), "w")
    pairs = pairs.persist(StorageLevel.MEMORY_AND_DISK)
    degree = pairs.groupBy("a").agg(F.sum("w").alias("deg"))
    core = degree.where(F.col("deg") >= min_samples).select(F.col("a").alias("loc")).persist()
    edges = (
        pairs.join(core.withColumnRenamed("loc", "a"), "a", "left_semi")
        .join(core.withColumnRenamed("loc", "b"), "b", "left_semi")
        .select("a", "b")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    # Core locations without another one in reach are clusters of their own.
    groups = connected_components(edges)
    core_labels = core.join(groups, F.col("loc") == F.col("node"), "left").select(
        "loc", F.coalesce("component", "loc").alias("cluster")
    )
    border = (
        pairs.join(core_labels.withColumnRenamed("loc", "b"), "b")
        .groupBy("a")
        .agg(F.min("cluster").alias("bc"))
        .withColumnRenamed("a", "loc")
    )
    loc_out = (
        locs.select("features", "loc")
        .join(core_labels, "loc", "left")
        .join(border, "loc", "left")
        .select(
            "features",
            F.coalesce(F.col("cluster"), F.col("bc"), F.lit(-1)).cast("long").alias("cluster"),
            F.col("cluster").isNotNull().alias("is_core"),
        )
    )
    return points.join(loc_out, "features").select(id_col, "cluster", "is_core")


def _bounds(df: DataFrame, dim: int) -> tuple[list[float], list[float]]:
    aggs = []
    for j in range(dim):
        aggs += [F.min(F.get(F.col("features"), j)).alias(f"lo{j}"), F.max(F.get(F.col("features"), j)).alias(f"hi{j}")]
    r = df.agg(*aggs).collect()[0]
    return [float(r[f"lo{j}"]) for j in range(dim)], [float(r[f"hi{j}"]) for j in range(dim)]


def kernel_density(
    queries: DataFrame, train: DataFrame, id_col: str, class_col: str, dim: int, bandwidth: float
) -> DataFrame:
    """(id, class, log_density): Gaussian KDE of each class's training rows at every query.

    Identical training points are weighted locations and identical queries are evaluated once.
    Per (query location, class) the nearest training location gives the largest kernel term;
    only locations whose term is within exp(-(40 + ln m)) of it can change the sum in double
    precision, so the sum runs over a radius join of that reach. The log-sum-exp keeps far
    queries finite.
    """
    h2 = bandwidth * bandwidth
    sizes = {r[class_col]: int(r["m"]) for r in train.groupBy(class_col).agg(F.count(F.lit(1)).alias("m")).collect()}
    classes = sorted(sizes)
    locs = train.groupBy(class_col, "features").agg(F.count(F.lit(1)).alias("w"), F.min(id_col).alias("_loc")).persist()
    qlocs = queries.select("features").distinct().withColumn("_qloc", F.xxhash64("features"))
    qlocs = qlocs.select("_qloc", "features", F.explode(F.array(*[F.lit(c) for c in classes])).alias(class_col)).persist()
    grid = nb.fit_grid(locs, "features", dim, 8, p=dim)
    qk = qlocs.withColumn("_qid", F.struct("_qloc", class_col, "features"))
    near = nb.knn_join(qk, locs, 1, dim, "_qid", "_loc", part=class_col)
    near = near.select(F.col("query_id").alias("_qid"), (F.col("distance") * F.col("distance")).alias("dmin2"))
    m_of = F.create_map(*[x for c in classes for x in (F.lit(c), F.lit(sizes[c]))])
    reach = F.sqrt(F.col("dmin2") + F.lit(2 * h2) * (F.lit(40.0) + F.log(m_of[F.col(class_col)]))) + F.lit(1e-6)
    qr = qk.join(near, "_qid").withColumn("_r", reach)
    pairs = nb.radius_join(qr, locs, F.col("_r"), dim, "_qid", "_loc", grid, part=class_col, carry=["w"])
    z = pairs.select(F.col("query_id").alias("_qid"), (-F.col("d2") / F.lit(2 * h2)).alias("z"), "w")
    mx = z.groupBy("_qid").agg(F.max("z").alias("mz"))
    lse = z.join(mx, "_qid").groupBy("_qid", "mz").agg(F.sum(F.col("w") * F.exp(F.col("z") - F.col("mz"))).alias("s"))
    dens = lse.select(
        F.col("_qid.features").alias("features"),
        F.col("_qid").getField(class_col).alias(class_col),
        (
            F.col("mz")
            + F.log("s")
            - F.log(m_of[F.col("_qid").getField(class_col)].cast("double"))
            - F.lit(math.log(2 * math.pi * h2))
        ).alias("log_density"),
    )
    return queries.select(id_col, "features").join(dens, "features").select(id_col, class_col, "log_density")


def density_range(
    points: DataFrame, id_col: str, class_col: str, bandwidth: float, side: int = 48
) -> DataFrame:
    """(class, inside, outside): lowest log density of each class at its own points, highest at those of all others.

    Points have two coordinates. They are first counted in ``side`` x ``side`` equal blocks, however many they are.
    Distances between blocks bound the density of a class everywhere in a block from both sides, so exact
    densities are only needed in blocks that can hold the lowest or highest one.
    """
    (x0, y0), (x1, y1) = _bounds(points, 2)
    width = [max(hi - lo, 1e-300) / side for lo, hi in ((x0, x1), (y0, y1))]
    at = lambda j, lo: F.least(F.floor((F.get("features", F.lit(j)) - F.lit(lo)) / F.lit(width[j])), F.lit(side - 1)).cast("int")
    placed = points.withColumn("block", at(0, x0) * side + at(1, y0))
    counts = placed.groupBy(class_col, "block").count().toPandas()
    blocks = np.unique(counts["block"])
    across = [np.abs(np.subtract.outer(k, k)) for k in (blocks // side, blocks % side)]
    near, far = (sum((np.maximum(gap + step, 0) * w) ** 2 for gap, w in zip(across, width)) for step in (-1, 1))
    wanted = []
    for name, own in counts.groupby(class_col):
        weight = np.zeros(len(blocks))
        weight[np.searchsorted(blocks, own["block"])] = own["count"]
        # Log densities up to a constant, with a margin for rounding.
        low, high = (_log_sum(np.log(weight, where=weight > 0, out=np.full(len(weight), -np.inf)) - d2 / (2 * bandwidth**2)) for d2 in (far, near))
        others = np.isin(blocks, counts["block"][counts[class_col] != name])
        inside = (weight > 0) & (low <= high[weight > 0].min() + 1e-6)
        outside = others & (high >= low[others].max(initial=-np.inf) - 1e-6)
        wanted += [(name, int(block)) for block in blocks[inside | outside]]
    # At most one row per block and class.
    kind = points.schema[class_col].dataType.simpleString()
    wanted = points.sparkSession.createDataFrame(wanted, f"of {kind}, block int")
    asked = placed.join(F.broadcast(wanted.select("block").distinct()), "block", "left_semi").persist()
    density = kernel_density(asked, points, id_col, class_col, 2, bandwidth).withColumnRenamed(class_col, "of")
    density = density.join(asked.select(id_col, class_col, "block"), id_col).join(F.broadcast(wanted), ["of", "block"], "left_semi")
    own = F.col("of") == F.col(class_col)
    return density.groupBy(F.col("of").alias(class_col)).agg(
        F.min(F.when(own, F.col("log_density"))).alias("inside"), F.max(F.when(~own, F.col("log_density"))).alias("outside")
    )


def _log_sum(z: np.ndarray) -> np.ndarray:
    """Logarithm of the sum of exponentials in each row."""
    top = z.max(axis=1)
    return top + np.log(np.exp(z - top[:, None]).sum(axis=1))


# About this many clusters are merged by one task; when no more are left, Ward merging ends on the driver.
WARD_FINISH = 6000


def ward_cuts(points: DataFrame, id_col: str, dim: int, max_clusters: int, finish: int = WARD_FINISH) -> DataFrame:
    """(n_clusters, id, cluster) of Ward's hierarchical clustering of all rows, cut into 1 .. ``max_clusters`` clusters.

    A cluster is named by its smallest id. Merging two clusters costs w_a w_b / (w_a + w_b) times the squared
    distance of their centroids. Clusters that are each other's cheapest partner can merge at once without
    changing the tree. So every round cuts space into blocks of up to about ``finish`` clusters, and each block
    merges for as long as no cluster outside can be a cheaper partner. The next round cuts in other directions.
    The last ``finish`` clusters merge on the driver. Equal rows start as one cluster; equal costs go to the
    smaller id. Fewer different rows than clusters end the cuts earlier.
    """
    checkpoint_root(points.sparkSession)
    live = points.groupBy("features").agg(F.min(id_col).alias("node"), F.count("*").cast("double").alias("w"))
    leaves = live.withColumn("height", F.lit(0.0)).checkpoint()
    live, n, merges = leaves, leaves.count(), []
    while n > finish:
        done = _merge_blocks(live, dim, n, math.ceil(math.log2(n / finish)), len(merges)).checkpoint()
        merges.append(done.where("other is not null").select("node", "other", "height", "step"))
        live = done.where("other is null").select("features", "node", "w", "height")
        n = live.count()
    rest = live.orderBy("node").toArrow()
    last = _merge_clusters(*_cluster_columns(rest, dim))[0]
    last = [(a, b, height, (len(merges) << 32) + step) for a, b, height, step in last]
    edges = points.sparkSession.createDataFrame(last, "node bigint, other bigint, height double, step bigint")
    for each in merges:
        edges = edges.union(each)

    # Undoing the highest merges leaves the finest cut; the coarser ones put them back one by one.
    top = edges.orderBy(F.desc("height"), F.desc("step"), "other").limit(max_clusters - 1).collect()
    kept = edges.where(~F.col("other").isin([r["other"] for r in top])) if top else edges
    groups = connected_components(kept.select(F.col("node").alias("a"), F.col("other").alias("b")))
    fine = leaves.join(groups, "node", "left").select("features", F.coalesce("component", "node").alias("fine"))
    names = []
    for cut in range(1, len(top) + 2):
        into = {r["other"]: r["node"] for r in top[cut - 1 :]}
        for name in {r["other"] for r in top}:
            whole = name
            while whole in into:
                whole = into[whole]
            names.append((cut, name, whole))
    spark = points.sparkSession
    names = spark.createDataFrame(names, "n_clusters int, fine bigint, cluster bigint")
    cuts = fine.withColumn("n_clusters", F.explode(F.sequence(F.lit(1), F.lit(len(top) + 1))))
    cuts = cuts.join(F.broadcast(names), ["n_clusters", "fine"], "left")
    cuts = cuts.select("features", "n_clusters", F.coalesce("cluster", "fine").alias("cluster"))
    return points.select(id_col, "features").join(cuts, "features").select("n_clusters", id_col, "cluster")


def _cluster_columns(clusters: pa.Table, dim: int) -> tuple[np.ndarray, ...]:
    """Ids, centroids, weights and heights of a table of clusters."""
    x = clusters["features"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)
    return clusters["node"].to_numpy(), x.copy(), clusters["w"].to_numpy().copy(), clusters["height"].to_numpy().copy()


def _merge_blocks(live: DataFrame, dim: int, n: int, depth: int, turn: int) -> DataFrame:
    """The merges found inside ``2**depth`` blocks of space (``node`` takes in ``other``), and the clusters left (no ``other``).

    Space is turned at random before it is cut, by another angle for each ``turn``.
    """
    axes = np.linalg.qr(np.random.default_rng(turn).normal(size=(dim, dim)))[0]
    some = live.select("features").sample(min(1.0, 2**depth * 64 / n), seed=turn).toArrow()["features"]
    cuts = nb.Cuts(nb._matrix(some, dim) @ axes, depth)

    def place(batches):
        for batch in batches:
            at = nb._matrix(batch.column("features"), dim) @ axes
            yield batch.append_column("block", pa.array(cuts.block(at), pa.int32())).append_column("at", pa.array(list(at), pa.list_(pa.float64())))

    fields = "features array<double>, node bigint, w double, height double"
    placed = live.select("features", "node", "w", "height").mapInArrow(place, f"{fields}, block int, at array<double>")
    # Clusters of about the same weight bound those of other weights too loosely, so each has a box of its own.
    edges = [bound(F.get("at", F.lit(j))).alias(f"{bound.__name__}{j}") for bound in (F.min, F.max) for j in range(dim)]
    boxes = placed.groupBy("block", F.floor(F.log2("w"))).agg(F.min("w").alias("w"), *edges).toArrow()
    home, light = boxes["block"].to_numpy(), boxes["w"].to_numpy()
    lo, hi = (np.column_stack([boxes[f"{name}{j}"].to_numpy() for j in range(dim)]) for name in ("min", "max"))

    def merge(clusters: pa.Table) -> pa.Table:
        others = home != clusters["block"][0].as_py()

        def outside(x: np.ndarray, w: np.ndarray) -> np.ndarray:
            least = np.full(len(x), np.inf)
            for i in range(0, len(x) if others.any() else 0, 128):
                at, own = (x[i : i + 128] @ axes)[:, None, :], w[i : i + 128, None]
                gap = np.maximum(np.maximum(lo[others] - at, at - hi[others]), 0)
                least[i : i + 128] = (own * light[others] / (own + light[others]) * (gap**2).sum(axis=2)).min(axis=1)
            return least * (1 - 1e-9)

        found, ids, x, w, height = _merge_clusters(*_cluster_columns(clusters.sort_by("node"), dim), outside)
        node, other, high, step = zip(*found) if found else ((),) * 4
        none = [None] * len(found)
        return pa.table({
            "features": pa.array([*none, *x], pa.list_(pa.float64())),
            "node": pa.array([*node, *ids], pa.int64()),
            "w": pa.array([*none, *w], pa.float64()),
            "height": pa.array([*high, *height], pa.float64()),
            "other": pa.array([*other, *[None] * len(ids)], pa.int64()),
            "step": pa.array([*((turn << 32) + k for k in step), *[None] * len(ids)], pa.int64()),
        })

    return placed.drop("at").groupBy("block").applyInArrow(merge, f"{fields}, other bigint, step bigint")


def _merge_clusters(ids: np.ndarray, x: np.ndarray, w: np.ndarray, height: np.ndarray, outside=None) -> tuple:
    """Merges (node, other, height, step) of clusters in order of their ids, and the columns of those left.

    ``outside`` gives the least cost at which centroids and weights can merge with any cluster that is not listed;
    only cheaper merges are made. A merge changes the cheapest partner only of clusters that had one of the two,
    so few costs are computed again.
    """
    live, best, cost = np.ones(len(ids), bool), np.zeros(len(ids), int), np.full(len(ids), np.inf)
    limit = outside(x, w) if outside else np.full(len(ids), np.inf)
    merges, stale, step = [], np.arange(len(ids)), 0
    while live.sum() > 1:
        cols = np.flatnonzero(live)
        cost[stale] = np.inf
        at_once = max(1, 500_000 // len(cols))
        for i in range(0, len(stale), at_once):
            rows = stale[i : i + at_once]
            d2 = sum((column[rows, None] - column[None, cols]) ** 2 for column in x.T)
            each = w[rows, None] * w[None, cols] / (w[rows, None] + w[None, cols]) * d2
            each[rows[:, None] == cols] = np.inf
            at = each.argmin(axis=1)
            best[rows], cost[rows] = cols[at], each[np.arange(len(rows)), at]
            # The new clusters may be as cheap for others as the partners these have.
            at = each.argmin(axis=0)
            low = each[at, np.arange(len(cols))]
            better = (low < cost[cols]) | ((low == cost[cols]) & (rows[at] < best[cols]))
            best[cols[better]], cost[cols[better]] = rows[at][better], low[better]
        a = cols[(best[best[cols]] == cols) & (best[cols] > cols)]
        a = a[cost[a] < np.minimum(limit[a], limit[best[a]])]
        if not len(a):
            break
        b = best[a]
        height[a] = np.maximum(np.maximum(height[a], height[b]), cost[a])
        merges += [(int(ids[i]), int(ids[j]), float(height[i]), step) for i, j in zip(a, b)]
        x[a] = (x[a] * w[a, None] + x[b] * w[b, None]) / (w[a] + w[b])[:, None]
        w[a] += w[b]
        if outside:
            limit[a] = outside(x[a], w[a])
        live[b] = False
        gone = np.zeros(len(ids), bool)
        gone[a] = gone[b] = True
        stale = np.flatnonzero(live & (gone | gone[best]))
        step += 1
    return merges, ids[live], x[live], w[live], height[live]
