"""Exact nearest-neighbour and radius joins without cross joins.

The nearest-neighbour join cuts the training rows into blocks of nearby rows. A query is compared
with the block nearest to it and then with the blocks that reach into the distance of its ``k``-th
best; neighbours are ordered by (distance rounded to 9 decimals, id). A block is compared by matrix
products, so that candidates never become rows of a join.

The radius join hashes training rows into grid cells over the ``p`` widest coordinates. A query
looks only in the 3^p cells around its own, on a level whose cells are at least as wide as its radius.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.vectors import squared_distance
from kestrel.session import checkpoint_root

# Slack added to a rounded distance before comparing it with the searched radius.
ROUND_SLACK = 1e-9
# Up to this many dimensions, distances are written out per coordinate (compiled code).
UNROLL_DIMS = 128
# Distances held at once, and queries compared at once with a block of training rows.
CELLS = 1 << 22
QUERIES = 1 << 13


def sq_dist(a: str, b: str, dim: int) -> F.Column:
    """Squared Euclidean distance of two array columns of length ``dim``."""
    if dim > UNROLL_DIMS:
        return squared_distance(a, b)
    terms = [(F.get(F.col(a), j) - F.get(F.col(b), j)) * (F.get(F.col(a), j) - F.get(F.col(b), j)) for j in range(dim)]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def lowest_ids_per_location(train: DataFrame, features: str, t_id: str, k: int, keys: Sequence[str]) -> DataFrame:
    """Keep the k smallest ids of every (key, location): rows at one location tie on distance,
    so no query can need more than the k smallest of them."""
    w = Window.partitionBy(*keys, features).orderBy(t_id)
    return train.withColumn("_dup", F.row_number().over(w)).where(F.col("_dup") <= k).drop("_dup")


@dataclass
class Grid:
    dims: list[int]
    size: float
    lo: list[float]
    hi: list[float]

    def side(self, level: int) -> float:
        return self.size * (2.0**level)

    def cell(self, features: str, level: int = 0) -> F.Column:
        """Cell of a row, after moving it to the nearest point of the training box.

        That move brings it no further from any training row in any coordinate, so the cells
        around it still hold every training row within one side of the original row.
        """
        s = F.lit(self.side(level))
        inside = [
            F.greatest(F.least(F.get(F.col(features), j), F.lit(hi)), F.lit(lo)) for j, lo, hi in zip(self.dims, self.lo, self.hi)
        ]
        return F.array(*[F.floor(x / s).cast("long") for x in inside])

    def top_level(self) -> int:
        """A level whose side exceeds the whole extent: its 3^p cube around any cell of the
        bounding box covers every training row."""
        extent = max([h - l for l, h in zip(self.lo, self.hi)] + [self.size])
        return max(0, math.ceil(math.log2(extent / self.size)) + 1)


def fit_grid(train: DataFrame, features: str, dim: int, k: int, p: int = 3, size: float | None = None) -> Grid:
    """Choose the p widest coordinates and a cell side giving about 2k rows per occupied cell."""
    stats = train.select(F.posexplode(features).alias("pos", "x")).groupBy("pos").agg(
        F.min("x").alias("lo"), F.max("x").alias("hi"), F.count("x").alias("n")
    ).collect()
    by = {r["pos"]: r for r in stats}
    n = max((r["n"] for r in stats), default=0)
    spans = sorted(((float(by[j]["hi"] - by[j]["lo"]) if j in by else 0.0, j) for j in range(dim)), reverse=True)
    dims = [j for _, j in spans[: min(p, dim)]]
    lo = [float(by[j]["lo"]) if j in by else 0.0 for j in dims]
    hi = [float(by[j]["hi"]) if j in by else 0.0 for j in dims]
    if size is None:
        live = [h - l for l, h in zip(lo, hi) if h > l]
        cells = max(n / max(2 * k, 1), 1.0)
        size = (math.prod(live) / cells) ** (1.0 / len(live)) if live else 1.0
        size = size if size > 0 else 1.0
    return Grid(dims, float(size), lo, hi)


def _cube(df: DataFrame, grid: Grid, level: int, radius_cells: F.Column | None = None) -> DataFrame:
    """Explode each row into the cells around its own at ``level``: ``_key`` = cell + offset."""
    out = df.withColumn("_cell", grid.cell("_qv", level))
    r = radius_cells if radius_cells is not None else F.lit(1)
    out = out.withColumn("_ring", r)
    for i in range(len(grid.dims)):
        out = out.withColumn(f"_o{i}", F.explode(F.sequence(-F.col("_ring"), F.col("_ring"))))
    key = F.array(*[F.get(F.col("_cell"), i) + F.col(f"_o{i}") for i in range(len(grid.dims))])
    return out.withColumn("_key", key).drop(*[f"_o{i}" for i in range(len(grid.dims))], "_cell", "_ring")


def _matrix(column, dim: int) -> np.ndarray:
    """An Arrow column of arrays as rows of doubles; missing values become NaN, which is near nothing."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False).reshape(-1, dim)


class Cuts:
    """Halves space again and again at the median of the widest coordinate of some points."""

    def __init__(self, points: np.ndarray, depth: int):
        self.depth = depth
        self.axis, self.at = np.zeros(2**depth - 1, int), np.zeros(2**depth - 1)
        parts = [points]
        for node in range(2**depth - 1):
            part = parts[node]
            if len(part):
                j = int(np.argmax(part.max(axis=0) - part.min(axis=0)))
                self.axis[node], self.at[node] = j, np.median(part[:, j])
            right = part[:, self.axis[node]] > self.at[node]
            parts += [part[~right], part[right]]

    def block(self, x: np.ndarray) -> np.ndarray:
        """Number of the part of space that holds each row."""
        node = np.zeros(len(x), int)
        for _ in range(self.depth):
            node = 2 * node + 1 + (x[np.arange(len(x)), self.axis[node]] > self.at[node])
        return node - (2**self.depth - 1)


@dataclass
class Boxes:
    """The blocks of one part of the training rows: number, row count and bounds of each."""

    block: np.ndarray
    rows: np.ndarray
    lo: np.ndarray
    hi: np.ndarray

    def gaps(self, x: np.ndarray) -> np.ndarray:
        """Least distance of every row to every block."""
        out = np.empty((len(x), len(self.block)))
        for i, (lo, hi) in enumerate(zip(self.lo, self.hi)):
            out[:, i] = np.sqrt((np.maximum(np.maximum(lo - x, x - hi), 0) ** 2).sum(axis=1))
        return out

    def first(self, x: np.ndarray, k: int) -> list[list[int]]:
        """The nearest block with ``k`` rows for every row; without such a block, all of them."""
        full = self.rows >= k
        if not full.any():
            return [self.block.tolist()] * len(x)
        return self.block[full][np.argmin(self.gaps(x)[:, full], axis=1)].reshape(-1, 1).tolist()

    def within(self, x: np.ndarray, reach: np.ndarray) -> list[list[int]]:
        """The blocks that may hold rows within ``reach`` of every row."""
        near = self.gaps(x) * (1 - 1e-12) <= (reach + 2 * ROUND_SLACK)[:, None]
        return [self.block[row].tolist() for row in near]


def _fit_blocks(t: DataFrame, dim: int, keys: Sequence[str]) -> tuple[DataFrame, dict]:
    """``t`` with the ``_block`` of every row, and the Boxes of every part (of None without parts).

    The cuts are placed by some 64 rows a block; every row is then put into its block and bounds it.
    """
    size = min(max(512 * dim, 4096), 32768)
    depth = max(0, math.ceil(math.log2(max(t.count(), 1) / size)))
    points = _matrix(t.select("_tv").sample(min(1.0, 64 / size), seed=0).toArrow()["_tv"], dim) if depth else np.empty((0, dim))
    cuts = Cuts(points[np.isfinite(points).all(axis=1)], depth)

    @F.arrow_udf("int")
    def block(vectors: pa.Array) -> pa.Array:
        return pa.array(cuts.block(_matrix(vectors, dim)), pa.int32())

    placed = t.withColumn("_block", block("_tv"))

    at = lambda j: F.nanvl(F.get("_tv", F.lit(j)), F.lit(None).cast("double"))
    bounds = [F.array(*[f(at(j)) for j in range(dim)]).alias(name) for f, name in ((F.min, "lo"), (F.max, "hi"))]
    found: dict = {}
    for row in placed.groupBy(*keys, "_block").agg(F.count(F.lit(1)).alias("n"), *bounds).collect():
        found.setdefault(row[keys[0]] if keys else None, []).append((row["_block"], row["n"], row["lo"], row["hi"]))
    return placed, {part: Boxes(*(np.array(column, kind) for column, kind in zip(zip(*rows), (int, int, float, float)))) for part, rows in found.items()}


def _per_part(pick, boxes: dict, vectors: pa.Array, part: pa.Array | None, dim: int, *more: np.ndarray) -> pa.Array:
    """The blocks that ``pick`` names for every row, among those of the row's own part."""
    x = _matrix(vectors, dim)
    own = np.array(part.to_pylist() if part is not None else [None] * len(x), object)
    out: list[list[int]] = [[]] * len(x)
    for name in set(own.tolist()) & set(boxes):
        rows = np.flatnonzero(own == name)
        for row, blocks in zip(rows, pick(boxes[name], x[rows], *(m[rows] for m in more))):
            out[row] = blocks
    return pa.array(out, pa.list_(pa.int32()))


def _search(k: int, dim: int, carry: Sequence[str]):
    """Compares the queries and the training rows of one block.

    Products of matrices give distances that are right but for rounding. They rule out all rows but
    the ``k`` nearest, or those within ``_reach`` where it is known, and ties; for these the squared
    distance is summed coordinate by coordinate.
    """

    def search(queries: pa.Table, train: pa.Table) -> pa.Table:
        q, t = _matrix(queries["_qv"], dim), _matrix(train["_tv"], dim)
        reach = queries["_reach"].to_numpy()
        near, far, d2 = [np.empty(0, int)], [np.empty(0, int)], [np.empty(0)]
        centre = np.nan_to_num(np.nanmean(t, axis=0)) if len(t) and len(q) else 0.0
        moved, norms = t - centre, ((t - centre) ** 2).sum(axis=1)
        step = max(1, CELLS // max(len(t), 1))
        for i in range(0, len(q) if len(t) else 0, step):
            x = q[i : i + step] - centre
            own = (x**2).sum(axis=1)
            rough = own[:, None] + norms - 2 * (x @ moved.T)
            slack = 8 * (dim + 4) * np.finfo(float).eps * (own + np.nanmax(norms, initial=0.0))
            limit = reach[i : i + step].copy()
            if len(t) > k and not np.isfinite(limit).all():
                kth = np.partition(rough, k - 1, axis=1)[:, k - 1]
                limit = np.fmin(limit, np.sqrt(np.maximum(kth, 0) + slack))
            rows, cols = np.nonzero(rough <= ((limit + 2 * ROUND_SLACK) ** 2 + slack)[:, None])
            exact = np.zeros(len(rows))
            for j in range(dim):
                gap = q[i + rows, j] - t[cols, j]
                exact += gap * gap
            order = np.lexsort((exact, rows))
            rows, cols, exact = rows[order], cols[order], exact[order]
            start = np.searchsorted(rows, rows)
            last = np.minimum(start + k, np.searchsorted(rows, rows, "right")) - 1
            keep = exact <= (np.sqrt(exact[last]) + 2 * ROUND_SLACK) ** 2
            near.append(i + rows[keep]), far.append(cols[keep]), d2.append(exact[keep])
        rows, cols = np.concatenate(near), np.concatenate(far)
        out = {"query_id": queries["query_id"].take(rows)}
        out |= {name: train[name].take(cols) for name in ("neighbour_id", *carry)}
        return pa.table(out | {"d2": pa.array(np.concatenate(d2))})

    return search


def _compare(visits: DataFrame, t: DataFrame, k: int, dim: int, keys: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """The ``k`` nearest rows found for every query in the blocks that it visits, as a column array ``_blocks``.

    A block with many queries is dealt over several groups, each with all its training rows.
    """
    visits = visits.withColumn("_block", F.explode("_blocks")).drop("_blocks", "_seen")
    counts = visits.groupBy("_block", *keys).agg(F.count(F.lit(1)).alias("n")).groupBy("_block").agg(F.max("n"), F.count("n")).collect()
    groups = {block: -(-n // QUERIES) for block, n, _ in counts}
    shares = F.array(*[F.lit(groups.get(b, 1)) for b in range(max(groups, default=0) + 1)])
    share = F.get(shares, F.col("_block"))
    visits = visits.withColumn("_share", F.pmod(F.xxhash64("query_id"), share).cast("int"))
    t = t.where(F.col("_block").isin(list(groups))).withColumn("_share", F.explode(F.sequence(F.lit(0), share - 1)))
    context = t.sparkSession.sparkContext
    total = sum(groups[block] * parts for block, _, parts in counts)
    tasks = max(1, min(total, max(4 * context.defaultParallelism, int(t.sparkSession.conf.get("spark.sql.shuffle.partitions")))))
    on = [*keys, "_block", "_share"]
    left, right = (df.repartition(tasks, *on).groupBy(*on) for df in (visits, t))
    fields = [visits.schema["query_id"], *(t.schema[name] for name in ("neighbour_id", *carry))]
    schema = T.StructType([*(T.StructField(f.name, f.dataType) for f in fields), T.StructField("d2", T.DoubleType())])
    found = left.cogroup(right).applyInArrow(_search(k, dim, carry), schema)
    return _best(found.withColumn("distance", F.round(F.sqrt("d2"), 9)).drop("d2"), k)


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def knn_join(
    queries: DataFrame,
    train: DataFrame,
    k: int,
    dim: int,
    q_id: str,
    t_id: str,
    features: str = "features",
    part: str | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """(query_id, rank, neighbour_id, distance, *carry) for the k nearest training rows.

    Training rows are put into blocks of space. A query first searches the block nearest to it,
    then every other block that may hold a row nearer than the k-th found, so the result is exact.

    ``part``, when given, is a column of both sides; a query only sees training rows with the
    same value (e.g. the training folds of a held-out fold). ``carry`` names training columns
    (such as the label) returned with each neighbour.
    """
    checkpoint_root(queries.sparkSession)
    keys = [part] if part else []
    vector = F.col(features).cast("array<double>")
    t = lowest_ids_per_location(train.select(t_id, features, *keys, *carry), features, t_id, k, keys)
    t = t.select(F.col(t_id).alias("neighbour_id"), vector.alias("_tv"), *keys, *carry).persist(StorageLevel.MEMORY_AND_DISK)
    t, boxes = _fit_blocks(t, dim, keys)

    @F.arrow_udf("array<int>")
    def first(vectors: pa.Array, parts: pa.Array) -> pa.Array:
        return _per_part(lambda b, x: b.first(x, k), boxes, vectors, parts if keys else None, dim)

    @F.arrow_udf("array<int>")
    def within(vectors: pa.Array, parts: pa.Array, reach: pa.Array) -> pa.Array:
        return _per_part(Boxes.within, boxes, vectors, parts if keys else None, dim, reach.to_numpy())

    own = F.col(part) if part else F.lit(0)
    q = queries.select(F.col(q_id).alias("query_id"), vector.alias("_qv"), *keys)
    q = q.withColumn("_blocks", first("_qv", own))
    columns = ["query_id", F.col("rank").cast("int").alias("rank"), "neighbour_id", "distance", *carry]
    found = _compare(q.withColumn("_reach", F.lit(math.inf)), t, k, dim, keys, carry).checkpoint()
    if max((len(b.block) for b in boxes.values()), default=0) > 1:
        kth = found.where(F.col("rank") == k).select("query_id", F.col("distance").alias("_reach"))
        rest = q.withColumnRenamed("_blocks", "_seen").join(kth.hint("merge"), "query_id", "left").fillna(math.inf, "_reach")
        rest = rest.withColumn("_blocks", F.array_except(within("_qv", own, "_reach"), "_seen")).where(F.size("_blocks") > 0)
        more = _compare(rest.persist(StorageLevel.MEMORY_AND_DISK), t, k, dim, keys, carry)
        found = _best(found.drop("rank").unionByName(more.drop("rank")), k).checkpoint()
        rest.unpersist()
    return found.select(columns)


def radius_join(
    queries: DataFrame,
    train: DataFrame,
    radius: F.Column,
    dim: int,
    q_id: str,
    t_id: str,
    grid: Grid,
    features: str = "features",
    carry: Sequence[str] = (),
    part: str | None = None,
) -> DataFrame:
    """(query_id, neighbour_id, d2, *carry) for every training row within ``radius`` (squared d2).

    Each query uses the finest level whose side is at least its radius, so it reads 3^p cells.
    """
    keys = [part] if part else []
    t = train.select(F.col(t_id).alias("neighbour_id"), F.col(features).alias("_tv"), *keys, *carry)
    q = queries.select(F.col(q_id).alias("query_id"), F.col(features).alias("_qv"), *keys, radius.alias("_r"))
    lvl = F.greatest(F.lit(0), F.ceil(F.log2(F.col("_r") / F.lit(grid.size)))).cast("int")
    q = q.withColumn("_level", F.least(lvl, F.lit(grid.top_level()))).persist(StorageLevel.MEMORY_AND_DISK)
    levels = sorted(r[0] for r in q.select("_level").distinct().collect())
    parts = []
    for level in levels:
        cube = _cube(q.where(F.col("_level") == level), grid, level)
        tk = t.withColumn("_key", grid.cell("_tv", level))
        cand = cube.join(tk, ["_key", *keys], "inner").select(
            "query_id", "neighbour_id", sq_dist("_qv", "_tv", dim).alias("d2"), "_r", *carry
        )
        parts.append(cand.where(F.col("d2") <= F.col("_r") * F.col("_r")).drop("_r"))
    if not parts:
        return t.sparkSession.createDataFrame([], "query_id long, neighbour_id long, d2 double").limit(0)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def vote(neighbours: DataFrame, label: str, k: int) -> DataFrame:
    """(query_id, predicted, vote_share): majority label, ties to the smallest label value."""
    votes = neighbours.groupBy("query_id", label).agg(F.count(F.lit(1)).alias("_v"))
    best = votes.groupBy("query_id").agg(F.min(F.struct((-F.col("_v")).alias("nv"), F.col(label).alias("lab"))).alias("b"))
    return best.select("query_id", F.col("b.lab").alias("predicted"), (-F.col("b.nv") / F.lit(float(k))).alias("vote_share"))


def cumulative_binary_votes(neighbours: DataFrame, label: str, max_k: int) -> DataFrame:
    """(query_id, k, predicted) for k = 1..max_k from ranked neighbours of a 0/1 label.

    Predicted is 1 only when ones outnumber zeros among the first k (vote ties go to 0).
    """
    w = Window.partitionBy("query_id").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    cum = neighbours.withColumn("_ones", F.sum((F.col(label) == 1).cast("int")).over(w))
    last = neighbours.groupBy("query_id").agg(F.max("rank").alias("_m"))
    # The row at rank min(k, found) holds the counts of the first k neighbours.
    ks = cum.join(last, "query_id").withColumn(
        "k",
        F.explode(
            F.when(F.col("rank") == F.col("_m"), F.sequence(F.col("rank"), F.greatest(F.col("rank"), F.lit(max_k))))
            .otherwise(F.array(F.col("rank")))
        ),
    )
    at = ks.where(F.col("k") <= max_k)
    return at.select(
        "query_id", F.col("k").cast("int").alias("k"), (F.col("_ones") * 2 > F.col("rank")).cast("int").alias("predicted")
    )

