"""Approximate nearest neighbours by cosine, from forests of sorted hash strings."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TREES = 64
BITS = 24
# Rows of the vectors' and the queries' blocks; each pair of blocks is one task's unit of work.
BLOCK, QUERIES = 16_384, 4_096
# Different candidates that a query gathers in a block at least: a share of the block, and so many per
# neighbour wanted. A block with fewer vectors is compared whole.
SHARE, LEAST = 0.4, 200


class Forest:
    """Per tree, the vectors' hash strings in sorted order; a prefix is a run of that order."""

    def __init__(self, vectors: np.ndarray, seed: int = 7):
        planes = np.random.default_rng(seed).standard_normal((vectors.shape[1], TREES * BITS))
        self.planes, self.size = planes, len(vectors)
        strings = self.strings(vectors)
        self.order = np.argsort(strings, axis=0, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=0)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """One integer of ``BITS`` sides of random planes per vector and tree."""
        sides = (vectors @ self.planes > 0).reshape(len(vectors), TREES, BITS)
        return sides @ (1 << np.arange(BITS - 1, -1, -1))

    def candidates(self, queries: np.ndarray, k: int = 5):
        """Each query's position, in no order, with the vectors that share a prefix with it in some tree.

        Starts at the longest prefixes and climbs all trees together, a bit at a time, until the
        runs hold enough different vectors or the whole block. The query itself may be one of them
        and is not counted.
        """
        strings = self.strings(queries)
        wanted = min(self.size, 1 + max(LEAST * k, math.ceil(SHARE * self.size)))
        climbing = np.arange(len(queries))
        for cut in range(BITS + 1):
            own = strings[climbing] >> cut << cut
            low, high = np.empty_like(own), np.empty_like(own)
            for t in range(TREES):
                low[:, t] = np.searchsorted(self.sorted[:, t], own[:, t])
                high[:, t] = np.searchsorted(self.sorted[:, t], own[:, t] + (1 << cut))
            on = np.ones(len(climbing), bool)
            # Runs overlap, so they hold at most as many different vectors as rows.
            for i in np.flatnonzero((high - low).sum(axis=1) >= wanted):
                found = np.zeros(self.size, bool)
                for t in range(TREES):
                    found[self.order[low[i, t] : high[i, t], t]] = True
                if np.count_nonzero(found) >= wanted:
                    on[i] = False
                    yield climbing[i], np.flatnonzero(found)
            climbing = climbing[on]
            if not len(climbing):
                break


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(table: pa.Table) -> np.ndarray:
    return table.column("vector").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1).astype(np.float64)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors found nearest to each query: ``query_id``, ``rank``, ``vec_id`` and cosine ``score``.

    Blocks of queries meet blocks of vectors; each block is indexed by its own forest, candidates
    are compared exactly, and the best of all blocks are merged. A query never finds its own id.
    Ties go to the smaller id. Of equal vectors only the k + 1 smallest ids can be among the
    results, so only they are indexed. Vectors that are null, zero or hold null or non-finite
    components take no part; vectors of different lengths are not compared.
    """
    read = lambda df: df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(usable(F.col("vector")))
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    kept, asked = read(vectors).withColumn("copy", copy).where(F.col("copy") <= k + 1).drop("copy"), read(queries)
    blocks = max(1, math.ceil(vectors.count() / BLOCK))
    parts = max(1, math.ceil(queries.count() / QUERIES))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    length = F.size("vector").alias("length")
    indexed = kept.select("id", "vector", length, own(blocks).alias("block"), every(parts).alias("part"))
    asked = asked.select("id", "vector", length, own(parts).alias("part"), every(blocks).alias("block"))
    names = ["query_id", "vec_id", "score"]

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out = [[], [], []]
        if left.num_rows and right.num_rows:
            ids, rows = left.column("id").to_numpy(), _matrix(left)
            asked_ids, wanted = right.column("id").to_numpy(), _matrix(right)
            norms = np.sqrt((rows * rows).sum(axis=1))
            forest = Forest(rows / norms[:, None])
            for at, found in forest.candidates(wanted, k):
                query, vector = asked_ids[at], wanted[at]
                found = found[ids[found] != query]
                scores = (rows[found] * vector).sum(axis=1) / (norms[found] * np.sqrt((vector * vector).sum()))
                best = np.lexsort((ids[found], -scores))[:k]
                out[0] += [query] * len(best)
                out[1] += ids[found][best].tolist()
                out[2] += scores[best].tolist()
        return pa.table([pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()), pa.array(out[2], pa.float64())], names)

    keys = ["block", "part", "length"]
    found = indexed.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
