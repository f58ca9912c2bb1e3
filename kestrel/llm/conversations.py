"""Prefix tree of conversations: which opening turns are shared, by how many, and what sharing them saves.

A node stands for one sequence of opening turns. Totals over whole subtrees are summed in bands of a
fixed height, so neither the number of rounds nor the rows made per node follow the depth of the tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import checkpoint_root

# Turns per band: a node is added to at most this many ancestors at a time.
HEIGHT = 16
# Ids joined into one piece of text before the pieces of a node are hashed in order.
IDS_PER_PIECE = 1000
WORD = r"[^\x20\x09-\x0D]+"


def _running(rows: DataFrame, value: Column, total, combine, name: str) -> DataFrame:
    """``rows`` with the running ``total`` of ``value`` along each conversation.

    Rows carry ``part``, their range of the sorted table. A conversation may span many ranges: each is
    summed alone, and at most one conversation per range takes over a sum from the ranges before it.
    """
    along = Window.partitionBy("conv_id", "part").orderBy("seq")
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("conv_id", "part").agg(total(value).alias("own"))
    carried = sums.select("conv_id", "part", total("own").over(before).alias("carried")).where("carried is not null")
    local = rows.withColumn(name, total(value).over(along))
    joined = local.join(F.broadcast(carried), ["conv_id", "part"], "left")
    return joined.withColumn(name, F.coalesce(combine(F.col(name), F.col("carried")), F.col(name))).drop("carried")


def opening_turns(turns: DataFrame, conversations: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """``conv_id``, ``depth``, ``node`` and ``n_words`` of every opening of every conversation, stored.

    ``node`` is a 128-bit digest of the first ``depth`` turns; depth 0 is the root, common to all.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    # Turns that tie in the given order follow one fixed by their content.
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        *(F.col(name).alias(f"by{k}") for k, name in enumerate(order_by)),
        F.xxhash64(role, text).alias("one"),
        F.xxhash64(F.lit("second"), text, role).alias("two"),
        F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("n_words"),
    )
    keys = ["conv_id", *(f"by{k}" for k in range(len(order_by))), "one", "two"]
    placed = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed = placed.select("conv_id", "one", "two", "n_words", F.monotonically_increasing_id().alias("seq"))
    # Stored, so that every later reading sees the same order.
    placed = placed.checkpoint().withColumn("part", F.shiftright("seq", 33))
    numbered = _running(placed, F.lit(1), F.sum, lambda a, b: a + b, "depth").checkpoint()
    xor = lambda a, b: a.bitwiseXOR(b)
    keyed = _running(numbered, F.xxhash64("depth", "one", "two"), F.bit_xor, xor, "a")
    keyed = _running(keyed, F.xxhash64("two", "depth", "one"), F.bit_xor, xor, "b")
    found = keyed.select("conv_id", "depth", F.struct("a", "b").alias("node"), "n_words")
    zero = F.lit(0).cast("bigint")
    roots = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")).where("conv_id is not null").distinct()
    roots = roots.select("conv_id", zero.alias("depth"), F.struct(zero.alias("a"), zero.alias("b")).alias("node"), zero.alias("n_words"))
    return found.union(roots).checkpoint()


def _lines(openings: DataFrame, step: int) -> DataFrame:
    """Openings at multiples of ``step`` turns with ``line``: the nodes from the top of their band to themselves.

    The last row of a band is also the top of the next one; it belongs to the band above.
    """
    reach = F.lit(step * HEIGHT)
    own = F.greatest(F.ceil(F.col("depth") / reach) - 1, F.lit(0))
    rows = openings.where(F.col("depth") % step == 0).withColumn("own", own)
    rows = rows.withColumn("band", F.explode(F.array_distinct(F.array("own", F.floor(F.col("depth") / reach)))))
    down = Window.partitionBy("conv_id", "band").orderBy("depth")
    return rows.withColumn("line", F.collect_list("node").over(down)).where("band = own").drop("band", "own")


def _subtree_sums(openings: DataFrame, own: DataFrame, deepest: int, names: Sequence[str], step: int = 1) -> DataFrame:
    """``node`` and the sums of its subtree, from ``own`` values of nodes at multiples of ``step`` turns.

    ``own`` has ``node``, ``depth``, ``line`` and the values. First every node adds its values to the top
    of its band, and the tops are summed the same way among themselves. Then the finished top of each band
    and all nodes inside add theirs to the nodes between, which completes these too.
    """
    added = [F.sum(name).alias(name) for name in names]
    if deepest <= step * HEIGHT:
        return own.select(F.explode("line").alias("node"), *names).groupBy("node").agg(*added)
    wide = step * HEIGHT
    is_top = F.col("depth") % wide == 0
    inside, tops = own.where(~is_top), own.where(is_top)
    lines = _lines(openings, wide).groupBy("node").agg(F.first("depth").alias("depth"), F.first("line").alias("line"))
    gathered = inside.select(F.col("line")[0].alias("node"), *names).union(tops.select("node", *names))
    gathered = gathered.groupBy("node").agg(*added).join(lines, "node").checkpoint()
    done = _subtree_sums(openings, gathered, deepest, names, wide).checkpoint()
    between = lambda line, last: F.slice(line, F.lit(2), F.greatest(F.size(line) - last, F.lit(0)))
    parts = inside.select(F.explode(between(F.col("line"), 1)).alias("node"), *names).union(
        tops.select("node", "line").join(done, "node").select(F.explode(between(F.col("line"), 2)).alias("node"), *names)
    )
    return parts.groupBy("node").agg(*added).union(done.select("node", *names))


def prefix_tree(
    turns: DataFrame, conversations: DataFrame | None = None, order_by: Sequence[str] = ("turn",)
) -> tuple[DataFrame, DataFrame]:
    """The tree of shared openings of ``turns`` (``conv_id``, ``role``, ``text`` and the ordering columns).

    Returns two tables. Nodes: ``conv_id`` (smallest conversation through the node) and ``depth``, which
    together name the node; ``parent_conv_id``; ``n_convs`` through it; ``n_children``; ``n_leaves`` and
    ``saved_tokens`` of its subtree, itself included: the words of shared last turns, counted for every
    conversation but one. Ends: every conversation's ``member`` id with the node (``conv_id``, ``depth``)
    of all its turns.

    ``conversations`` may name further ``conv_id`` values without turns; they end at the root. Null roles
    and texts count as empty, nulls come first in the order, tied turns follow an order fixed by their
    content, repeated rows are turns of their own, and turns without a ``conv_id`` are left out. Other
    columns are ignored. Without any conversation both tables are empty.
    """
    checkpoint_root(turns.sparkSession)
    ids = turns.select("conv_id")
    openings = opening_turns(turns, ids if conversations is None else ids.union(conversations.select("conv_id")), order_by)
    last = openings.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    ended = last.groupBy("node").agg(F.count("*").alias("n_ends"))
    nodes = _lines(openings, 1).groupBy("node").agg(
        F.min("conv_id").alias("conv_id"),
        F.first("depth").alias("depth"),
        F.count("*").alias("n_convs"),
        F.first("n_words").alias("n_words"),
        F.first("line").alias("line"),
    )
    nodes = nodes.join(ended, "node", "left").withColumn("parent", F.when(F.col("depth") > 0, F.get("line", F.size("line") - 2)))
    # A node without children is one where all its conversations end.
    nodes = nodes.withColumn("n_leaves", (F.coalesce("n_ends", F.lit(0)) == F.col("n_convs")).cast("bigint"))
    nodes = nodes.withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("n_words")).checkpoint()
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    sums = _subtree_sums(openings, nodes.select("node", "depth", "line", "n_leaves", "saved_tokens"), deepest, ("n_leaves", "saved_tokens"))
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    named = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    tree = nodes.drop("n_leaves", "saved_tokens").join(sums, "node").join(children, "node", "left").join(named, "parent", "left")
    tree = tree.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "n_leaves",
        "saved_tokens",
    )
    ends = last.select(F.col("conv_id").alias("member"), "node").join(nodes.select("node", "conv_id", "depth"), "node")
    return tree, ends.select("conv_id", "depth", "member")


def end_digests(ends: DataFrame) -> DataFrame:
    """``conv_id``, ``depth`` and ``ends_sha256``: the SHA-256 of the ids that end there, ascending, comma-joined.

    A hash must read its input in order. So ids are first joined to longer pieces by many tasks, and one
    task per node reads only the pieces, one after the other.
    """

    def join_ids(batches):
        piece, key, start = [], None, None
        out = lambda: pa.RecordBatch.from_pylist([{"conv_id": key[0], "depth": key[1], "start": start, "ids": ",".join(piece)}])
        for batch in batches:
            for conv_id, depth, member in zip(*(column.to_pylist() for column in batch.columns)):
                if key != (conv_id, depth) or len(piece) == IDS_PER_PIECE:
                    if piece:
                        yield out()
                    piece, key, start = [], (conv_id, depth), member
                piece.append(str(member))
        if piece:
            yield out()

    def digest(batches):
        key, running = None, None
        out = lambda: pa.RecordBatch.from_pylist([{"conv_id": key[0], "depth": key[1], "ends_sha256": running.hexdigest()}])
        for batch in batches:
            for conv_id, depth, _, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if key == (conv_id, depth):
                    running.update(b",")
                else:
                    if key:
                        yield out()
                    key, running = (conv_id, depth), hashlib.sha256()
                running.update(ids.encode())
        if key:
            yield out()

    order = ["conv_id", "depth", "member"]
    placed = ends.select(order).repartitionByRange(*order).sortWithinPartitions(*order)
    joined = placed.mapInArrow(join_ids, "conv_id bigint, depth bigint, start bigint, ids string")
    joined = joined.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "start")
    return joined.mapInArrow(digest, "conv_id bigint, depth bigint, ends_sha256 string")
