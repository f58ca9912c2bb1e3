"""Near-duplicate groups by the Jaccard similarity of word shingles, found through bottom-k sketches.

One hash function orders all shingles; a text's sketch is its smallest hashes. Inverted lists of these
values bring texts together, the sketch of both together estimates their similarity, and the full sets
decide. Lists that very many texts share are not paired off: their texts are compared with a few central
ones, and only what these leave apart goes on.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.bpe import pieces
from kestrel.operators.components import connected_components
from kestrel.session import checkpoint_root, packed

# Hashes kept per text.
SKETCH = 64
# Deviations by which the similarity seen in a sketch may fall short of the true one.
DEVIATIONS = 6
# Lists of at most this many texts are compared pair by pair.
SHORT = 32
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | None, shingle: int) -> np.ndarray:
    """Ascending 64-bit hashes of all different runs of ``shingle`` words, letters A-Z lower-cased.

    Fewer words are one shingle; no words make an empty set.
    """
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(shingle, len(words))
    if not width:
        return np.empty(0, np.int64)
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        mixed = (mixed ^ (mixed >> np.uint64(31))) * MIX + hashes[k : len(words) - width + 1 + k]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * MIX
    return np.unique((mixed ^ (mixed >> np.uint64(29))).view(np.int64))


def _hashed(docs: DataFrame, id_col: str, text_col: str, shingle: int, keep: int | None) -> DataFrame:
    """``id``, ``n`` shingles, ``digest`` of the whole set and its first ``keep`` ``values`` (all if None)."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def sketch(batches):
        for batch in batches:
            for part in pieces(batch, 200):
                sets = [shingle_set(text, shingle) for text in part.column("text").to_pylist()]
                digests = [xxhash.xxh3_128_digest(own.tobytes()) for own in sets]
                columns = [pa.array(map(len, sets), pa.int64()), pa.array(digests, pa.binary())]
                columns.append(pa.array([own[:keep] for own in sets], pa.list_(pa.int64())))
                yield pa.RecordBatch.from_arrays([part.column("id"), *columns], ["id", "n", "digest", "values"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(sketch, f"id {kind}, n bigint, digest binary, values array<bigint>")


def _expected(percent: int) -> int:
    """How many values the sketches of two similar texts share at least, but for odds of about one in a billion."""
    share = percent / 100
    return math.floor(SKETCH * share - DEVIATIONS * math.sqrt(SKETCH * share * (1 - share)))


def _rare_first(sketches: DataFrame) -> DataFrame:
    """Inverted lists: ``value``, how many ``texts`` have it, and for each of them ``node``, ``n`` and ``left``.

    ``sketches`` has ``node``, ``n``, ``values`` and ``need``, the number of values shared with any similar
    text. With all values in one order, rare ones first, such texts meet in the part before the last
    ``need`` - 1, so only this part is listed. ``left`` counts a text's values from this one on.
    """
    entries = sketches.select("node", F.explode("values").alias("value"))
    common = entries.groupBy("value").agg(F.count("*").alias("texts")).where("texts > 1")
    met = entries.join(common, "value").join(sketches.select("node", "n", "need"), "node")
    order = Window.partitionBy("node").orderBy(F.col("texts").desc(), F.col("value").desc())
    return met.withColumn("left", F.row_number().over(order)).where("left >= need")


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether two texts that first meet at one value can be similar, by their sizes and what they have left."""
    n, left, need = ([F.col(f"{side}.{name}") for side in (a, b)] for name in ("n", "left", "need"))
    return (100 * F.least(*n) >= percent * F.greatest(*n)) & (F.least(*left) >= F.greatest(*need))


def _pairs(first: DataFrame, second: DataFrame, percent: int, *conditions: Column) -> DataFrame:
    """Different pairs ``a`` < ``b`` of nodes that meet in a list and may be similar."""
    found = first.alias("x").join(second.alias("y"), F.col("x.value") == F.col("y.value"))
    for condition in (_may_link("x", "y", percent), *conditions):
        found = found.where(condition)
    return found.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def _with_values(pairs: DataFrame, table: DataFrame) -> DataFrame:
    for side in ("a", "b"):
        own = table.select(F.col("node").alias(side), F.col("n").alias(f"n_{side}"), F.col("values").alias(f"of_{side}"))
        pairs = pairs.join(own, side)
    return pairs


def _estimated(pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs whose union sketch, the smallest values of both texts together, holds enough shared ones."""
    a, b = (F.slice(f"of_{side}", 1, SKETCH) for side in ("a", "b"))
    pairs = pairs.withColumn("union", F.slice(F.array_sort(F.array_union(a, b)), 1, SKETCH))
    shared = F.size(F.array_intersect(F.array_intersect(a, b), "union"))
    whole = F.size("union") < SKETCH
    enough = F.when(whole, 100 * shared >= percent * F.size("union")).otherwise(shared >= _expected(percent))
    return pairs.where(enough).drop("union")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full sets are similar enough."""
    found = _estimated(_with_values(pairs, sets), percent).withColumn("both", F.size(F.array_intersect("of_a", "of_b")))
    return found.where(100 * F.col("both") >= percent * (F.col("n_a") + F.col("n_b") - F.col("both"))).select("a", "b")


def _link_crowded(lists: DataFrame, links: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``component`` of all ``nodes``, by ``links`` and those still to be found within ``lists`` of any length.

    In every list the texts with the fewest rare values are compared with all members of other groups, then
    leave it: first one, then sixty-four times as many each round, until each list holds only one group.
    Similar texts gather around such central ones, so most lists are done after the first.
    """
    # What a text has left must do for the smallest text of the list at least.
    room = lambda left, n: (100 + percent) * left >= percent * n
    least = lists.groupBy("value").agg(F.min("n").alias("least"))
    live = lists.join(least, "value").where(room(F.col("left"), F.col("n") + F.col("least"))).drop("least")
    n = lists.count()
    live = packed(live.withColumn("component", F.col("node")), n).checkpoint()
    groups, hubs = nodes.select("node", F.col("node").alias("component")), 1
    while True:
        central = Window.partitionBy("value").orderBy(F.col("n") - F.col("left"), "node")
        chosen = live.withColumn("place", F.row_number().over(central)).where(F.col("place") <= hubs).drop("place")
        chosen = packed(chosen, n).checkpoint()
        apart = F.col("x.component") != F.col("y.component")
        enough = room(F.least("x.left", "y.left"), F.col("x.n") + F.col("y.n"))
        links = links.union(_similar(_pairs(chosen, live, percent, apart, enough), sets, percent)).checkpoint()
        if not links.isEmpty():
            # Links between groups found earlier join these as a whole.
            for side in ("a", "b"):
                links = links.join(groups.select(F.col("node").alias(side), F.col("component").alias(f"of_{side}")), side)
            joined = connected_components(links.select(F.col("of_a").alias("a"), F.col("of_b").alias("b")))
            joined = joined.select(F.col("node").alias("component"), F.col("component").alias("wider"))
            groups = groups.join(joined, "component", "left").select("node", F.coalesce("wider", "component").alias("component"))
            groups = packed(groups, n).checkpoint()
        live = live.join(chosen.select("value", "node"), ["value", "node"], "left_anti").drop("component").join(groups, "node")
        several = live.groupBy("value").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        live = packed(live.join(several.select("value"), "value"), n).checkpoint()
        if live.isEmpty():
            return groups
        links, hubs = links.select("a", "b").limit(0), hubs * 64


def similar_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80
) -> DataFrame:
    """Each row's id, ``n_shingles`` (size of its set), ``component_id`` and ``kept``.

    Two texts are linked if the sets of their runs of ``shingle`` words share at least ``percent`` percent
    of their union. ``component_id`` is the smallest id that links reach, and ``kept`` marks the rows that
    have it. Fewer words count as one shingle. Null texts and texts without words are linked with nothing
    and stay. Rows may repeat, also with one id and different texts: each is linked by its own text. A
    row without an id has the component of its text, or null if no row of its group has an id, and then
    stays. An empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    marks = _hashed(docs, id_col, text_col, shingle, SKETCH).checkpoint()
    # Rows with equal sets act as one node.
    nodes = marks.where("n > 0").groupBy("digest").agg(
        F.min("id").alias("id"), F.first("n").alias("n"), F.first("values").alias("values")
    )
    nodes = nodes.withColumn("node", F.monotonically_increasing_id())
    least = F.ceil(F.col("n") * percent / 100)
    # A partner beyond the sketch's size shares fewer values with a sketch than with the set.
    meets_large = F.col("n") * 100 >= percent * (SKETCH + 1)
    need = F.when(meets_large, F.least(least, F.lit(_expected(percent)))).otherwise(least)
    nodes = nodes.withColumn("need", need).checkpoint()

    lists = _rare_first(nodes).checkpoint()
    ordered = F.col("x.node") < F.col("y.node")
    short = lists.where(F.col("texts") <= SHORT)
    pairs = _estimated(_with_values(_pairs(short, short, percent, ordered), nodes), percent).select("a", "b").checkpoint()
    crowded = lists.where(F.col("texts") > SHORT).select("node").distinct().checkpoint()

    # Full sets, for the texts that need them.
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).union(crowded).distinct()
    wanted = nodes.join(wanted, "node").select("node", "digest", F.col("id").alias("first_id")).checkpoint()
    rows = docs.join(wanted.select("first_id").distinct(), F.col(id_col).eqNullSafe(F.col("first_id")), "left_semi")
    sets = _hashed(rows, id_col, text_col, shingle, None).join(wanted, "digest").dropDuplicates(["node"])
    sets = sets.select("node", "n", "values", least.alias("need")).checkpoint()

    # Texts of long lists meet again by their full sets, where far fewer values can differ.
    full = _rare_first(sets.join(crowded, "node", "left_semi")).checkpoint()
    short = full.where(F.col("texts") <= SHORT)
    links = _similar(pairs.union(_pairs(short, short, percent, ordered)).distinct(), sets, percent)
    groups = _link_crowded(full.where(F.col("texts") > SHORT), links, nodes, sets, percent)

    groups = nodes.select("node", "digest", "id").join(groups, "node").checkpoint()
    lowest = groups.groupBy("component").agg(F.min("id").alias("component_id"))
    named = groups.join(lowest, "component").select("digest", "component_id")
    out = marks.join(named, "digest", "left").withColumn("component_id", F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")))
    kept = F.coalesce(F.col("id") == F.col("component_id"), F.col("component_id").isNull())
    return out.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id", kept.alias("kept"))
