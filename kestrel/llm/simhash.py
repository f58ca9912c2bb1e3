"""SimHash fingerprints and near-duplicate groups by covering-code anchors."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.bpe import pieces
from kestrel.operators.components import connected_components
from kestrel.session import checkpoint_root

SEED = 42
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64 majority bits over the XXH64 of all runs of ``shingle`` words, letters A-Z lower-cased.

    Fewer words count as one shingle; a text without words, or null, has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = map(xxhash.xxh64_intdigest, runs, repeat(SEED))
    counts, n = np.zeros(64, np.int64), 0
    while (block := np.fromiter(islice(hashes, BLOCK), "<u8")).size:
        counts += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        n += block.size
    return int.from_bytes(np.packbits(2 * counts > n, bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``id`` and signed 64-bit ``fingerprint`` of every row."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def sketch(batches):
        for batch in batches:
            for part in pieces(batch):
                found = [fingerprint(text, shingle) for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(found, pa.int64())], ["id", "fingerprint"])

    return rows.mapInArrow(sketch, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint bigint")


def _anchors(word: Column, reach: int) -> Column:
    """Codewords of the perfect (31, 26) Hamming code within ``reach`` (1 or 2) bits of a 31-bit word.

    The code has covering radius 1: flipping the bit that the parity checks name gives the
    codeword one bit away. Those two bits away flip a pair of positions that add up to the same name.
    """
    masks = [sum(1 << i - 1 for i in range(1, 32) if i >> k & 1) for k in range(5)]
    name = sum((F.bit_count(word.bitwiseAND(F.lit(m))) % 2 * (1 << k) for k, m in enumerate(masks)), F.lit(0))
    bit = lambda i: F.when(i == 0, F.lit(0).cast("bigint")).otherwise(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), (i - 1).cast("int"))
    )
    if reach == 1:
        return F.array(word.bitwiseXOR(bit(name)))
    pairs = F.filter(F.sequence(F.lit(0), F.lit(31)), lambda i: i < i.bitwiseXOR(name))
    far = F.transform(pairs, lambda i: word.bitwiseXOR(bit(i)).bitwiseXOR(bit(i.bitwiseXOR(name))))
    return F.when(name == 0, F.array(word)).otherwise(far)


def near_links(marks: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct ``fingerprint`` values at 1 to 3 differing bits, with their ``rep``.

    Three differing bits leave at most one in the lower or the middle 31 bits. So within one of
    these two windows both fingerprints lie close to a common codeword: one is filed under the
    codeword within the covering radius (1), the other under all within radius plus threshold (2).

    Estimated sizes ignore that a fingerprint is filed many times, so the sides are told to be
    shuffled: neither may be sent whole to every task.
    """
    mask = F.lit((1 << 31) - 1)
    lower, middle = (F.shiftright("fingerprint", k).bitwiseAND(mask) for k in (0, 31))

    def filed(reach: int, name: str) -> DataFrame:
        # Even numbers are anchors of the lower window, odd ones of the middle window.
        evens = F.transform(_anchors(lower, reach), lambda c: c * 2)
        odds = F.transform(_anchors(middle, reach), lambda c: c * 2 + 1)
        return marks.select(
            F.explode(F.concat(evens, odds)).alias("anchor"), F.col("fingerprint").alias(name), F.col("rep").alias(f"{name}_rep")
        )

    differ = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    pairs = filed(1, "a").join(filed(2, "b").hint("merge"), "anchor").where((F.col("a") < F.col("b")) & (differ <= 3))
    return pairs.select(F.col("a_rep").alias("a"), F.col("b_rep").alias("b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """Each row's id, ``fingerprint`` (signed 64 bits) and ``component_id``.

    Rows whose fingerprints differ in at most 3 bits are linked; the component is the smallest id
    that links reach, the row itself included. Equal fingerprints are first reduced to one
    representative, so copies never meet in a join. Texts that are null or have no words share
    fingerprint zero and are linked like any other. An empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    marks = fingerprints(docs, id_col, text_col, shingle).checkpoint()
    reps = marks.groupBy("fingerprint").agg(F.min("id").alias("rep"))
    groups = connected_components(near_links(reps))
    named = reps.join(groups.hint("merge"), reps.rep == groups.node, "left").select(
        "fingerprint", F.coalesce("component", "rep").alias("component_id")
    )
    return marks.join(named.hint("merge"), "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")
