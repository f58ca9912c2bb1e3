"""Removal of passages that other documents already hold, behind a count-min sketch of word windows."""

from __future__ import annotations

import math
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.bpe import pieces
from kestrel.session import checkpoint_root, unused_name

WINDOW = 13
# Odd multipliers of the two rolling hashes.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
# Counters of one slab of a sketch row, as a power of two; slabs are merged independently.
SLAB_BITS = 22
# Upper limit of a sketch row's counters, as a power of two: 2**30 is 128 MB per row on each worker.
MAX_BITS = 30
FLUSH = 2_000_000
# Shares in which these windows are grouped, as a power of two: grouping takes several times the memory of its windows.
SHARE_BITS = 2
# Characters of text for each group of windows that one worker compares at once.
GROUP_CHARS = 1 << 24


def _rolled(words: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of every run of 13 word hashes, by doubling the run length."""
    power = lambda k: np.uint64(pow(base, k, 1 << 64))
    two = words[:-1] * power(1) + words[1:]
    four = two[:-2] * power(2) + two[2:]
    eight = four[:-4] * power(4) + four[4:]
    twelve = eight[:-4] * power(4) + four[8:]
    return twelve[:-1] * power(1) + words[12:]


def _windows(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, first word and 128-bit hash (two halves) of every window of 13 words of the texts."""
    words, sizes = [], []
    for text in texts:
        own = (text or "").encode().split()
        sizes.append(len(own))
        words += own
    if len(words) < WINDOW:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),) * 2
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    row = np.repeat(np.arange(len(sizes)), sizes)
    first = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    inside = row[: 1 - WINDOW] == row[WINDOW - 1 :]
    mixed = hashes ^ (hashes >> np.uint64(31)) * np.uint64(BASES[1])
    keys = (_rolled(hashes, BASES[0]), _rolled(mixed, BASES[1]))
    return row[: 1 - WINDOW][inside], first[: 1 - WINDOW][inside], keys[0][inside], keys[1][inside]


def _counters(keys: tuple[np.ndarray, ...], bits: int) -> list[np.ndarray]:
    """The counter of each key in either row of the sketch."""
    return [(key * np.uint64(BASES[0])) >> np.uint64(64 - bits) for key in keys]


def _unary(ascending: np.ndarray) -> bytes:
    """Ascending numbers as a row of bits: one set bit each, after as many clear ones as it exceeds the number before."""
    at = ascending + np.arange(len(ascending))
    bits = np.zeros(at[-1] + 1, bool)
    bits[at] = True
    return np.packbits(bits).tobytes()


def _from_unary(packed: bytes) -> np.ndarray:
    at = np.flatnonzero(np.unpackbits(np.frombuffer(packed, np.uint8)))
    return at - np.arange(len(at))


def repeated_sketch(rows: DataFrame, bits: int) -> list[np.ndarray]:
    """Two packed bit rows: whether a counter was reached by two or more windows.

    Every task sends its counters sorted; they are merged slab by slab.
    """
    slab_bits = min(bits, SLAB_BITS)

    def send(held: list[tuple[np.ndarray, ...]]):
        slabs, highs, lows = [], [], []
        for k in (0, 1):
            found = np.sort(np.concatenate([part[k] for part in held]))
            # Two of a kind already tell that a counter repeats.
            keep = np.ones(len(found), bool)
            keep[2:] = found[2:] != found[:-2]
            found = found[keep]
            edges = np.searchsorted(found, np.arange((1 << bits - slab_bits) + 1, dtype=np.uint64) << np.uint64(slab_bits))
            for slab, (a, b) in enumerate(zip(edges, edges[1:])):
                if a < b:
                    own = found[a:b] & np.uint64((1 << slab_bits) - 1)
                    slabs.append(slab * 2 + k)
                    highs.append(_unary((own >> np.uint64(8)).astype(np.int64)))
                    lows.append(own.astype(np.uint8).tobytes())
        return pa.RecordBatch.from_arrays(
            [pa.array(slabs, pa.int32()), pa.array(highs, pa.binary()), pa.array(lows, pa.binary())], ["slab", "highs", "lows"]
        )

    def sketch(batches):
        held, n = [], 0
        for batch in batches:
            for part in pieces(batch):
                *_, a, b = _windows(part.column("text").to_pylist())
                held.append(tuple(x.astype(np.uint32) for x in _counters((a, b), bits)))
                n += len(a)
                if n >= FLUSH:
                    yield send(held)
                    held, n = [], 0
        if held:
            yield send(held)

    def merge(batches):
        slab, once, twice = None, None, None
        packed = lambda: pa.RecordBatch.from_arrays(
            [pa.array([slab], pa.int32()), pa.array([np.packbits(twice).tobytes()], pa.binary())], ["slab", "repeated"]
        )
        for batch in batches:
            for one in batch.to_pylist():
                if one["slab"] != slab:
                    if slab is not None:
                        yield packed()
                    slab, once, twice = one["slab"], np.zeros(1 << slab_bits, bool), np.zeros(1 << slab_bits, bool)
                found = _from_unary(one["highs"]) << 8 | np.frombuffer(one["lows"], np.uint8)
                twice[found[once[found]]] = True
                twice[found[1:][found[1:] == found[:-1]]] = True
                once[found] = True
        if slab is not None:
            yield packed()

    parts = rows.select("text").mapInArrow(sketch, "slab int, highs binary, lows binary")
    slabs = parts.repartition("slab").sortWithinPartitions("slab").mapInArrow(merge, "slab int, repeated binary")
    bytes_each = (1 << slab_bits) // 8
    out = [np.zeros((1 << bits) // 8, np.uint8) for _ in range(2)]
    for slab, packed in slabs.toLocalIterator():
        start = (slab >> 1) * bytes_each
        out[slab & 1][start : start + bytes_each] = np.frombuffer(packed, np.uint8)
    return out


def _maybe_repeated(sketch: list[np.ndarray], keys: tuple[np.ndarray, ...], bits: int) -> np.ndarray:
    hit = np.ones(len(keys[0]), bool)
    for row, found in zip(sketch, _counters(keys, bits)):
        hit &= (row[found >> np.uint64(3)] >> (7 - (found & np.uint64(7))).astype(np.uint8) & 1).astype(bool)
    return hit


def _later(a: np.ndarray, b: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether a smaller id has the same key (a, b)."""
    order = np.lexsort((ids, b, a))
    a, b = a[order], b[order]
    new = np.ones(len(a), bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    starts = np.flatnonzero(new)
    later = np.empty(len(a), bool)
    later[order] = ids[order] > np.repeat(ids[order][starts], np.diff(np.append(starts, len(a))))
    return later


def _planes(numbers: np.ndarray) -> bytes:
    """The numbers' lowest bytes, then their next ones, and so on: high bytes are alike and compress to little."""
    return numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes()


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _grouped(held: list[tuple[np.ndarray, ...]], bits: int) -> pa.RecordBatch:
    """One task's windows, a row per group of keys; ``bits`` gives the number of groups as a power of two.

    Windows that an earlier document of the task holds are settled at once and travel without a key,
    spread over the groups. So at most one document per task and word sequence stays open, however common it is.
    96 bits of a key are sent.
    """
    a, b, ids, first = (np.concatenate(x) for x in zip(*held))
    later = _later(a, b, ids)
    group = np.where(later, ids.astype(np.uint64) & np.uint64((1 << bits) - 1), _counters((a,), bits)[0]).astype(np.int64) * 2 + later
    order = np.argsort(group, kind="stable")
    found, starts = np.unique(group[order], return_index=True)
    rows = []
    for one, own in zip(found.tolist(), np.split(order, starts[1:])):
        keys = (None, None) if one & 1 else (a[own].tobytes(), b[own].astype(np.uint32).tobytes())
        rows.append((one >> 1, *keys, _planes(ids[own]), _planes(first[own].astype(np.int32))))
    kinds = (pa.int32(), *(pa.binary(),) * 4)
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], ["group", "a", "b", "ids", "first"])


def _grouped_in_shares(held: list[tuple[np.ndarray, ...]], bits: int):
    """The rows of ``_grouped``, for one share of the keys after the other."""
    shares = [_counters(part[:1], SHARE_BITS)[0].astype(np.uint8) for part in held]
    for share in range(1 << SHARE_BITS):
        own = [tuple(column[at == share] for column in part) for part, at in zip(held, shares)]
        if any(len(part[0]) for part in own):
            yield _grouped(own, bits)


def repeated_windows(rows: DataFrame, sketch: list[np.ndarray], bits: int, groups: int) -> DataFrame:
    """``id`` and ``first`` word of every window that also starts in a row with a smaller id.

    Windows are compared in ``2**groups`` groups of keys.
    """
    shared = rows.sparkSession.sparkContext.broadcast(sketch)

    def candidates(batches):
        held, n = [], 0
        for batch in batches:
            for part in pieces(batch):
                ids = part.column("id").to_numpy()
                row, first, a, b = _windows(part.column("text").to_pylist())
                hit = _maybe_repeated(shared.value, (a, b), bits)
                # Of the second half of a key, 32 bits are sent.
                held.append((a[hit], b[hit].astype(np.uint32), ids[row[hit]], first[hit].astype(np.int32)))
                n += int(hit.sum())
                if n >= FLUSH:
                    yield from _grouped_in_shares(held, groups)
                    held, n = [], 0
        if n:
            yield from _grouped_in_shares(held, groups)

    def compare(batches):
        sent = (row for batch in batches for part in pieces(batch, 1) for row in part.to_pylist())
        for _, own in groupby(sent, lambda row: row["group"]):
            settled, unsettled = [], []
            for row in own:
                ids, first = _from_planes(row["ids"], np.int64), _from_planes(row["first"], np.int32)
                if row["a"] is None:
                    settled.append((ids, first))
                else:
                    unsettled.append((np.frombuffer(row["a"], np.uint64), np.frombuffer(row["b"], np.uint32), ids, first))
            if unsettled:
                a, b, ids, first = (np.concatenate(x) for x in zip(*unsettled))
                later = _later(a, b, ids)
                settled.append((ids[later], first[later]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*settled)], ["id", "first"])

    found = rows.mapInArrow(candidates, "group int, a binary, b binary, ids binary, first binary")
    return found.repartition("group").sortWithinPartitions("group").mapInArrow(compare, "id bigint, first int")


def sketch_bits(size: int) -> int:
    """Counters per sketch row, as a power of two: at least half the characters, up to ``MAX_BITS``.

    Beyond that limit more windows are grouped that turn out to be unique; the result is the same.
    """
    return min(MAX_BITS, max(12, math.ceil(math.log2(size / 2 + 1))))


def _repeat_starts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``marked`` id and ``starts``: the first words of its windows that earlier rows hold."""
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits, groups = sketch_bits(size), max(1, math.ceil(math.log2(size / GROUP_CHARS + 1)))
    marks = repeated_windows(rows, repeated_sketch(rows, bits), bits, groups)
    return marks.groupBy(F.col("id").alias("marked")).agg(F.collect_list("first").alias("starts"))


def _stay(n_words: int, starts: np.ndarray) -> np.ndarray:
    """Positions of the words that no window from ``starts`` covers."""
    cover = np.zeros(n_words + 1, np.int64)
    np.add.at(cover, starts, 1)
    np.add.at(cover, np.minimum(starts + WINDOW, n_words), -1)
    return np.flatnonzero(np.cumsum(cover[:-1]) == 0)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id, ``n_words``, ``n_removed`` and ``kept``: its remaining words joined by one space.

    A word goes if any window of 13 words over it also starts in a row with a smaller id, judged on
    the texts as given. Ids are integers and name one document each. Null and empty texts have no
    words; texts under 13 words stay whole. Other columns are not carried.
    """
    marks = _repeat_starts(docs, id_col, text_col)

    def cut(batches):
        for batch in batches:
            for part in pieces(batch):
                n_words, n_removed, kept = [], [], []
                for text, starts in zip(part.column("text").to_pylist(), part.column("starts")):
                    words = (text or "").encode().split()
                    n_words.append(len(words))
                    if starts.is_valid:
                        words = [words[i] for i in _stay(len(words), starts.values.to_numpy())]
                    n_removed.append(n_words[-1] - len(words))
                    kept.append(b" ".join(words).decode())
                columns = [part.column("id"), *(pa.array(x, pa.int64()) for x in (n_words, n_removed)), pa.array(kept, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_removed", "kept"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    out = rows.join(marks, F.col("id") == F.col("marked"), "left").select("id", "text", "starts")
    return out.mapInArrow(cut, "id bigint, n_words bigint, n_removed bigint, kept string").withColumnRenamed("id", id_col)


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with all columns, its texts without the words that ``remove_repeats`` removes.

    Texts that lose no word are unchanged, white space included; others are joined by single spaces.
    """
    names = docs.columns
    marked, place = unused_name(docs, "marked"), unused_name(docs, "starts")
    marks = _repeat_starts(docs, id_col, text_col).toDF(marked, place)

    def cut(batches):
        for batch in batches:
            for part in pieces(batch):
                texts = []
                for text, starts in zip(part.column(text_col).to_pylist(), part.column(place)):
                    if starts.is_valid:
                        words = text.encode().split()
                        text = b" ".join(words[i] for i in _stay(len(words), starts.values.to_numpy())).decode()
                    texts.append(text)
                columns = [pa.array(texts, pa.string()) if c == text_col else part.column(c) for c in names]
                yield pa.RecordBatch.from_arrays(columns, names)

    joined = docs.join(marks, F.col(id_col) == F.col(marked), "left").select(*names, place)
    return joined.mapInArrow(cut, docs.schema)
