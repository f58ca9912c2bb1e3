"""Stretches of text that repeat themselves with a period: looping output, copied rows, stuck boilerplate.

Periods are proposed by string synchronising sets. At each scale, hashes select positions that depend
only on the next few words, so equal stretches are selected alike; two equal ones close together
propose their distance as a period, and the words themselves confirm it.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.bpe import pieces

# A run has at least this many words, and at least so many periods.
MIN_WORDS = 24
MIN_PERIODS = 3
# Shorter periods are looked for directly, longer ones by scales: from twice a scale up to four times it.
FIRST_SCALE = 4
MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One well-spread number for each pair of numbers."""
    x = (a ^ (a >> np.uint64(29))) * MIX[0] + b * MIX[1]
    x ^= x >> np.uint64(32)
    return x * MIX[0]


def _short_periods(codes: np.ndarray) -> list[tuple[int, int, int]]:
    """Runs (start, end, period) of all periods below twice the first scale."""
    runs = []
    for period in range(1, 2 * FIRST_SCALE):
        breaks = np.flatnonzero(codes[period:] != codes[:-period])
        edges = np.concatenate(([-1], breaks, [max(len(codes) - period, 0)]))
        for k in np.flatnonzero(np.diff(edges) > (MIN_PERIODS - 1) * period):
            runs.append((int(edges[k]) + 1, int(edges[k + 1]) + period, period))
    return runs


def _selected(ids: np.ndarray, scale: int, periodic: list[tuple[int, int, int]]) -> np.ndarray:
    """The synchronising set: where the least hash of the next ``scale`` + 1 stretches stands at either end.

    ``ids`` names the stretch of ``scale`` words from each position. Stretches inside runs of much
    shorter periods would tie everywhere; they are passed over, as those runs are known already.
    """
    ids = np.minimum(ids, NEVER - np.uint64(1))
    for start, end, period in periodic:
        if 3 * period <= scale <= end - start:
            ids[start : end - scale + 1] = NEVER
    least, width = ids, 1
    while width < scale + 1:
        step = min(width, scale + 1 - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    ends = np.minimum(ids[: len(least)], ids[scale : scale + len(least)])
    return np.flatnonzero((ends == least) & (least != NEVER))


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading items two arrays share, looking only a little further than that."""
    at, step, size = 0, 64, min(len(a), len(b))
    while at < size:
        differ = a[at : at + step][: size - at] != b[at : at + step][: size - at]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, step * 2
    return size


def find_runs(codes: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (start, end, smallest period) of numbered words, by start and period.

    ``codes`` may hold several texts, longest first and each closed by a number that occurs once; ``bounds``
    are their ends.
    """
    runs = _short_periods(codes)
    sizes = np.diff(bounds, prepend=0)
    scale, ids = FIRST_SCALE, codes.astype(np.uint64)
    for width in (1, 2):
        ids = _mixed(ids[:-width], ids[width:])
    # Texts too short for three periods of a scale leave the search.
    while n_long := int(np.searchsorted(-sizes, -2 * MIN_PERIODS * scale, "right")):
        ids = ids[: bounds[n_long - 1]]
        double = _mixed(ids[:-scale], ids[scale:])
        chosen = _selected(ids, scale, runs)
        chosen = chosen[chosen < len(double)]
        context = double[chosen]
        proposed, shift = [], 1
        while shift < len(chosen):
            apart = chosen[shift:] - chosen[:-shift]
            near = apart < 4 * scale
            if not near.any():
                break
            k = np.flatnonzero(near & (apart >= 2 * scale) & (context[shift:] == context[:-shift]))
            proposed.append(np.stack((apart[k], chosen[k])))
            shift += 1
        if proposed:
            found = np.concatenate(proposed, axis=1)
            found = found[:, np.lexsort(found[::-1])]
            runs += _confirmed(codes, found[0], found[1])
        ids, scale = double, scale * 2
    return _smallest(runs)


def _confirmed(codes: np.ndarray, periods: np.ndarray, places: np.ndarray) -> list[tuple[int, int, int]]:
    """The runs around proposed places, which come sorted by period and place."""
    runs, k = [], 0
    while k < len(periods):
        period, place = int(periods[k]), int(places[k])
        end = place + period + _agreeing(codes[place:], codes[place + period :])
        back = _agreeing(codes[:place][::-1], codes[: place + period][::-1])
        if end - (place - back) >= MIN_PERIODS * period:
            runs.append((place - back, end, period))
        # Further places up to the end belong to the same stretch.
        last = np.searchsorted(periods, period, "right")
        k += 1 + int(np.searchsorted(places[k + 1 : last], end - period))
    return runs


def _smallest(runs: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Runs without those that only repeat a shorter period's run."""
    least: dict[tuple[int, int], int] = {}
    for start, end, period in sorted(runs, key=lambda run: run[2]):
        least.setdefault((start, end), period)
    return sorted((start, end, period) for (start, end), period in least.items())


def _text_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text (start word, length, period) that are long enough to count."""
    numbers: dict[bytes, int] = {}
    fresh = count()
    order = sorted(range(len(texts)), key=lambda k: -len(texts[k]))
    bounds = np.cumsum([len(texts[k]) + 1 for k in order], dtype=np.int64)
    codes = np.empty(int(bounds[-1]) if len(bounds) else 0, np.int64)
    start = 0
    for k, end in zip(order, bounds.tolist()):
        words = texts[k]
        for word in set(words).difference(numbers):
            numbers[word] = next(fresh)
        codes[start : end - 1] = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
        codes[end - 1] = next(fresh)
        start = end
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if len(codes) > MIN_WORDS:
        for start, end, period in sorted(find_runs(codes, bounds), key=lambda run: (run[0], run[2])):
            if end - start >= MIN_WORDS:
                text = int(np.searchsorted(bounds, start, "right"))
                out[order[text]].append((start - (int(bounds[text - 1]) if text else 0), end - start, period))
    return out


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run repeats: all it holds after its first period."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id, its ``runs`` and ``collapsed``: the words that stay, joined by one space.

    A run (``start`` word, ``length``, ``period`` in words) is a stretch that repeats its smallest period
    at least three times over at least 24 words and that no neighbouring word continues; runs come by
    start, then period. Words are what stands between ASCII white space, compared as they are. Null and
    empty texts have no words and no runs; repeated rows, also of one id, are each looked through; null
    ids stay; other columns are not carried. An empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def search(batches):
        for batch in batches:
            for part in pieces(batch, 200):
                texts = [(text or "").encode().split() for text in part.column("text").to_pylist()]
                found = _text_runs(texts)
                kept = [b" ".join(collapse(words, runs)).decode() for words, runs in zip(texts, found)]
                named = [[dict(zip(("start", "length", "period"), run)) for run in runs] for runs in found]
                columns = [part.column("id"), pa.array(named, kind), pa.array(kept, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "runs", "collapsed"])

    schema = f"id {rows.schema['id'].dataType.simpleString()}, runs array<struct<start bigint, length bigint, period bigint>>, collapsed string"
    return rows.mapInArrow(search, schema).withColumnRenamed("id", id_col)


def summarise_runs(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per row of ``periodic_runs``: the number of runs, the one with most periods, and digests of runs and text.

    Of runs with equally many periods the first one counts. Without runs its four columns are null.
    """
    longer = F.reduce(
        F.slice("runs", 2, F.greatest(F.size("runs"), F.lit(1))),
        F.get("runs", F.lit(0)),
        lambda best, run: F.when(run.length * best.period > best.length * run.period, run).otherwise(best),
    )
    lines = F.transform("runs", lambda run: F.concat_ws(",", run.start, run.length, run.period))
    text = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.withColumn("best", longer).select(
        id_col,
        F.size("runs").cast("bigint").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("(1000 * best.length) div best.period").alias("exponent_milli"),
        F.sha2(text.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
