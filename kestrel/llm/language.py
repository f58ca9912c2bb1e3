"""Language identification by cross-parsing against suffix automata of labelled text."""

from __future__ import annotations

from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.bpe import pieces

# The labelled sample per language: rows drawn by a hash of their id, and characters used of each.
SAMPLE_ROWS = 50
SAMPLE_CHARS = 400
SAMPLE_PLACES = 8
# Letters with an own code; codes 0 to 2 are padding, a break between words, and any other letter.
LETTERS = 61
STRIDE = 64
# Texts are parsed in strips of this length side by side; a phrase ends with its strip.
STRIP = 256


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Code 2 for every letter of Unicode and 1 for all else."""
    return np.array([2 if chr(i).isalpha() else 1 for i in range(0x110000)], np.uint8)


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``codes``."""
    steps, link, length, last = [{}], [-1], [0], 0
    for code in codes:
        new = len(steps)
        steps.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and code not in steps[at]:
            steps[at][code] = new
            at = link[at]
        if at >= 0:
            after = steps[at][code]
            if length[after] == length[at] + 1:
                link[new] = after
            else:
                twin = len(steps)
                steps.append(dict(steps[after]))
                link.append(link[after])
                length.append(length[at] + 1)
                while at >= 0 and steps[at].get(code) == after:
                    steps[at][code] = twin
                    at = link[at]
                link[after] = link[new] = twin
        last = new
    return steps


class Parser:
    """Counts the phrases that each language's text needs to spell out another text."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        common = Counter("".join(samples.values()).lower())
        alphabet = [c for c, _ in common.most_common() if c.isalpha()][:LETTERS]
        self.alphabet = np.array([ord(c) for c in alphabet], np.int64)
        self.tables, self.bits = [], []
        for language in self.languages:
            codes = self.codes(samples[language])
            self.tables.append(self._table(suffix_automaton(codes.tolist())))
            self.bits.append(np.log2(len(codes) + 2))

    def codes(self, text: str) -> np.ndarray:
        table = _letters()
        points = _points(text)
        own = table[points]
        order = np.argsort(self.alphabet)
        found = np.searchsorted(self.alphabet, points, sorter=order).clip(max=len(order) - 1) if len(order) else points
        if len(order):
            own = np.where(self.alphabet[order[found]] == points, order[found] + 3, own).astype(np.uint8)
        breaks = own == 1
        return own[~(breaks & np.concatenate(([True], breaks[:-1])))] if len(own) else own

    @staticmethod
    def _table(steps: list[dict[int, int]]) -> np.ndarray:
        """Next row times 2, plus 1 where the phrase ends and the next begins with this letter."""
        # The row after the last stands behind a letter that the sample lacks: a phrase of its own.
        alone = len(steps) * STRIDE * 2
        restart = np.full(STRIDE, alone + 1, np.int32)
        restart[0] = 0
        for code, to in steps[0].items():
            restart[code] = to * STRIDE * 2 + 1
        table = np.tile(restart, (len(steps) + 1, 1))
        table[0, 1:] = alone
        for at, own in enumerate(steps):
            for code, to in own.items():
                table[at, code] = to * STRIDE * 2
        return table.ravel()

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases by text and language."""
        strips = [max(1, -(-len(codes) // STRIP)) for codes in texts]
        starts = np.cumsum(strips) - strips
        grid = np.zeros(sum(strips) * STRIP, np.uint8)
        for start, codes in zip(starts, texts):
            grid[start * STRIP : start * STRIP + len(codes)] = codes
        grid = np.ascontiguousarray(grid.reshape(-1, STRIP).T)
        out = np.empty((len(texts), len(self.languages)))
        for k, table in enumerate(self.tables):
            at, ended = np.zeros(grid.shape[1], np.int32), np.ones(grid.shape[1], np.int32)
            for row in grid:
                at = table[at + row]
                ended += at & 1
                at >>= 1
            out[:, k] = np.add.reduceat(ended, starts)
        return out

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and its share of the likelihood, from phrases times the bits to name one."""
        codes = [self.codes(text or "") for text in texts]
        bits = self.phrases(codes) * np.array(self.bits)
        odds = np.exp2(bits.min(axis=1, keepdims=True) - bits)
        best, score = bits.argmin(axis=1), 1 / odds.sum(axis=1)
        blank = [not (own > 1).any() for own in codes]
        names = ["und" if no else self.languages[b] for no, b in zip(blank, best)]
        return names, [0.0 if no else float(s) for no, s in zip(blank, score)]


def _spread(text: Column, id: Column) -> Column:
    """``SAMPLE_CHARS`` characters of a text, from ``SAMPLE_PLACES`` places all over it, or all of a shorter one.

    So an opening that texts of all languages share takes only its own part of the sample.
    """
    each, part = SAMPLE_CHARS // SAMPLE_PLACES, F.length(text) / SAMPLE_PLACES
    shift = F.pmod(F.xxhash64(F.lit("place"), id), F.lit(1000)) / 1000
    cut = lambda k: F.substr(text, (1 + k * part + shift * (part - each)).cast("int"), F.lit(each))
    places = F.transform(F.sequence(F.lit(0), F.lit(SAMPLE_PLACES - 1)), cut)
    return F.when(F.length(text) <= SAMPLE_CHARS, text).otherwise(F.array_join(places, " "))


def learn_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> Parser:
    """A parser from at most ``SAMPLE_ROWS`` x ``SAMPLE_CHARS`` characters of each language in ``labelled``."""
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    drawn = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    rows = rows.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    rows = rows.withColumn("draw", F.row_number().over(drawn)).where(F.col("draw") <= SAMPLE_ROWS)
    samples: dict[str, list[str]] = {}
    for row in rows.withColumn("text", _spread(F.col("text"), F.col("id"))).orderBy("lang", "draw").collect():
        samples.setdefault(row["lang"], []).append(row["text"])
    return Parser({lang: " ".join(texts) for lang, texts in samples.items()})


def identify_languages(docs: DataFrame, parser: Parser, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id, ``lang_pred`` and ``score`` between 0 and 1.

    The language wins whose labelled text spells out the whole text in the fewest phrases, each the
    longest match from where the last one ended, weighed by the size of that labelled text. A text
    that is null or has no letter is ``und`` with score 0, as is any text if no language was learned.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double"
    shared = docs.sparkSession.sparkContext.broadcast(parser)

    def identify(batches):
        for batch in batches:
            for part in pieces(batch):
                texts = part.column("text").to_pylist()
                own = shared.value
                names, scores = own.predict(texts) if own.languages else (["und"] * len(texts), [0.0] * len(texts))
                columns = [part.column("id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "lang_pred", "score"])

    return rows.mapInArrow(identify, schema).withColumnRenamed("id", id_col)
