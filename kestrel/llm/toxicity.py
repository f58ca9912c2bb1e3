"""Toxicity scores from a learned lexicon, matched with misspellings and weighed by context."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.bpe import Recent, pieces
from kestrel.session import checkpoint_root

# Labelled rows that the lexicon and the weights are learned from, drawn by a hash of the id.
SAMPLE_ROWS = 20_000
# A term occurs in this share of toxic texts at least, and this many times as often there as elsewhere.
LEAST_SHARE, LEAST_RATIO = 0.01, 30
MOST_TERMS = 5000
# Terms from this length on match with one letter changed, added or left out.
FUZZY_LENGTH = 5
WORD = re.compile(r"[^\W\d_]+")
# Digits and symbols that can stand for a letter, or part two, inside a word.
MARKS = r"[\d_*@$!#%&+=|^~.'’-]"
# Words with such marks between their letters, as one unit.
UNIT = re.compile(rf"[^\W\d_]+(?:{MARKS}[^\W\d_]+)*")
QUOTES = "\"“”„«»‹›"
# Characters on either side of a term that tell a quotation from direct speech.
CONTEXT = 60


class Matcher:
    """The Levenshtein automaton of a word intersected with a trie of terms, determinised as needed.

    A state is the set of trie nodes reached, each with the fewest edits so far. Most words leave
    the trie after a few letters.
    """

    def __init__(self, terms: list[str], exact: frozenset[str] = frozenset()):
        self.terms, self.exact = terms, exact
        self.children: list[dict[str, int]] = [{}, {}]
        self.final: set[int] = set()
        for term in terms:
            # Short terms have a trie of their own, entered with the one edit already spent.
            at = 0 if len(term) >= FUZZY_LENGTH else 1
            for letter in term:
                if letter not in self.children[at]:
                    self.children[at][letter] = len(self.children)
                    self.children.append({})
                at = self.children[at][letter]
            self.final.add(at)
        self.known = set(terms)
        self.reset()

    def reset(self) -> None:
        self.steps: dict[frozenset, dict[str, frozenset]] = {}
        self.start = self._closed({0: 0, 1: 1})

    def _closed(self, nodes: dict[int, int]) -> frozenset:
        """Add the nodes that leaving out a letter of the term reaches."""
        for node, edits in list(nodes.items()):
            if edits == 0:
                for child in self.children[node].values():
                    nodes.setdefault(child, 1)
        return frozenset(nodes.items())

    def _step(self, state: frozenset, letter: str) -> frozenset:
        nodes: dict[int, int] = {}
        for node, edits in state:
            child = self.children[node].get(letter)
            if child is not None:
                nodes[child] = min(edits, nodes.get(child, 1))
            if edits == 0:
                for other in (node, *self.children[node].values()):
                    nodes.setdefault(other, 1)
        return self._closed(nodes)

    def matches(self, word: str) -> bool:
        """Whether the word is a term, or one edit from a long one and not known to be harmless."""
        if word in self.known:
            return True
        if word in self.exact:
            return False
        if len(self.steps) > 100_000:
            self.reset()
        state = self.start
        for letter in word:
            own = self.steps.setdefault(state, {})
            if letter not in own:
                own[letter] = self._step(state, letter)
            state = own[letter]
            if not state:
                return False
        return any(node in self.final for node, _ in state)


@dataclass
class Scorer:
    """Scores texts by the terms found in them, those in quotation apart."""

    terms: list[str]
    harmless: frozenset[str] = frozenset()
    weights: np.ndarray = field(default_factory=lambda: np.array([-6.0, 4.0, 1.0]))

    def __post_init__(self):
        self.matcher = Matcher(self.terms, self.harmless)
        self.units = Recent(self._terms)

    def __reduce__(self):
        return Scorer, (self.terms, self.harmless, self.weights)

    def _terms(self, unit: str) -> tuple[tuple[int, int], ...]:
        """Start and end of the terms in a unit: words, and two words with the mark between them."""
        words = [found.span() for found in WORD.finditer(unit)]
        plain = [self.matcher.matches(unit[a:b]) for a, b in words]
        spans = [span for span, one in zip(words, plain) if one]
        joined = False
        for k in range(1, len(words)):
            a, b = words[k - 1][0], words[k][1]
            # A word counts once, whether it is a term itself or only together with its neighbour.
            joined = not (joined or plain[k - 1] or plain[k]) and self.matcher.matches(unit[a:b])
            if joined:
                spans.append((a, b))
        return tuple(sorted(spans))

    def features(self, text: str) -> tuple[float, float]:
        """Log counts of terms said directly and of terms in quotation."""
        lowered = text.lower()
        if not any(map(self.units.__getitem__, UNIT.findall(lowered))):
            return 0.0, 0.0
        direct = quoted = 0
        for found in UNIT.finditer(lowered):
            for a, b in self.units[found[0]]:
                start, end = found.start() + a, found.start() + b
                before = lowered[max(0, start - CONTEXT) : start].rpartition("\n")[2]
                after = lowered[end : end + CONTEXT].partition("\n")[0]
                inside = sum(map(before.count, QUOTES)) % 2 and any(q in after for q in QUOTES)
                quoted += bool(inside)
                direct += not inside
        return float(np.log1p(direct)), float(np.log1p(quoted))

    def score(self, texts: list[str | None]) -> np.ndarray:
        rows = np.array([(1.0, *self.features(text or "")) for text in texts]).reshape(-1, 3)
        return 1 / (1 + np.exp(-rows @ self.weights))


def _fit(rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression with a small penalty, by Newton's method; no term ever speaks against toxicity."""
    weights, penalty = np.zeros(rows.shape[1]), np.diag([1e-3, 1e-2, 1e-2])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (labels - p) - penalty @ weights
        step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + penalty, slope)
        weights = weights + np.clip(step, -3, 3)
        if abs(step).max() < 1e-8:
            break
    return np.append(weights[:1], np.maximum(weights[1:], 0))


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> Scorer:
    """A scorer from the texts of at most about ``SAMPLE_ROWS`` labelled rows (0 or 1; others are ignored).

    Terms are words much more common in toxic texts. Words one edit away from a term that occur in
    other texts are kept as harmless. Without toxic rows the scorer finds nothing toxic.
    """
    checkpoint_root(docs.sparkSession)
    marks = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).alias("toxic"))
    share = min(1.0, SAMPLE_ROWS / max(1, marks.count()))
    marks = marks.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int((1 << 20) * share))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    # The sample's ids and labels are bounded by SAMPLE_ROWS, so only they move.
    rows = texts.join(F.broadcast(marks), "id").checkpoint()
    classes = dict(rows.groupBy("toxic").count().collect())
    toxic, clean = classes.get(1, 0), classes.get(0, 0)
    if not toxic:
        return Scorer([])
    # Words with a mark inside are counted too: "who're" is one edit from another word, and harmless.
    marked = F.regexp_extract_all(F.lower("text"), F.lit(rf"\p{{L}}+{MARKS}\p{{L}}+"), F.lit(0))
    spoken = F.concat(F.split(F.lower("text"), r"[^\p{L}]+"), marked)
    found = rows.select("toxic", F.explode(F.array_distinct(spoken)).alias("word"))
    counts = found.where("word <> ''").groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    ratio = (F.col("bad") / toxic) / ((F.col("good") + 0.5) / max(clean, 1))
    strong = (F.col("bad") >= max(3, LEAST_SHARE * toxic)) & (ratio >= LEAST_RATIO)
    terms = [r[0] for r in counts.where(strong).orderBy(F.col("bad").desc(), "word").limit(MOST_TERMS).collect()]
    matcher = Matcher(terms)

    def close(batches):
        for batch in batches:
            near = pa.array([matcher.matches(word) for word in batch.column("word").to_pylist()], pa.bool_())
            yield batch.filter(near)

    others = counts.where(~strong & (F.col("good") > 0) & (ratio < LEAST_RATIO)).select("word")
    harmless = frozenset(r[0] for r in others.mapInArrow(close, "word string").orderBy("word").limit(20 * MOST_TERMS).collect())
    scorer = Scorer(terms, harmless)

    def describe(batches):
        for batch in batches:
            each = [scorer.features(text) for text in batch.column("text").to_pylist()]
            direct, quoted = (pa.array([x[k] for x in each], pa.float64()) for k in (0, 1))
            yield pa.RecordBatch.from_arrays([batch.column("toxic").cast(pa.int32()), direct, quoted], ["toxic", "direct", "quoted"])

    seen = rows.mapInArrow(describe, "toxic int, direct double, quoted double").groupBy("toxic", "direct", "quoted").count().collect()
    table = np.array([(1.0, r["direct"], r["quoted"], r["toxic"], r["count"]) for r in seen])
    table = np.repeat(table, table[:, 4].astype(int), axis=0)
    return Scorer(terms, harmless, _fit(table[:, :3], table[:, 3]))


def score_toxicity(docs: DataFrame, scorer: Scorer, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id and ``score`` between 0 and 1; null and empty texts score as texts without terms."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    def score(batches):
        for batch in batches:
            for part in pieces(batch):
                found = pa.array(shared.value.score(part.column("text").to_pylist()), pa.float64())
                yield pa.RecordBatch.from_arrays([part.column("id"), found], ["id", "score"])

    schema = f"id {rows.schema['id'].dataType.simpleString()}, score double"
    return rows.mapInArrow(score, schema).withColumnRenamed("id", id_col)
