"""Text measures and quality rules in Spark expressions, run as a cascade that stops at the first rejection."""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.session import checkpoint_root

SPACES = r"[\x20\x09-\x0D]+"
RUN = 8
# Rows on which the cost and the rejections of each rule are estimated.
SAMPLE_ROWS = 2000


def let(value: Column, then) -> Column:
    """``then(value)`` with ``value`` computed once per row, wherever the optimiser moves the expression."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def word_chars(words: Column) -> Column:
    """Code points in all words."""
    return F.length(F.array_join(words, "")).cast("long")


def symbols(text: Column) -> Column:
    """Characters that are one of # * $ % & | < >."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[#*$%&|<>]")), F.lit(0)).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def word_runs(words: Column) -> Column:
    """Hash of each run of 8 words."""
    last = F.size(words) - RUN
    starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i + 1, RUN)))


def repeated_words(runs: Column) -> Column:
    """Words covered by runs (``word_runs``) that the text holds twice or more, the first included.

    Texts without such a run, the usual case, only pay for a distinct count; others sort their runs.
    """
    marked = F.array_sort(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("start"))))

    def starts(ordered: Column) -> Column:
        twin = lambda one, i, step: F.coalesce(one["run"] == F.get(ordered, i + step)["run"], F.lit(False))
        before = F.filter(ordered, lambda one, i: twin(one, i, -1) | twin(one, i, 1))
        return F.array_sort(F.transform(before, lambda one: one["start"]))

    def covered(starts: Column) -> Column:
        each = F.transform(starts, lambda at, k: F.least(F.lit(RUN), F.coalesce(F.get(starts, k + 1) - at, F.lit(RUN))))
        return F.aggregate(each, F.lit(0), lambda total, n: total + n)

    counted = let(marked, lambda ordered: let(starts(ordered), covered))
    return F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0)).otherwise(counted).cast("long")


@dataclass(frozen=True)
class Rule:
    """A named test of a text: ``rejects`` takes the text and its words and gives a boolean column."""

    name: str
    rejects: object


# Rules with wide margins: they reject texts that are plainly not prose in any language.
RULES = (
    Rule("symbols", lambda text, words: symbols(text) * 5 > F.size(words)),
    Rule("word_length", lambda text, words: ~word_chars(words).between(2 * F.size(words), 20 * F.size(words))),
    Rule("repeated_lines", lambda text, words: repeated_lines(text) * 2 > F.size(F.split(text, "\n"))),
    Rule("few_distinct_words", lambda text, words: F.size(F.array_distinct(words)) * 20 < F.size(words)),
)
# The least a text must meet: 20 words, and at most 30% of them in runs of 8 words said before.
BASE_RULES = (
    Rule("few_words", lambda text, words: F.size(words) < 20),
    Rule("repeated_words", lambda text, words: let(word_runs(words), repeated_words) * 100 > F.size(words) * 30),
)


def order_rules(docs: DataFrame, rules: tuple[Rule, ...], text_col: str = "text") -> tuple[Rule, ...]:
    """Rules by rejections per second on a sample of about ``SAMPLE_ROWS`` rows from the whole table, the best first.

    The order changes how soon a text is rejected, never whether it is.
    """
    checkpoint_root(docs.sparkSession)
    drawn = docs.select(F.col(text_col).alias("text")).sample(min(1.0, SAMPLE_ROWS / max(1, docs.count())), seed=0)
    sample = drawn.select("text", words(F.col("text")).alias("words")).checkpoint()

    def run(test: Column) -> tuple[int, float]:
        began = time.perf_counter()
        return sample.agg(F.count_if(test)).first()[0], time.perf_counter() - began

    # What any job takes, a test of nothing included, says nothing about a rule.
    nothing = F.size("words") < 0
    start = min(run(nothing)[1] for _ in range(3))

    def rate(rule: Rule) -> float:
        rejected, seconds = run(rule.rejects(F.col("text"), F.col("words")))
        return rejected / max(seconds - start, 1e-3)

    rates = {rule.name: rate(rule) for rule in rules}
    return tuple(sorted(rules, key=lambda rule: (-rates[rule.name], rule.name)))


def rejected_by(text: Column, words: Column, rules: tuple[Rule, ...]) -> Column:
    """Name of the first rule that rejects a text, or null; later rules are then not computed."""
    verdict = F
    for rule in rules:
        verdict = verdict.when(F.coalesce(rule.rejects(text, words), F.lit(False)), F.lit(rule.name))
    return verdict.otherwise(F.lit(None).cast("string"))


def measure_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id, word count, the four measures, ``base_failed`` and ``kept``.

    A null or empty text has no words and fails. Repeated rows give repeated results; other
    columns are not carried. ``kept`` needs the base to pass and no rule of ``RULES`` to reject.
    """
    rules = order_rules(docs, RULES, text_col)
    rows = docs.select(F.col(id_col), F.col(text_col).alias("_text"), words(F.col(text_col)).alias("_words"))
    text, own = F.col("_text"), F.col("_words")
    measured = rows.withColumn("_runs", word_runs(own)).select(
        F.col(id_col),
        F.size(own).cast("long").alias("n_words"),
        word_chars(own).alias("word_chars"),
        symbols(text).alias("n_symbols"),
        repeated_lines(text).alias("n_dup_lines"),
        repeated_words(F.col("_runs")).alias("n_repeat_words"),
        rejected_by(text, own, rules).isNull().alias("_passes"),
    )
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & F.col("_passes")).drop("_passes")


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows whose text passes the base and every rule, with all their columns."""
    rules = order_rules(docs, BASE_RULES + RULES, text_col)
    text = F.col(text_col)
    return docs.where(let(words(text), lambda own: rejected_by(text, own, rules)).isNull())
