"""Parent/child operators over postings: questions (type 1) and answers (type 2).

Postings are the distinct rows produced by ``kestrel.sources.postings.parse_postings``.
A question id carried by two different question postings is ambiguous and dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.text import LANGUAGES, vocabulary_array

QUESTION, ANSWER = 1, 2
# Distance between neighbouring languages on the x axis of the clustering space.
SPREAD = 50000


def questions(postings: DataFrame) -> DataFrame:
    """Unambiguous questions: (question_id, tags)."""
    q = postings.where(F.col("posting_type") == QUESTION)
    return (
        q.groupBy("id")
        .agg(F.count(F.lit(1)).alias("_k"), F.first("tags").alias("tags"))
        .where(F.col("_k") == 1)
        .select(F.col("id").alias("question_id"), "tags")
    )


def answers(postings: DataFrame) -> DataFrame:
    """Answers with a parent: (answer_id, parent_id, score)."""
    return postings.where((F.col("posting_type") == ANSWER) & F.col("parent_id").isNotNull()).select(
        F.col("id").alias("answer_id"), "parent_id", "score"
    )


def thread_pairs(q: DataFrame, a: DataFrame) -> DataFrame:
    """One row per (question, answer) with answer.parent_id = question.id.

    ``q`` and ``a`` are rows as from ``questions`` and ``answers``. A question with very many answers
    is a skewed join key. Adaptive execution splits its answers over several tasks if the questions
    reach the join through a shuffle of their own, so pass them from a stored table, not straight
    from the aggregate.
    """
    return q.join(a, q.question_id == a.parent_id, "inner").select(
        "question_id", F.col("tags").alias("question_tags"), "answer_id", F.col("score").alias("answer_score")
    )


def best_answer_scores(postings: DataFrame) -> DataFrame:
    """(question_id, tags, high_score): max(0, best answer score) per answered question.

    Answers are reduced to one maximum per parent before the join (partial aggregation
    collapses a hot parent on the map side), so the join sees one row per key on both sides.
    """
    best = answers(postings).groupBy("parent_id").agg(F.max("score").alias("_best"))
    q = questions(postings)
    return q.join(best, q.question_id == best.parent_id, "inner").select(
        "question_id", "tags", F.greatest(F.col("_best"), F.lit(0)).cast("int").alias("high_score")
    )


def language_index(tags: F.Column, vocab: Sequence[str] = LANGUAGES) -> F.Column:
    """0-based vocabulary position of a whole tag; -1 when unknown, null when the tag is null."""
    return (F.array_position(vocabulary_array(vocab), tags) - 1).cast("int")


def language_vectors(
    scored: DataFrame, vocab: Sequence[str] = LANGUAGES, spread: int = SPREAD
) -> tuple[DataFrame, DataFrame]:
    """(vectors, unknown): integer points for tagged questions, and questions with unknown tags.

    vectors: question_id, lang_index, x = lang_index * spread, y = high_score.
    unknown: question_id, tags of questions whose whole tag is not a vocabulary entry.
    """
    tagged = scored.where(F.col("tags").isNotNull()).withColumn("lang_index", language_index(F.col("tags"), vocab))
    vectors = tagged.where(F.col("lang_index") >= 0).select(
        "question_id",
        "lang_index",
        (F.col("lang_index").cast("long") * F.lit(spread)).alias("x"),
        F.col("high_score").cast("long").alias("y"),
    )
    unknown = tagged.where(F.col("lang_index") < 0).select("question_id", "tags")
    return vectors, unknown


def score_sum_max(postings: DataFrame) -> DataFrame:
    """Per posting type: count, 64-bit score sum (0 when empty) and max (null when empty).

    An empty input still gives one row, with a null posting type.
    """
    grouped = postings.groupBy("posting_type").agg(
        F.count(F.lit(1)).alias("n_postings"),
        F.coalesce(F.sum(F.col("score").cast("long")), F.lit(0)).cast("long").alias("score_sum"),
        F.max("score").alias("score_max"),
    )
    empty = (
        postings.agg(F.count(F.lit(1)).alias("n_postings"))
        .where(F.col("n_postings") == 0)
        .select(
            F.lit(None).cast("int").alias("posting_type"),
            F.col("n_postings"),
            F.lit(0).cast("long").alias("score_sum"),
            F.lit(None).cast("int").alias("score_max"),
        )
    )
    return grouped.unionByName(empty)


def answer_quality(postings: DataFrame, vocab: Sequence[str] = LANGUAGES) -> DataFrame:
    """(language, n_questions, n_answered, n_accepted, n_accepted_best) for every language.

    Answers are reduced per question, and per question and answer, before they meet the questions, so a
    question with very many answers is one row on either side.
    """
    asked = postings.where(F.col("posting_type") == QUESTION).groupBy("id").agg(
        F.count(F.lit(1)).alias("k"), F.first("tags").alias("language"), F.first("accepted_answer").alias("accepted")
    )
    asked = asked.where((F.col("k") == 1) & F.col("language").isin(*vocab)).select("id", "language", "accepted")
    given = answers(postings)
    best = given.groupBy(F.col("parent_id").alias("id")).agg(F.max("score").alias("best"))
    own = given.groupBy(F.col("parent_id").alias("id"), F.col("answer_id").alias("accepted")).agg(F.max("score").alias("own"))
    joined = asked.join(best, "id", "left").join(own, ["id", "accepted"], "left")
    counts = joined.groupBy("language").agg(
        F.count("*").alias("n_questions"), F.count("best").alias("n_answered"), F.count("own").alias("n_accepted"),
        F.count_if(F.col("own") == F.col("best")).alias("n_accepted_best"),
    )
    every = postings.sparkSession.createDataFrame([(t,) for t in vocab], "language string")
    return every.join(counts, "language", "left").na.fill(0)
