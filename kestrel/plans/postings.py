"""Question/answer queries over the raw posting dump (``posting_lines``)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import integer_kmeans as ikm
from kestrel.operators import sampling, threads
from kestrel.operators.text import LANGUAGES
from kestrel.session import work_dir
from kestrel.sources.postings import parse_postings, read_lines

# Number of starting centres, the seed of the MD5 orders, step limit and stop threshold.
K = 45
SEED = 42
MAX_STEPS = 120
ETA = 20


def _postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_postings(read_lines(spark, data_dir))[0]


def _vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return threads.language_vectors(threads.best_answer_scores(_postings(spark, data_dir)))[0]


def posting_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct typed postings; malformed lines are written verbatim to a quarantine table."""
    postings, quarantine = parse_postings(read_lines(spark, data_dir))
    out = work_dir(spark, "posting_scan")
    quarantine.write.parquet(f"{out}/quarantine")
    postings.write.parquet(f"{out}/postings")
    return spark.read.parquet(f"{out}/postings")


def thread_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(question_id, question_tags, answer_id, answer_score) for every question-answer pair."""
    postings, out = _postings(spark, data_dir), work_dir(spark, "thread_pairs")
    threads.questions(postings).write.parquet(f"{out}/questions")
    return threads.thread_pairs(spark.read.parquet(f"{out}/questions"), threads.answers(postings))


def best_answer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """(question_id, tags, high_score) per answered question."""
    return threads.best_answer_scores(_postings(spark, data_dir))


def language_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer points of answered questions with a known tag.

    Questions with unknown tags go to the table ``unknown_tags``, their number per tag to
    ``unknown_tag_counts``. The lines are parsed once, for the table of best scores.
    """
    out = work_dir(spark, "language_vectors")
    threads.best_answer_scores(_postings(spark, data_dir)).write.parquet(f"{out}/best_scores")
    vectors, unknown = threads.language_vectors(spark.read.parquet(f"{out}/best_scores"))
    unknown.write.parquet(f"{out}/unknown_tags")
    unknown.groupBy("tags").agg(F.count(F.lit(1)).alias("n_questions")).write.parquet(f"{out}/unknown_tag_counts")
    return vectors


def language_answer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole job: per language, questions answered, with an accepted answer, and with one that scored best.

    Malformed lines and the parsed postings are written beside the report.
    """
    postings, quarantine = parse_postings(read_lines(spark, data_dir))
    out = work_dir(spark, "language_answer_job")
    quarantine.write.parquet(f"{out}/quarantine")
    postings.write.parquet(f"{out}/postings")
    threads.answer_quality(spark.read.parquet(f"{out}/postings")).write.parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def score_sum_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per posting type: count, score sum and score maximum."""
    return threads.score_sum_max(_postings(spark, data_dir))


def seeds_from(vectors: DataFrame, k: int = K, seed: int = SEED) -> DataFrame:
    """(center, question_id, x, y): k / 15 vectors per language in MD5 order."""
    per = k // len(LANGUAGES)
    s = sampling.per_group_sample(vectors, k, len(LANGUAGES), "lang_index", "question_id", seed)
    return s.select(
        (F.col("lang_index") * F.lit(per) + F.col("_r")).cast("int").alias("center"), "question_id", "x", "y"
    )


def seed_centres(seeds: DataFrame) -> list[tuple[int, int]]:
    rows = sorted(seeds.select("center", "x", "y").collect(), key=lambda r: r["center"])
    return [(int(r["x"]), int(r["y"])) for r in rows]


def seed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 45 starting centres, three per language."""
    return seeds_from(_vectors(spark, data_dir))


def vector_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """45 question vectors in MD5 order, languages unbalanced."""
    s = sampling.fixed_size_sample(_vectors(spark, data_dir), K, "question_id", SEED)
    return s.select("sample_rank", "question_id", "x", "y")


def _centres_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "center int, x bigint, y bigint, size bigint, shift bigint")


def nearest_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's nearest starting centre and squared distance."""
    vectors = _vectors(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    centres = seed_centres(seeds_from(vectors))
    return ikm.assign(vectors, centres).select("question_id", "center", "distance")


def kmeans_first_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One step from the seeded centres: new position, size and squared shift per centre."""
    vectors = _vectors(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    centres = seed_centres(seeds_from(vectors))
    step = ikm.kmeans_step(ikm.collapse(vectors), centres)
    vectors.unpersist()
    rows = [(i, c[0], c[1], step.sizes[i], step.shifts[i]) for i, c in enumerate(step.centres)]
    return _centres_frame(spark, rows).select("center", "x", "y", "size", "shift")


@dataclass
class ClusterRun:
    vectors: DataFrame
    run: ikm.KMeansRun


def _run_kmeans(spark: SparkSession, data_dir: str) -> ClusterRun:
    vectors = _vectors(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    centres = seed_centres(seeds_from(vectors))
    return ClusterRun(vectors, ikm.integer_kmeans(vectors, centres, MAX_STEPS, ETA))


def integer_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final centres after k-means from the seeds, with the step count and convergence flag."""
    r = _run_kmeans(spark, data_dir)
    r.vectors.unpersist()
    rows = [(i, x, y, r.run.steps, r.run.converged) for i, (x, y) in enumerate(r.run.centres)]
    return spark.createDataFrame(rows, "center int, x bigint, y bigint, steps int, converged boolean")


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dominant language, its percent, size and median score of each final cluster."""
    r = _run_kmeans(spark, data_dir)
    return ikm.cluster_profile(r.vectors, r.run.centres)


def posting_cluster_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole clustering job: parse, quarantine, score, vectorise, seed, iterate, profile, write."""
    postings, quarantine = parse_postings(read_lines(spark, data_dir))
    out = work_dir(spark, "posting_cluster_job")
    quarantine.write.parquet(f"{out}/quarantine")
    vectors, unknown = threads.language_vectors(threads.best_answer_scores(postings))
    vectors.write.parquet(f"{out}/vectors")
    unknown.write.parquet(f"{out}/unknown_tags")
    vectors = spark.read.parquet(f"{out}/vectors")
    centres = seed_centres(seeds_from(vectors))
    run = ikm.integer_kmeans(vectors, centres, MAX_STEPS, ETA)
    spark.createDataFrame(
        [(run.steps, run.converged, spark.read.parquet(f"{out}/unknown_tags").count())],
        "steps int, converged boolean, unknown_tags bigint",
    ).write.parquet(f"{out}/run")
    ikm.cluster_profile(vectors, run.centres).write.parquet(f"{out}/profile")
    return spark.read.parquet(f"{out}/profile").select(
        "center", "dominant_language", "lang_percent", "cluster_size", "median_score", "order"
    )


_VOCAB_VALUES = ", ".join(f"({i}, '{t}')" for i, t in enumerate(LANGUAGES))

# Distinct typed postings, in DuckDB.
POSTINGS_SQL = """
WITH raw AS (SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM posting_lines),
t AS (
  SELECT f, len(f) AS n,
    CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS posting_type,
    CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS id,
    CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS accepted_answer,
    CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS parent_id,
    CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END AS score,
    CASE WHEN len(f) >= 6 THEN f[6] END AS tags
  FROM raw
)
SELECT DISTINCT posting_type, id, accepted_answer, parent_id, score, tags FROM t
WHERE n >= 5 AND posting_type IS NOT NULL AND id IS NOT NULL AND score IS NOT NULL
  AND (f[3] = '' OR accepted_answer IS NOT NULL) AND (f[4] = '' OR parent_id IS NOT NULL)
"""

POSTING_SCAN_SQL = f"SELECT * FROM ({POSTINGS_SQL}) p"

_QUESTIONS_SQL = f"""
SELECT id AS question_id, min(tags) AS tags FROM ({POSTINGS_SQL}) p
WHERE posting_type = 1 GROUP BY id HAVING count(*) = 1
"""

THREAD_PAIRS_SQL = f"""
WITH q AS ({_QUESTIONS_SQL}),
a AS (SELECT id AS answer_id, parent_id, score FROM ({POSTINGS_SQL}) p WHERE posting_type = 2 AND parent_id IS NOT NULL)
SELECT q.question_id, q.tags AS question_tags, a.answer_id, a.score AS answer_score
FROM q JOIN a ON a.parent_id = q.question_id
"""

BEST_ANSWER_SCORES_SQL = f"""
WITH q AS ({_QUESTIONS_SQL}),
a AS (SELECT parent_id, max(score) AS best FROM ({POSTINGS_SQL}) p WHERE posting_type = 2 AND parent_id IS NOT NULL GROUP BY parent_id)
SELECT q.question_id, q.tags, CAST(greatest(a.best, 0) AS INTEGER) AS high_score
FROM q JOIN a ON a.parent_id = q.question_id
"""

LANGUAGE_VECTORS_SQL = f"""
WITH s AS ({BEST_ANSWER_SCORES_SQL}),
v AS (SELECT * FROM (VALUES {_VOCAB_VALUES}) t(pos, term))
SELECT s.question_id, CAST(v.pos AS INTEGER) AS lang_index, CAST(v.pos AS BIGINT) * 50000 AS x,
       CAST(s.high_score AS BIGINT) AS y
FROM s JOIN v ON s.tags = v.term
"""

SEED_VECTORS_SQL = f"""
WITH v AS ({LANGUAGE_VECTORS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY lang_index ORDER BY md5('42:' || question_id::VARCHAR), question_id) - 1 AS r FROM v)
SELECT CAST(lang_index * 3 + r AS INTEGER) AS center, question_id, x, y FROM r WHERE r < 3
"""

VECTOR_SAMPLE_SQL = f"""
WITH v AS ({LANGUAGE_VECTORS_SQL}),
r AS (SELECT *, row_number() OVER (ORDER BY md5('42:' || question_id::VARCHAR), question_id) AS sample_rank FROM v)
SELECT CAST(sample_rank AS INTEGER) AS sample_rank, question_id, x, y FROM r WHERE sample_rank <= 45
"""

NEAREST_SEED_SQL = f"""
WITH v AS ({LANGUAGE_VECTORS_SQL}),
c AS ({SEED_VECTORS_SQL}),
d AS (
  SELECT v.question_id, c.center, (v.x - c.x) * (v.x - c.x) + (v.y - c.y) * (v.y - c.y) AS distance,
         row_number() OVER (PARTITION BY v.question_id ORDER BY (v.x - c.x) * (v.x - c.x) + (v.y - c.y) * (v.y - c.y), c.center) AS rn
  FROM v, c
)
SELECT question_id, center, CAST(distance AS BIGINT) AS distance FROM d WHERE rn = 1
"""

KMEANS_FIRST_STEP_SQL = f"""
WITH v AS ({LANGUAGE_VECTORS_SQL}),
c AS ({SEED_VECTORS_SQL}),
a AS (SELECT n.center, v.x, v.y FROM ({NEAREST_SEED_SQL}) n JOIN v USING (question_id)),
m AS (SELECT center, count(*) AS size, sum(x) AS sx, sum(y) AS sy FROM a GROUP BY center),
s AS (
  SELECT c.center,
         CASE WHEN m.size IS NULL THEN c.x ELSE trunc(m.sx / m.size) END AS nx,
         CASE WHEN m.size IS NULL THEN c.y ELSE trunc(m.sy / m.size) END AS ny,
         coalesce(m.size, 0) AS size, c.x AS ox, c.y AS oy
  FROM c LEFT JOIN m USING (center)
)
SELECT center, CAST(nx AS BIGINT) AS x, CAST(ny AS BIGINT) AS y, CAST(size AS BIGINT) AS size,
       CAST((nx - ox) * (nx - ox) + (ny - oy) * (ny - oy) AS BIGINT) AS shift
FROM s
"""

SCORE_SUM_MAX_SQL = f"""
WITH p AS ({POSTINGS_SQL})
SELECT posting_type, CAST(count(*) AS BIGINT) AS n_postings, CAST(coalesce(sum(score), 0) AS BIGINT) AS score_sum,
       max(score) AS score_max
FROM p GROUP BY posting_type
"""

LANGUAGE_ANSWERS_SQL = f"""
WITH p AS ({POSTINGS_SQL}),
q AS (
  SELECT id, min(tags) AS language, min(accepted_answer) AS accepted FROM p WHERE posting_type = 1 GROUP BY id HAVING count(*) = 1
),
a AS (SELECT parent_id, id, score, max(score) OVER (PARTITION BY parent_id) AS best FROM p WHERE posting_type = 2 AND parent_id IS NOT NULL),
s AS (
  SELECT q.id, q.language, count(a.id) > 0 AS answered, coalesce(bool_or(a.id = q.accepted), false) AS accepted,
         coalesce(bool_or(a.id = q.accepted AND a.score = a.best), false) AS accepted_best
  FROM q LEFT JOIN a ON a.parent_id = q.id GROUP BY q.id, q.language
)
SELECT v.term AS language, count(s.id) AS n_questions, count(*) FILTER (answered) AS n_answered,
       count(*) FILTER (s.accepted) AS n_accepted, count(*) FILTER (accepted_best) AS n_accepted_best
FROM (VALUES {_VOCAB_VALUES}) v(pos, term) LEFT JOIN s ON s.language = v.term GROUP BY v.term
"""
