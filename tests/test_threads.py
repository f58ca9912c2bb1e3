from collections import Counter

import pytest
from pyspark.sql import functions as F

from kestrel.operators import integer_kmeans as ikm
from kestrel.operators import sampling, threads
from kestrel.operators.text import LANGUAGES
from kestrel.plans import postings as plans
from kestrel.sources.postings import parse_postings

LINES = [
    "1,1,,,5,Java", "2,2,,1,3,", "2,3,,1,8,", "1,4,,,0,Python", "2,5,,4,-2,", "1,6,,,9,Scala",
    "1,7,,,1,", "2,8,,7,4,", "2,9,,99,6,", "2,10,,,7,",
]


def _postings(spark, lines):
    return parse_postings(spark.createDataFrame([(x,) for x in lines], "line string"))


def test_pairs_scores_and_vectors(spark):
    postings, bad = _postings(spark, LINES)
    assert bad.count() == 0
    pairs = sorted((r["question_id"], r["answer_id"]) for r in threads.thread_pairs(threads.questions(postings), threads.answers(postings)).collect())
    assert pairs == [(1, 2), (1, 3), (4, 5), (7, 8)]
    best = {r["question_id"]: r["high_score"] for r in threads.best_answer_scores(postings).collect()}
    assert best == {1: 8, 4: 0, 7: 4}
    vectors, unknown = threads.language_vectors(threads.best_answer_scores(postings))
    assert sorted((r["x"], r["y"]) for r in vectors.collect()) == [(50000, 8), (150000, 0)]
    assert unknown.count() == 0


def test_malformed_and_repeated_lines(spark):
    # Made-up broken lines: header, too few fields, non-numeric score, trailing commas, extra field.
    lines = ["postingType,id,acceptedAnswer,parentId,score,tags", "1,2,,", "1,3,,,x,Java", "", "1,4,,,2,Java,extra",
             "1,4,,,2,Java", "3,5,,,1", "1,6,,,-3,,", " 1,7,,,1,"]
    postings, bad = _postings(spark, lines)
    got = sorted((r["posting_type"], r["id"], r["score"], r["tags"]) for r in postings.collect())
    assert got == [(1, 4, 2, "Java"), (1, 6, -3, None), (3, 5, 1, None)]
    assert bad.count() == 5


def test_ambiguous_question_is_dropped(spark):
    postings, _ = _postings(spark, ["1,1,,,5,Java", "1,1,,,6,Java", "2,2,,1,3,"])
    assert threads.best_answer_scores(postings).count() == 0


def test_sum_and_max_conventions(spark):
    postings, _ = _postings(spark, ["1,1,,,1,", "1,2,,,2,", "2,3,,1,0,", "1,9,,,-4,"])
    got = {r["posting_type"]: (r["n_postings"], r["score_sum"], r["score_max"]) for r in threads.score_sum_max(postings).collect()}
    assert got == {1: (3, -1, 2), 2: (1, 0, 0)}
    empty, _ = _postings(spark, ["bad"])
    rows = threads.score_sum_max(empty).collect()
    assert [(r["posting_type"], r["n_postings"], r["score_sum"], r["score_max"]) for r in rows] == [(None, 0, 0, None)]


def test_integer_kmeans_steps(spark):
    pts = spark.createDataFrame([(0, 1), (0, 2), (0, 10), (0, 13)], "x long, y long")
    start = [(0, 0), (0, 20), (50000, 0)]
    step = ikm.kmeans_step(ikm.collapse(pts), start)
    assert step.centres == [(0, 4), (0, 13), (50000, 0)] and sum(step.shifts) == 65 and step.sizes == [3, 1, 0]
    run = ikm.integer_kmeans(pts, start)
    assert run.centres == [(0, 1), (0, 11), (50000, 0)] and run.steps == 2 and run.converged


def test_cluster_profile_true_percent_and_truncated_median(spark):
    v = spark.createDataFrame([(1, 0, 0, 1), (2, 0, 0, 2), (3, 1, 50000, 4)], "question_id long, lang_index int, x long, y long")
    prof = ikm.cluster_profile(v, [(0, 0), (50000, 0)]).orderBy("center").collect()
    assert prof[0]["dominant_language"] == "JavaScript" and prof[0]["median_score"] == 1
    mixed = spark.createDataFrame([(1, 0, 0, 1), (2, 0, 0, 2), (3, 1, 0, 4)], "question_id long, lang_index int, x long, y long")
    p = ikm.cluster_profile(mixed, [(0, 0)]).collect()[0]
    assert abs(p["lang_percent"] - 200 / 3) < 1e-9 and p["cluster_size"] == 3 and p["median_score"] == 2


def test_per_group_sample_checks(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(30)], "question_id long, lang_index int")
    s = sampling.per_group_sample(df, 6, 3, "lang_index", "question_id")
    assert sorted(r["lang_index"] for r in s.collect()) == [0, 0, 1, 1, 2, 2]
    with pytest.raises(ValueError):
        sampling.per_group_sample(df, 7, 3, "lang_index", "question_id")
    with pytest.raises(ValueError):
        sampling.per_group_sample(df.where(F.col("question_id") < 4), 6, 3, "lang_index", "question_id")


def test_unknown_tags_are_counted(spark, sf001, monkeypatch, tmp_path):
    monkeypatch.setattr(plans, "work_dir", lambda spark, name: str(tmp_path / name))
    plans.language_vectors(spark, sf001)
    scored = plans.best_answer_scores(spark, sf001).collect()
    want = Counter(r["tags"] for r in scored if r["tags"] is not None and r["tags"] not in LANGUAGES)
    got = spark.read.parquet(str(tmp_path / "language_vectors" / "unknown_tag_counts")).collect()
    assert {r["tags"]: r["n_questions"] for r in got} == want and want
