import datetime
import tempfile
from collections import Counter

import pytest

from kestrel.operators import text
from kestrel.streaming import articles as article_stream
from kestrel.sources.postings import parse_lines
from kestrel.streaming import postings as posting_stream
from kestrel.streaming import trips as trip_stream


def test_best_score_stream_answers_before_questions(spark):
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    spark.createDataFrame([("2,2,,1,3,",), ("2,3,,1,-8,",), ("bad line",)], "line string").coalesce(1).write.parquet(f"{src}/a")
    spark.createDataFrame([("1,1,,,5,Java",), ("2,2,,1,3,",), ("1,4,,,1,",), ("2,5,,4,-2,",)], "line string").coalesce(1).write.parquet(f"{src}/b")
    spark.read.parquet(f"{src}/b").write.mode("append").parquet(f"{src}/a")
    got = {r["question_id"]: (r["tags"], r["high_score"]) for r in posting_stream.run(spark, f"{src}/a", out).collect()}
    assert got == {1: ("Java", 3), 4: (None, 0)}


@pytest.mark.parametrize(
    "table, stream",
    [
        ("wiki_lines", article_stream.article_rank_stream),
        ("posting_lines", posting_stream.best_score_stream),
        ("trips", trip_stream.trip_count_stream),
    ],
)
def test_streams_read_tables_stored_as_folders(spark, sf0001, table, stream):
    folder = tempfile.mkdtemp(prefix="parts-")
    spark.read.parquet(f"{sf0001}/{table}.parquet").repartition(3).write.parquet(f"{folder}/{table}.parquet")
    whole, parts = (sorted(map(tuple, stream(spark, d).collect()), key=str) for d in (sf0001, folder))
    assert whole and parts == whole


def test_integers_with_a_line_break_are_rejected(spark):
    lines = spark.createDataFrame([("1,1,,,5\r",), ("1,1,,,5\n",), ("1,1,,,5",)], "line string")
    assert [r["ok"] for r in parse_lines(lines).collect()] == [False, False, True]


def test_trip_buckets_are_written_once_across_restarts(spark):
    # Made-up trips in logging order: three batches, a restart before each, one late trip and one repeated delivery.
    at = lambda hour, minute=0: datetime.datetime(2026, 6, 1) + datetime.timedelta(hours=hour, minutes=minute)
    row = lambda trip, start, logged: (trip, start, None, None, 1, None, 1, None, None, 0, logged)
    batches = [
        [row(1, at(0), at(1)), row(2, at(1), at(1, 30)), row(3, at(4), at(4, 1))],
        [row(2, at(1), at(1, 30)), row(4, at(2), at(8)), row(5, at(13), at(13, 1))],
        [row(6, at(2, 30), at(14)), row(7, at(30), at(30, 1)), row(8, at(31), at(31, 1))],
    ]
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    for batch in batches:
        spark.createDataFrame(batch, trip_stream.TRIP_SCHEMA).coalesce(1).write.mode("append").parquet(f"{src}/trips")
        found = {r.bucket_start: r.n_trips for r in trip_stream.run(spark, f"{src}/trips", out).collect()}
    assert found == {at(0): 3, at(3): 1, at(12): 1, at(30): 2}
    written = Counter(r.bucket_start for r in spark.read.parquet(f"{out}/counts").collect())
    assert written == {at(0): 1, at(3): 1, at(12): 1}
    assert [tuple(r) for r in trip_stream.late_counts(spark, out).collect()] == [(at(0), 1)]
