import datetime as dt

import pytest
from pyspark.sql import functions as F

from kestrel.operators import survey, timeseries

HEADER = "tucaseid,telfs,tesex,teage,t010101,t180101,t050101,t180501,t120101,t180201,t500101"
ROWS = [
    "a,1,1,22,480,30,420,60,120,30,10",
    "b,2,1,15,540,0,240,0,300,0,0",
    "c,3,2,55,600,0,0,0,360,60,0",
    "d,4,2,14,600,60,0,0,240,0,0",
    "e,5,1,70,600,0,0,0,600,0,0",
]


def _survey(spark):
    names = HEADER.split(",")
    data = [[r.split(",")[0]] + [float(v) for v in r.split(",")[1:]] for r in ROWS]
    schema = ", ".join([f"{names[0]} string"] + [f"{n} double" for n in names[1:]])
    return spark.createDataFrame(data, schema)


EXPECTED = [
    ("not working", "female", "active", 10.0, 0.0, 7.0),
    ("not working", "female", "elder", 11.0, 0.0, 4.0),
    ("working", "male", "young", 8.8, 6.0, 3.8),
]


def test_grouped_forms_agree(spark):
    s = survey.survey_summary(_survey(spark))
    for df in (survey.survey_grouped(s), survey.survey_grouped_sql(s, "t_summary"), survey.survey_grouped_typed(s)):
        assert [tuple(r) for r in df.collect()] == EXPECTED


def test_column_classes_first_match():
    p, w, o = survey.classify_columns(["t010101", "t180101", "t180501", "t180201", "t500101", "t050101"])
    assert p == ["t010101", "t180101"] and w == ["t180501", "t050101"] and o == ["t180201"]


def test_schema_check_rejects_non_double(spark):
    with pytest.raises(ValueError):
        survey.check_wide_schema(spark.createDataFrame([("a", 1)], "tucaseid string, telfs int"))


def test_typed_check_fails_on_null(spark):
    bad = spark.createDataFrame([("working", None, "young", 1.0, 1.0, 1.0)], "working string, sex string, age string, primaryNeeds double, work double, other double")
    with pytest.raises(Exception):
        survey.survey_grouped_typed(bad).collect()


def test_resample_fills_empty_buckets(spark):
    t = [dt.datetime(2026, 6, 1, 1), dt.datetime(2026, 6, 1, 2), dt.datetime(2026, 6, 1, 10, 30)]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(t)], "trip_id long, starttime timestamp_ntz")
    got = [(r["bucket_start"].hour, r["n_trips"]) for r in timeseries.resample_counts(df, "starttime").orderBy("bucket_start").collect()]
    assert got == [(0, 2), (3, 0), (6, 0), (9, 1)]
    per = timeseries.resample_counts(df.withColumn("s", F.col("trip_id") % 2), "starttime", keys=["s"])
    assert per.count() == 8
