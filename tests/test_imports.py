"""Text files brought into tables: broken records, odd fields and counts worked out by hand."""

import datetime
import glob
import tempfile

import pytest

from kestrel.plans import imports
from kestrel.sources.survey import read_survey_csv
from kestrel.sources.trips import TRIP_SCHEMA, read_trips_csv


def folder_of(*files: str) -> str:
    folder = tempfile.mkdtemp(prefix="text-")
    for k, text in enumerate(files):
        with open(f"{folder}/part-{k}.csv", "w", encoding="utf-8", newline="") as out:
            out.write(text)
    return folder


def test_survey_types_and_rejected_lines(spark):
    # Made-up records: ids with leading zeros, commas, quotes and a line break, then records that do not fit.
    head = "id,year,t010101\n"
    good = '007,2026,\n"a, ""b""\n c ",1.5,-2e3\n,1,2\n'
    bad = "1,2\n1,2,3,4\n1,two,3\n1,2 ,3\n1,1d,3\n"
    rows, rejected = read_survey_csv(spark, folder_of(head + good, head, head + bad + "9,0,0\n"))
    assert rows.dtypes == [("id", "string"), ("year", "double"), ("t010101", "double")]
    got = sorted(map(tuple, rows.collect()), key=str)
    assert got == sorted([("007", 2026.0, None), ('a, "b"\n c ', 1.5, -2000.0), ("", 1.0, 2.0), ("9", 0.0, 0.0)], key=str)
    assert rows.count() == rows.select("year").count() == 4
    assert sorted(r.line.strip() for r in rejected.collect()) == sorted(["1,2", "1,2,3,4", "1,two,3", "1,2 ,3", "1,1d,3"])


def test_files_with_another_header_are_not_misread(spark):
    rows, _ = read_survey_csv(spark, folder_of("id,a,b\n1,2,3\n", "id,b,a\n1,2,3\n"))
    with pytest.raises(Exception, match="(?i)header"):
        rows.collect()


def test_trip_times_keep_their_reading_in_any_zone(spark):
    names = ",".join(TRIP_SCHEMA.names)
    # The hour that New York skips in March; the next lines hold a wrong time and a number too large.
    good = '5,2026-03-08 02:30:00.000001,,,1,,2,"",,0,2026-03-08 02:31:00\n'
    bad = "6,2026-13-08 02:30:00,,,1,,2,,,0,2026-03-08 02:31:00\n7,2026-03-08 02:30:00,,9999999999,1,,2,,,0,2026-03-08 02:31:00\n"
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows, rejected = read_trips_csv(spark, folder_of(f"{names}\n{good}{bad}"))
        (row,) = rows.collect()
        assert rejected.count() == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert rows.schema == TRIP_SCHEMA
    assert row.starttime == datetime.datetime(2026, 3, 8, 2, 30, 0, 1) and row.user_type == "" and row.trip_duration is None


def test_every_line_has_one_kind(spark):
    lines = ["", "1,2,,,5,Java", "1,2,,,5,Java", "+2,3,,1,-4", "3,4,,,1", "1,2,,,", " 1,2,,,5", "1,2,x,,5", "1,99999999999999999999,,,5", "1,2,,,5\r"]
    out = tempfile.mkdtemp(prefix="import-") + "/out"
    found = imports.import_postings(spark, folder_of("\n".join(lines[:4]) + "\n", "\n".join(lines[4:]) + "\n"), out)
    assert {r.status: (r.n_lines, r.n_distinct) for r in found.collect()} == {
        "empty": (1, 1), "short": (1, 1), "bad number": (3, 3), "question": (3, 2), "answer": (1, 1), "other type": (1, 1),
    }
    stored = {r.line: r for r in spark.read.parquet(f"{out}/lines").collect()}
    assert stored["+2,3,,1,-4"].score == -4 and stored["1,2,,,5,Java"].copies == 2 and stored[" 1,2,,,5"].score is None


def test_a_larger_dump_is_counted_in_more_tasks(spark):
    # Made-up postings that all differ, read in some twenty parts.
    folder, out = folder_of("".join(f"1,{i},,,{i % 7},Java\n" for i in range(20_000))), tempfile.mkdtemp(prefix="import-") + "/out"
    settings = {"spark.sql.files.maxPartitionBytes": "16384", "spark.sql.files.openCostInBytes": "0", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in (*settings, "spark.sql.shuffle.partitions")}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = imports.import_postings(spark, folder, out)
        assert {r.status: r.n_distinct for r in found.collect()}["question"] == 20_000
        assert spark.conf.get("spark.sql.shuffle.partitions") == before["spark.sql.shuffle.partitions"]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(glob.glob(f"{out}/lines/status=question/*.parquet")) > 20
