"""Jobs that bring text files into tables: headed CSV of the survey and the trip feed, and the posting dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import shuffle_width, work_dir
from kestrel.sources.postings import LINE_KINDS, line_kind, parse_fields, read_line_files, split_fields
from kestrel.sources.survey import read_survey_csv
from kestrel.sources.trips import read_trips_csv


def _import(spark: SparkSession, rows: DataFrame, rejected: DataFrame, out: str | None, name: str) -> DataFrame:
    """The stored rows, with the rejected lines stored beside them."""
    out = out or work_dir(spark, name)
    rejected.write.parquet(f"{out}/rejected")
    rows.write.parquet(f"{out}/rows")
    return spark.read.parquet(f"{out}/rows")


def import_survey(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Survey rows of the CSV files in ``folder``, stored as ``<out>/rows``; other lines go to ``<out>/rejected``."""
    return _import(spark, *read_survey_csv(spark, folder), out, "survey_import")


def import_trips(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Trips of the CSV files in ``folder``, stored as ``<out>/rows``; other lines go to ``<out>/rejected``."""
    return _import(spark, *read_trips_csv(spark, folder), out, "trip_import")


def import_postings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Lines and different lines of each kind in the text files of ``folder``; kinds that do not occur count zero.

    Stores every different line once under ``<out>/lines/status=<kind>``, with the number of its copies:
    verbatim, and the accepted kinds also as typed postings. Numbers too large for their type are null.
    Copies are counted before anything else, so no task meets all lines of a kind.
    """
    out = out or work_dir(spark, "posting_import")
    read = read_line_files(spark, folder)
    lines = read.groupBy("line").agg(F.count("*").alias("copies"))
    fields = lines.withColumn("fields", split_fields(F.col("line")))
    status = line_kind(F.col("line"), F.col("fields")).alias("status")
    posting = F.when(F.col("status").isin(*LINE_KINDS[3:]), parse_fields(F.col("fields")).dropFields("ok")).alias("posting")
    parsed = fields.select("*", status).select("status", "line", "copies", posting).select("status", "line", "copies", "posting.*")
    with shuffle_width(read):
        parsed.write.partitionBy("status").parquet(f"{out}/lines")
    stored = spark.read.schema(parsed.schema).parquet(f"{out}/lines")
    counts = stored.groupBy("status").agg(F.sum("copies").alias("n_lines"), F.count("*").alias("n_distinct"))
    kinds = spark.createDataFrame([(kind,) for kind in LINE_KINDS], "status string")
    zero = [F.coalesce(name, F.lit(0)).alias(name) for name in ("n_lines", "n_distinct")]
    return kinds.join(counts, "status", "left").select("status", *zero)
