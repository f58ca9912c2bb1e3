"""Wide survey table: a string respondent id followed by double columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators.survey import check_wide_schema
from kestrel.session import spread, table_path
from kestrel.sources.delimited import read_headed_csv


def read_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """``survey_responses`` with its schema checked: string id first, every other column double."""
    df = spread(spark.read.parquet(table_path(data_dir, "survey_responses")))
    check_wide_schema(df)
    return df


def read_survey_csv(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The survey from headed CSV files, and the lines that do not fit: the first column text, all others double.

    A respondent id is never null: an empty field there is an empty id.
    """
    rows, rejected = read_headed_csv(spark, folder, lambda k, name: T.DoubleType() if k else T.StringType())
    first = rows.columns[0]
    return rows.withColumn(first, F.coalesce(first, F.lit(""))), rejected
