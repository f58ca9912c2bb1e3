"""Bike-share trip records; start times are zone-less wall-clock timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kestrel.session import spread, table_path
from kestrel.sources.delimited import read_headed_csv

TRIP_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("starttime", T.TimestampNTZType()),
        T.StructField("stoptime", T.TimestampNTZType()),
        T.StructField("trip_duration", T.IntegerType()),
        T.StructField("start_station_id", T.LongType()),
        T.StructField("end_station_id", T.LongType()),
        T.StructField("bike_id", T.LongType()),
        T.StructField("user_type", T.StringType()),
        T.StructField("birth_year", T.IntegerType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("logged_at", T.TimestampNTZType()),
    ]
)


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """``trips`` read with its declared schema (no inference)."""
    return spread(spark.read.schema(TRIP_SCHEMA).parquet(table_path(data_dir, "trips")))


def read_trips_csv(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Trips from headed CSV files in the types of ``TRIP_SCHEMA``, and the lines that do not fit.

    Times keep their wall-clock reading, whatever the session's time zone.
    """
    return read_headed_csv(spark, folder, lambda k, name: TRIP_SCHEMA[name].dataType)
