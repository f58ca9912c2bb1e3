"""Trip counts per 3-hour start bucket from a trip feed that arrives in logging order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.timeseries import bucket_start
from kestrel.session import stream_files, stream_path, work_dir
from kestrel.sources.trips import TRIP_SCHEMA
from kestrel.streaming.sinks import latest, start_append, start_upsert

# A trip counts when logged at most this long after its bucket ends (bucket + 3 h + 6 h).
LATENESS_HOURS = 6
BUCKET_HOURS = 3


def wall_clock_utc(col: str) -> F.Column:
    """A zone-less wall-clock time as the instant with that reading in UTC (for watermarks).

    Built from the fields, so it does not depend on the session time zone; windows on it line
    up with the zone-less buckets.
    """
    return F.expr(
        f"make_timestamp_ltz(year({col}), month({col}), day({col}), hour({col}), minute({col}), "
        f"date_part('SECOND', {col}), 'UTC')"
    )


def trip_counts_stream(trips: DataFrame, keys: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """(counts per ``keys`` and bucket, records dropped as too late) from a streaming trip source.

    The lateness rule is applied per record, so the counts do not depend on batching. The
    watermark on start time, delayed by the bucket plus the allowed lateness, never passes a
    record that the rule keeps when the feed arrives in logging order (a trip is logged after
    it starts), and lets Spark drop a bucket's state once no record can still count for it.
    Repeated deliveries of a trip are removed in watermarked de-duplication state.
    """
    horizon = F.expr(f"INTERVAL {BUCKET_HOURS + LATENESS_HOURS} HOURS")
    t = trips.select("trip_id", "starttime", "logged_at", *keys).withColumn(
        "bucket_start", bucket_start(F.col("starttime"), BUCKET_HOURS)
    ).withColumn("_et", wall_clock_utc("starttime"))
    on_time = F.col("logged_at") <= F.col("bucket_start") + horizon
    late = t.where(~on_time)
    kept = (
        t.where(on_time)
        .withWatermark("_et", f"{BUCKET_HOURS + LATENESS_HOURS} hours")
        .dropDuplicates(["trip_id", "_et"])
        .groupBy(F.window("_et", f"{BUCKET_HOURS} hours"), *keys, "bucket_start")
        .agg(F.count(F.lit(1)).alias("n_trips"))
        .select(*keys, "bucket_start", "n_trips")
    )
    return kept, late


def run(spark: SparkSession, source: str, out: str, files_per_batch: int | None = None, keys: Sequence[str] = ()) -> DataFrame:
    """Stream all that has arrived at ``source`` since the last run, and return ``counted``.

    A bucket is written to ``<out>/counts`` once, by the batch in which its lateness window ends; late
    records go to ``<out>/late``.
    """
    trips = stream_files(spark.readStream, TRIP_SCHEMA, source, files_per_batch)
    counts, late = trip_counts_stream(trips, keys)
    q1 = start_upsert(counts, f"{out}/counts", f"{out}/_ckpt/counts", mode="append")
    q2 = start_append(late, f"{out}/late", f"{out}/_ckpt/late")
    for q in (q1, q2):
        q.awaitTermination()
    return counted(spark, out, keys)


def counted(spark: SparkSession, out: str, keys: Sequence[str] = ()) -> DataFrame:
    """Buckets written so far and, from the stream's stored state, those still open with their counts up to now."""
    schema = ", ".join([*(f"{key} {TRIP_SCHEMA[key].dataType.simpleString()}" for key in keys), "bucket_start timestamp_ntz, n_trips bigint"])
    written = latest(spark, f"{out}/counts", [*keys, "bucket_start"], ["n_trips"], schema)
    checkpoint = f"{out}/_ckpt/counts"
    operators = spark.read.format("state-metadata").load(checkpoint).where("operatorName = 'stateStoreSave'").select("operatorId")
    if (operator := operators.first()) is None:
        return written
    state = spark.read.format("statestore").option("operatorId", operator[0]).load(checkpoint)
    return written.union(state.select(*(f"key.{key}" for key in keys), "key.bucket_start", "value.count"))


def late_counts(spark: SparkSession, out: str) -> DataFrame:
    """How many records of each bucket came too late to count (``bucket_start``, ``n_late``), repeated deliveries once."""
    return spark.read.schema("trip_id bigint, bucket_start timestamp_ntz").parquet(f"{out}/late").groupBy("bucket_start").agg(F.countDistinct("trip_id").alias("n_late"))


def trip_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per bucket after the whole feed has streamed, late records dropped and counted aside."""
    return run(spark, stream_path(data_dir, "trips"), out=work_dir(spark, "trip_count_stream"))


def trip_station_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per start station and bucket after the whole feed has streamed, by the same lateness rule."""
    return run(spark, stream_path(data_dir, "trips"), work_dir(spark, "trip_station_stream"), keys=["start_station_id"])


# Final counts in DuckDB: distinct trips per bucket logged within the allowed lateness.
TRIP_COUNTS_SQL = """
WITH t AS (SELECT DISTINCT trip_id, starttime, logged_at FROM trips),
b AS (SELECT *, date_trunc('day', starttime) + to_hours(CAST(floor(hour(starttime) / 3) * 3 AS BIGINT)) AS bucket_start FROM t)
SELECT CAST(bucket_start AS TIMESTAMP) AS bucket_start, CAST(count(*) AS BIGINT) AS n_trips FROM b
WHERE logged_at <= bucket_start + INTERVAL 9 HOURS GROUP BY 1
"""

TRIP_STATION_COUNTS_SQL = """
WITH t AS (SELECT DISTINCT trip_id, starttime, logged_at, start_station_id FROM trips),
b AS (SELECT *, date_trunc('day', starttime) + to_hours(CAST(floor(hour(starttime) / 3) * 3 AS BIGINT)) AS bucket_start FROM t)
SELECT start_station_id, CAST(bucket_start AS TIMESTAMP) AS bucket_start, CAST(count(*) AS BIGINT) AS n_trips FROM b
WHERE logged_at <= bucket_start + INTERVAL 9 HOURS GROUP BY 1, 2
"""
