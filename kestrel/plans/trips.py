"""Trip time-series queries over ``trips``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.linalg import moments, r2_from_moments, ridge_solve
from kestrel.functions.vectors import const_vector, dot
from kestrel.operators.timeseries import peak_use, resample_counts, weekly_indicators
from kestrel.session import work_dir
from kestrel.sources.trips import read_trips


def _distinct_starts(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    # Rows sharing a trip_id are copies, so one row per trip_id is kept on the narrow projection.
    return read_trips(spark, data_dir).select("trip_id", "starttime", *extra).dropDuplicates(["trip_id"])


def trip_resample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole job: read trips, count per 3-hour start bucket with empty buckets as 0, write."""
    series = resample_counts(_distinct_starts(spark, data_dir), "starttime")
    out = work_dir(spark, "trip_resample_job")
    series.write.parquet(f"{out}/series")
    return spark.read.parquet(f"{out}/series")


def station_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per start station, trips per 3-hour bucket over the whole period, zero-filled."""
    trips = _distinct_starts(spark, data_dir, "start_station_id")
    return resample_counts(trips, "starttime", keys=["start_station_id"])


def trip_forecast_job(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    """Trips per 3-hour bucket in the last quarter of the series, predicted from the weekly pattern of the rest.

    Ridge regression on indicators of weekday, time of day and both together. Writes the series, the
    model and its R^2 on the predicted buckets. Fewer than two buckets raise an error.
    """
    out = work_dir(spark, "trip_forecast_job")
    resample_counts(_distinct_starts(spark, data_dir), "starttime").write.parquet(f"{out}/series")
    series = spark.read.parquet(f"{out}/series")
    # The bound travels as text, which keeps wall-clock values exact whatever the session zone.
    n, first = series.agg(F.count("*"), F.min("bucket_start").cast("string")).first()
    if n < 2:
        raise ValueError("a forecast needs at least two buckets")
    # Buckets are evenly spaced, so the place of the split is a time.
    cut = F.lit(first).cast("timestamp_ntz") + F.expr(f"INTERVAL {3 * (3 * n // 4)} HOURS")
    rows = series.withColumn("features", weekly_indicators("bucket_start")).withColumn("test", F.col("bucket_start") >= cut)
    parts = moments(rows, "features", 71, "n_trips", ["test"])
    weights, intercept = ridge_solve(parts[(False,)], alpha)
    r2 = r2_from_moments(parts[(True,)], weights, intercept)
    model = spark.createDataFrame([(weights.tolist(), float(intercept), r2)], "weights array<double>, intercept double, test_r2 double")
    model.write.parquet(f"{out}/model")
    predicted = dot("features", const_vector(weights)) + F.lit(float(intercept))
    return rows.where("test").select("bucket_start", "n_trips", predicted.alias("predicted"))


def station_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole job: bikes leaving and arriving per station and day, and each station's running surplus; written as a table.

    Bikes that never came back only depart. Days on which nothing moved have no row.
    """
    trips = _distinct_starts(spark, data_dir, "start_station_id", "end_station_id", "stoptime")
    move = lambda station, time, out: F.struct(
        F.col(station).alias("station_id"), F.to_date(time).alias("day"), F.lit(out).alias("out"), F.lit(1 - out).alias("back")
    )
    moves = trips.select(F.inline(F.array(move("start_station_id", "starttime", 1), move("end_station_id", "stoptime", 0))))
    days = moves.where("station_id is not null and day is not null").groupBy("station_id", "day")
    days = days.agg(F.sum("out").alias("departures"), F.sum("back").alias("arrivals"))
    days = days.withColumn("net", F.col("arrivals") - F.col("departures"))
    # One row per station and day, so a station's window is as long as its calendar.
    out = work_dir(spark, "station_balance_job")
    days.withColumn("balance", F.sum("net").over(Window.partitionBy("station_id").orderBy("day"))).write.parquet(f"{out}/balance")
    return spark.read.parquet(f"{out}/balance")


def fleet_size_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole job: the most bikes out at once in every 3-hour bucket, when that was, and the hours ridden; written as a table.

    Trips that did not end, or not after their start, count nowhere.
    """
    trips = _distinct_starts(spark, data_dir, "stoptime").where("stoptime > starttime")
    out = work_dir(spark, "fleet_size_job")
    peak_use(trips, "starttime", "stoptime").write.parquet(f"{out}/fleet")
    return spark.read.parquet(f"{out}/fleet")


_BUCKET = "date_trunc('day', starttime) + to_hours(CAST(floor(hour(starttime) / 3) * 3 AS BIGINT))"

TRIP_RESAMPLE_SQL = f"""
WITH t AS (SELECT DISTINCT trip_id, starttime FROM trips),
c AS (SELECT {_BUCKET} AS bucket_start, count(*) AS n FROM t GROUP BY 1),
s AS (SELECT unnest(generate_series(min(bucket_start), max(bucket_start), INTERVAL 3 HOURS)) AS bucket_start FROM c)
SELECT CAST(s.bucket_start AS TIMESTAMP) AS bucket_start, CAST(coalesce(c.n, 0) AS BIGINT) AS n_trips
FROM s LEFT JOIN c USING (bucket_start)
"""

STATION_RESAMPLE_SQL = f"""
WITH t AS (SELECT DISTINCT trip_id, starttime, start_station_id FROM trips),
c AS (SELECT start_station_id, {_BUCKET} AS bucket_start, count(*) AS n FROM t GROUP BY 1, 2),
s AS (SELECT unnest(generate_series(min(bucket_start), max(bucket_start), INTERVAL 3 HOURS)) AS bucket_start FROM c),
k AS (SELECT DISTINCT start_station_id FROM c)
SELECT k.start_station_id, CAST(s.bucket_start AS TIMESTAMP) AS bucket_start, CAST(coalesce(c.n, 0) AS BIGINT) AS n_trips
FROM k CROSS JOIN s LEFT JOIN c ON c.start_station_id = k.start_station_id AND c.bucket_start = s.bucket_start
"""

STATION_BALANCE_SQL = """
WITH t AS (SELECT DISTINCT trip_id, starttime, stoptime, start_station_id, end_station_id FROM trips),
m AS (
  SELECT start_station_id AS station_id, CAST(starttime AS DATE) AS day, 1 AS o, 0 AS b FROM t
  UNION ALL SELECT end_station_id, CAST(stoptime AS DATE), 0, 1 FROM t WHERE end_station_id IS NOT NULL AND stoptime IS NOT NULL
),
d AS (SELECT station_id, day, CAST(sum(o) AS BIGINT) AS departures, CAST(sum(b) AS BIGINT) AS arrivals FROM m GROUP BY ALL)
SELECT *, arrivals - departures AS net,
       CAST(sum(arrivals - departures) OVER (PARTITION BY station_id ORDER BY day) AS BIGINT) AS balance
FROM d
"""

# The number of trips under way can only rise where a trip or a bucket starts, so those instants are tried.
FLEET_SIZE_SQL = """
WITH t AS (SELECT DISTINCT trip_id, starttime AS a, stoptime AS b FROM trips WHERE stoptime > starttime),
k AS (SELECT unnest(generate_series(time_bucket(INTERVAL 3 HOURS, min(a)), max(b) - INTERVAL 1 MICROSECOND, INTERVAL 3 HOURS)) AS s FROM t),
i AS (SELECT s, s AS moment FROM k UNION SELECT s, a FROM k JOIN t ON a >= s AND a < s + INTERVAL 3 HOURS),
n AS (SELECT s, moment, count(a) AS n FROM i LEFT JOIN t ON a <= moment AND b > moment GROUP BY ALL),
h AS (
  SELECT s, coalesce(sum(epoch_us(least(b, s + INTERVAL 3 HOURS)) - epoch_us(greatest(a, s))) FILTER (a IS NOT NULL), 0) / 3.6e9 AS hours
  FROM k LEFT JOIN t ON a < s + INTERVAL 3 HOURS AND b > s GROUP BY s
)
SELECT s AS bucket_start, max(n) AS peak, arg_max(moment, (n, -epoch_us(moment))) AS peak_at, any_value(hours) AS bike_hours
FROM n JOIN h USING (s) GROUP BY s
"""
