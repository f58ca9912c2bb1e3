"""Tumbling-bucket counts with zero-filled gaps over wall-clock (zone-less) timestamps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucket_start(ts: Column, hours: int = 3) -> Column:
    """Start of the ``hours``-long bucket holding ``ts``; buckets start at midnight."""
    return F.window(ts, f"{hours} hours").start


def bucket_counts(df: DataFrame, ts: str, keys: Sequence[str] = (), hours: int = 3) -> DataFrame:
    """(keys..., bucket_start, n_trips) for buckets holding at least one row."""
    return df.groupBy(*keys, bucket_start(F.col(ts), hours).alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("n_trips")
    )


def bucket_spine(lo: Column, hi: Column, hours: int = 3) -> Column:
    """Every bucket start from ``lo`` through ``hi``, as an array."""
    return F.sequence(lo, hi, F.expr(f"INTERVAL {hours} HOURS"))


def resample_counts(df: DataFrame, ts: str, keys: Sequence[str] = (), hours: int = 3) -> DataFrame:
    """Counts per bucket from the first to the last bucket of the whole input, empty ones as 0.

    The range's two ends are one global aggregate; each key row then generates its own
    spine, so the fill needs no cross join, and counts are joined on (keys, bucket).
    """
    counts = bucket_counts(df, ts, keys, hours)
    # The two ends travel as text, which keeps wall-clock values exact whatever the session zone.
    bounds = counts.agg(
        F.min("bucket_start").cast("string").alias("lo"), F.max("bucket_start").cast("string").alias("hi")
    ).collect()[0]
    if bounds["lo"] is None:
        return counts
    kind = df.schema[ts].dataType
    lo = F.lit(bounds["lo"]).cast(kind)
    hi = F.lit(bounds["hi"]).cast(kind)
    if keys:
        key_rows = counts.select(*keys).distinct()
    else:
        key_rows = counts.sparkSession.range(1).select()
    spine = key_rows.select(*keys, F.explode(bucket_spine(lo, hi, hours)).alias("bucket_start"))
    return spine.join(counts, [*keys, "bucket_start"], "left").select(
        *keys, "bucket_start", F.coalesce(F.col("n_trips"), F.lit(0)).cast("long").alias("n_trips")
    )


def day_slot(ts: Column, hours: int = 3) -> Column:
    """Start of the bucket holding a zone-less ``ts``, as a plain expression that a query may use more than once."""
    slot = F.floor(F.hour(ts) / hours) * hours
    return F.to_date(ts).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), slot.cast("int"))


def peak_use(spans: DataFrame, start: str, stop: str, hours: int = 3) -> DataFrame:
    """(bucket_start, peak, peak_at, bike_hours) of ``spans`` under way from ``start`` up to ``stop``, which comes later.

    One row per bucket from the first to the last in use. Every span is cut at bucket borders, so a bucket
    needs no other one. Inside a bucket the running number starts anew each minute from the sum of the minutes
    before, so no window holds more rows than a minute has instants.
    """
    length = F.expr(f"INTERVAL {hours} HOURS")
    last = day_slot(F.col(stop) - F.expr("INTERVAL 0.000001 SECOND"), hours)
    cut = spans.select(start, stop, F.explode(bucket_spine(day_slot(F.col(start), hours), last, hours)).alias("bucket_start"))
    end = F.col("bucket_start") + length
    parts = cut.select("bucket_start", F.greatest("bucket_start", start).alias("a"), F.least(end, F.col(stop)).alias("b"))
    ridden = F.expr("extract(HOUR FROM b - a) * 3600 + extract(MINUTE FROM b - a) * 60 + extract(SECOND FROM b - a)")
    change = lambda at, by: F.struct(F.col(at).alias("at"), F.lit(by).alias("change"))
    steps = parts.select("bucket_start", ridden.alias("seconds"), F.posexplode(F.array(change("a", 1), change("b", -1))))
    # A part that lasts to the border needs no end: the next bucket counts anew.
    steps = steps.select(
        "bucket_start", F.col("col.at").alias("at"), F.when(F.col("col.at") < end, F.col("col.change")).otherwise(0).alias("change"),
        F.when(F.col("pos") == 0, F.col("seconds")).otherwise(0).alias("seconds"),
    )
    range_ = parts.agg(F.min("bucket_start").alias("lo"), F.max("bucket_start").alias("hi"))
    every = range_.select(F.explode(bucket_spine(F.col("lo"), F.col("hi"), hours)).alias("bucket_start"))
    idle = every.select("bucket_start", F.col("bucket_start").alias("at"), F.lit(0).alias("change"), F.lit(0).alias("seconds"))
    minute = F.hour("at") * 60 + F.minute("at")
    at = steps.where(F.col("at") < end).unionByName(idle).groupBy("bucket_start", minute.alias("minute"), "at")
    at = at.agg(F.sum("change").alias("change"))
    before = Window.partitionBy("bucket_start").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = at.groupBy("bucket_start", "minute").agg(F.sum("change").alias("total"))
    minutes = minutes.select("bucket_start", "minute", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    running = F.sum("change").over(Window.partitionBy("bucket_start", "minute").orderBy("at"))
    counted = at.withColumn("running", running).join(minutes, ["bucket_start", "minute"])
    counted = counted.select("bucket_start", "at", (F.col("base") + F.col("running")).alias("n"))
    top = counted.groupBy("bucket_start", "n").agg(F.min("at").alias("at")).groupBy("bucket_start")
    top = top.agg(F.max(F.struct("n", "at")).alias("top"))
    used = steps.groupBy("bucket_start").agg((F.sum("seconds").cast("double") / 3600).alias("bike_hours"))
    return top.join(used, "bucket_start", "left").select(
        "bucket_start", F.col("top.n").alias("peak"), F.col("top.at").alias("peak_at"), F.coalesce("bike_hours", F.lit(0.0)).alias("bike_hours")
    )


def weekly_indicators(bucket: str, hours: int = 3) -> Column:
    """0/1 features of a bucket start: its weekday, its place in the day, and each combination of both."""
    slots = 24 // hours
    day, slot = F.weekday(bucket), F.floor(F.hour(bucket) / hours)
    one = lambda value, size: F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda k: (k == value).cast("double"))
    return F.concat(one(day, 7), one(slot, slots), one(day * slots + slot, 7 * slots))
