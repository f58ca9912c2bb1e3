"""An idempotent upsert log for streaming aggregates.

Each micro-batch's changed rows are written to ``<out>/batch_id=<n>``, overwriting that folder
if the batch is replayed after a restart, so a batch is never counted twice. The current table
is the latest row per key over all batches (an aggregation, not a collect).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def start_upsert(stream: DataFrame, out: str, checkpoint: str, mode: str = "update", available_now: bool = True) -> StreamingQuery:
    """Start a query writing every micro-batch's changed rows to its own batch folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    w = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 seconds")
    return w.start()


def start_append(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append rows to a Parquet folder (exactly once through the file sink's own log)."""
    w = stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint).format("parquet")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 seconds")
    return w.start(out)


def latest(spark: SparkSession, out: str, keys: Sequence[str], values: Sequence[str], schema: str) -> DataFrame:
    """The newest row per key in an upsert log (empty with ``schema`` if nothing was written)."""
    try:
        log = spark.read.parquet(out)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)
    pick = F.max_by(F.struct(*[F.col(v) for v in values]), F.col("batch_id")).alias("_v")
    return log.groupBy(*keys).agg(pick).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
