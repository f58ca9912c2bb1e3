"""Best answer scores maintained while postings arrive as a stream in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import stream_files, stream_path, work_dir
from kestrel.sources.postings import POSTING_SCHEMA, parse_lines
from kestrel.streaming.sinks import latest, start_append, start_upsert


def _parse(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed postings without the batch de-duplication (the state below ignores repeats)."""
    parsed = parse_lines(lines)
    good = parsed.where(F.col("ok")).select(*POSTING_SCHEMA.names)
    return good, parsed.where(~F.col("ok")).select("line")


def thread_state_stream(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(per-question state, malformed lines) from a streaming ``line`` source.

    State per question id: the smallest and largest question posting seen (they differ only
    when two different postings claim the id) and the best answer score, which may arrive
    before the question. All three are insensitive to repeated lines, so no row store is kept.
    """
    parsed, quarantine = _parse(lines)
    is_q = F.col("posting_type") == 1
    is_a = (F.col("posting_type") == 2) & F.col("parent_id").isNotNull()
    posting = F.struct(*[F.col(c) for c in POSTING_SCHEMA.names])
    keyed = parsed.where(is_q | is_a).withColumn("question_id", F.when(is_q, F.col("id")).otherwise(F.col("parent_id")))
    state = keyed.groupBy("question_id").agg(
        F.min(F.when(is_q, posting)).alias("qmin"),
        F.max(F.when(is_q, posting)).alias("qmax"),
        F.max(F.when(is_a, F.col("score"))).alias("best"),
    )
    return state, quarantine


def finish(state: DataFrame) -> DataFrame:
    """Answered, unambiguous questions with max(0, best answer score)."""
    ok = F.col("qmin").isNotNull() & (F.col("qmin") == F.col("qmax")) & F.col("best").isNotNull()
    return state.where(ok).select(
        "question_id", F.col("qmin.tags").alias("tags"), F.greatest(F.col("best"), F.lit(0)).cast("int").alias("high_score")
    )


def run(spark: SparkSession, source: str, out: str, files_per_batch: int | None = None) -> DataFrame:
    lines = stream_files(spark.readStream, "line string", source, files_per_batch)
    state, quarantine = thread_state_stream(lines)
    q1 = start_upsert(state, f"{out}/state", f"{out}/_ckpt/state")
    q2 = start_append(quarantine, f"{out}/quarantine", f"{out}/_ckpt/quarantine")
    for q in (q1, q2):
        q.awaitTermination()
    post = ", ".join(f"{f.name}: {f.dataType.simpleString()}" for f in POSTING_SCHEMA.fields)
    cur = latest(
        spark, f"{out}/state", ["question_id"], ["qmin", "qmax", "best"],
        f"question_id bigint, qmin struct<{post}>, qmax struct<{post}>, best int",
    )
    return finish(cur)


def best_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best answer score per answered question after the whole dump has streamed through."""
    return run(spark, stream_path(data_dir, "posting_lines"), out=work_dir(spark, "best_score_stream"))
