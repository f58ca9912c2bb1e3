"""Prepares a document table for training a language model, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a table; ``run`` writes every stage's table as
Parquet to the shared work folder and reads it for the next, so a lost executor never repeats more
than one stage. All stages but the last keep the columns of the input table. Any column may hold
nulls, ids included, and rows may be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import bpe, mixing, quality, queries, repeats, simhash
from kestrel.session import table_path, unused_name, work_dir

# Bytes of a row group of stored texts: a task that writes or reads one holds it in memory.
ROW_GROUP = 32 << 20


def with_row_key(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` and the name of an integer column that differs in every row.

    That is ``doc_id`` where it is never null nor repeated. Else rows are numbered in its order, nulls
    last, and stored, so that every later reading sees the same numbers.
    """
    ids = docs.groupBy("doc_id").count()
    if ids.where("doc_id is null or count > 1").isEmpty():
        return docs, "doc_id"
    # The place in the input spreads rows of the same id over the sorted parts.
    key = unused_name(docs, "row")
    placed = docs.withColumn(key, F.monotonically_increasing_id()).orderBy(F.col("doc_id").asc_nulls_last(), key)
    folder = work_dir(spark, "rows")
    placed.withColumn(key, F.monotonically_increasing_id()).write.option("parquet.block.size", ROW_GROUP).parquet(folder)
    return spark.read.parquet(folder), key


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    rows, key = with_row_key(spark, docs)
    first = simhash.near_duplicates(rows, key).where(F.col(key) == F.col("component_id")).select(key)
    return rows.join(first.hint("merge"), key, "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; texts without any keep their layout."""
    rows, key = with_row_key(spark, docs)
    cut = repeats.cut_repeats(rows, key).select(docs.columns)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document as often as the mix of sources takes it."""
    rows, key = with_row_key(spark, docs)
    times = unused_name(rows, "times")
    mix = mixing.mix_sources(rows, key).where("times > 0").select(key, F.col("times").alias(times))
    joined = rows.join(mix.hint("merge"), key)
    return joined.withColumn(times, F.explode(F.sequence(F.lit(1), times))).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, packed as little-endian unsigned 32-bit integers."""
    return bpe.encode_documents(docs, queries.tokenizer_file("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_to_weights),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table of a folder."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.option("parquet.block.size", ROW_GROUP).parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
