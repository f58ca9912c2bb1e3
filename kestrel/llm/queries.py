"""The text and embedding operators applied to whole tables, as functions of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import bpe, language, licenses, minhash, mixing, neighbours, quality, repeats, simhash, token_count, toxicity
from kestrel.session import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def held_out() -> Column:
    """A fifth of all documents, by a checksum of the id, from which no model learns."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones that are not held out."""
    docs = _table(spark, data_dir, "documents")
    parser = language.learn_languages(docs.where(~held_out()))
    return language.identify_languages(docs, parser).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known licences that documents consist of or name in a line."""
    return licenses.scan_licenses(_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document earlier documents already hold, and a digest of the rest."""
    found = repeats.remove_repeats(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from labels that are not held out."""
    docs = _table(spark, data_dir, "documents")
    scorer = toxicity.learn_toxicity(docs, _table(spark, data_dir, "labels").where(~held_out()))
    scored = toxicity.score_toxicity(docs, scorer)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document and whether it passes the quality rules."""
    return quality.measure_quality(_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 2048) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a context of ``limit`` tokens."""
    found = token_count.count_tokens(_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return found.withColumn("over_limit", F.col("n_tokens") > limit)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources to target weights takes from every document."""
    found = mixing.mix_sources(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    found = bpe.encode_documents(_table(spark, data_dir, "documents"), path, round_trip=True)
    digests = (F.sha2(column, 256).alias(f"{name}_sha256") for name, column in (("ids", "ids"), ("decoded", "decoded")))
    return found.select("doc_id", "n_tokens", *digests)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings found for every fiftieth one."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their runs of three words."""
    return minhash.similar_texts(_table(spark, data_dir, "documents"), shingle=3, percent=85)
