"""Stages of the corpus pipeline on rows without an id and on repeated rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from kestrel.llm import bpe, queries

# Made-up texts for the test, too different to be near duplicates.
TEXTS = [" ".join(f"{letter}{i}" for i in range(40)) for letter in "abcd"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(7, TEXTS[0]), (7, TEXTS[0]), (7, TEXTS[1]), (None, TEXTS[2]), (None, TEXTS[3]), (None, TEXTS[3])]
    rows = [(i, text, None, len(text)) for i, text in rows]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, n_chars bigint").repartition(3)


def seen(df):
    return Counter((r["doc_id"], r["text"]) for r in df.collect())


def test_one_of_each_near_duplicate_group_stays(spark, docs):
    got = pipeline.drop_near_duplicates(spark, docs, "")
    assert got.columns == docs.columns
    assert seen(got) == Counter([(7, TEXTS[0]), (7, TEXTS[1]), (None, TEXTS[2]), (None, TEXTS[3])])


def test_passages_are_cut_from_later_rows_only(spark, docs):
    got = pipeline.cut_repeated_passages(spark, docs, "")
    want = [(7, TEXTS[0]), (7, ""), (7, TEXTS[1]), (None, TEXTS[2]), (None, TEXTS[3]), (None, "")]
    assert got.columns == docs.columns and seen(got) == Counter(want)


def test_a_single_source_enters_the_mix_row_by_row(spark, docs):
    assert seen(pipeline.mix_to_weights(spark, docs, "")) == seen(docs)


def test_stages_keep_columns_of_any_name(spark, docs):
    names = ["row", "times", "marked", "starts", "_copy", "component_id"]
    wide = docs
    for name in names:
        wide = wide.withColumn(name, F.concat(F.lit(name), F.coalesce("text", F.lit(""))))
    for stage in (pipeline.drop_near_duplicates, pipeline.cut_repeated_passages, pipeline.mix_to_weights):
        got = stage(spark, wide, "")
        assert got.columns == wide.columns
        assert all(row[name].startswith(name) for row in got.collect() for name in names)


def test_whole_run_on_small_rows(spark, tmp_path):
    # Made-up documents: one good, its copy, one too short and one of symbols only.
    good = " ".join(f"word{i} goes" for i in range(60))
    rows = [(1, good, "a"), (2, good, "a"), (3, "too short", "b"), (4, "# $ % " * 50, "b")]
    spark.createDataFrame(rows, "doc_id bigint, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    got = pipeline.run(spark, str(tmp_path)).collect()
    codec = bpe.codec(queries.tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    assert [(row.doc_id, codec.decode_bytes(row.ids).decode()) for row in got] == [(1, good)]
    none = spark.read.parquet(f"{tmp_path}/documents.parquet").limit(0)
    for name, stage in pipeline.STAGES:
        assert stage(spark, none, "").count() == 0, name
