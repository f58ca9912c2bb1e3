"""Running per-language article counts over an article dump that arrives as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.text import LANGUAGES, mentioned_terms
from kestrel.session import stream_files, stream_path, work_dir
from kestrel.sources.articles import parse_articles
from kestrel.streaming.sinks import latest, start_append, start_upsert

LINE_SCHEMA = "line_id bigint, line string"


def article_counts_stream(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(running counts per term, malformed lines) from a streaming (line_id, line) source.

    A (line_id, term) pair is kept once in deduplication state, so a line delivered again
    after a restart is not counted twice.
    """
    articles, quarantine = parse_articles(lines)
    pairs = articles.select("line_id", F.explode(mentioned_terms("text", LANGUAGES)).alias("term"))
    counts = pairs.dropDuplicates(["line_id", "term"]).groupBy("term").agg(F.count(F.lit(1)).alias("n_docs"))
    return counts, quarantine


def run(spark: SparkSession, source: str, out: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the files of ``source``, a folder or pattern, and return the counts."""
    lines = stream_files(spark.readStream, LINE_SCHEMA, source, files_per_batch)
    counts, quarantine = article_counts_stream(lines)
    q1 = start_upsert(counts, f"{out}/counts", f"{out}/_ckpt/counts")
    q2 = start_append(quarantine, f"{out}/quarantine", f"{out}/_ckpt/quarantine")
    for q in (q1, q2):
        q.awaitTermination()
    return latest(spark, f"{out}/counts", ["term"], ["n_docs"], "term string, n_docs bigint")


def article_rank_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-language article counts after the whole dump has streamed through."""
    return run(spark, stream_path(data_dir, "wiki_lines"), out=work_dir(spark, "article_rank_stream"))


# Final counts in DuckDB: distinct valid line_ids per mentioned term.
ARTICLE_COUNTS_SQL = """
WITH p AS (SELECT line_id, line, instr(line, '</title><text>') - 1 AS i, length(line) AS n FROM wiki_lines),
a AS (SELECT line_id, substring(line, i + 15, n - 16 - (i + 14)) AS text FROM p WHERE i >= 14 AND n >= i + 30),
v AS (SELECT unnest(['JavaScript', 'Java', 'PHP', 'Python', 'C#', 'C++', 'Ruby', 'CSS', 'Objective-C', 'Perl',
                     'Scala', 'Haskell', 'MATLAB', 'Clojure', 'Groovy']) AS term)
SELECT v.term, CAST(count(DISTINCT a.line_id) AS BIGINT) AS n_docs
FROM v JOIN a ON list_contains(string_split(a.text, ' '), v.term) GROUP BY v.term
"""
