"""Term search and ranking over articles.

Text is tokenised once by splitting at each space character U+0020; a term is mentioned
when a token equals it exactly (no case folding, no normalisation, never a pattern).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# The 15 programming languages, in position order; position is meaningful for ties.
LANGUAGES = [
    "JavaScript", "Java", "PHP", "Python", "C#", "C++", "Ruby", "CSS",
    "Objective-C", "Perl", "Scala", "Haskell", "MATLAB", "Clojure", "Groovy",
]


def tokens(text) -> F.Column:
    """Tokens of a text split at every space (empty tokens included)."""
    return F.split(F.col(text) if isinstance(text, str) else text, " ", -1)


def vocabulary_array(vocab: Sequence[str]) -> F.Column:
    return F.array(*[F.lit(t) for t in vocab])


def vocabulary_frame(spark: SparkSession, vocab: Sequence[str]) -> DataFrame:
    """The vocabulary as (pos, term) rows; its size is the vocabulary's, never the data's."""
    return spark.createDataFrame([(i, t) for i, t in enumerate(vocab)], "pos int, term string")


def mentions(text, term: str) -> F.Column:
    """True when a space-separated token of ``text`` equals ``term``."""
    return F.array_contains(tokens(text), F.lit(term))


def mentioned_terms(text, vocab: Sequence[str]) -> F.Column:
    """The distinct vocabulary terms a text mentions."""
    return F.array_intersect(tokens(text), vocabulary_array(vocab))


def filter_mentions(articles: DataFrame, term: str, text: str = "text") -> DataFrame:
    """Articles whose text mentions ``term``."""
    return articles.where(mentions(text, term))


def article_terms(articles: DataFrame, vocab: Sequence[str], id_col: str = "line_id") -> DataFrame:
    """Long-form inverted index: one (term, id) row per article and term it mentions."""
    return articles.select(F.col(id_col), F.explode(mentioned_terms("text", vocab)).alias("term"))


def term_doc_counts(articles: DataFrame, vocab: Sequence[str], id_col: str = "line_id") -> DataFrame:
    """(term, n_docs) for every term mentioned at least once; one scan, partial aggregation."""
    return article_terms(articles, vocab, id_col).groupBy("term").agg(F.count(F.lit(1)).alias("n_docs"))


def rank_terms(articles: DataFrame, vocab: Sequence[str], id_col: str = "line_id") -> DataFrame:
    """All vocabulary terms with their article counts (zero kept), ranked by count then position."""
    spark = articles.sparkSession
    counts = term_doc_counts(articles, vocab, id_col)
    vocab_df = vocabulary_frame(spark, vocab)
    joined = vocab_df.join(counts, "term", "left").select(
        "term", "pos", F.coalesce(F.col("n_docs"), F.lit(0)).cast("long").alias("n_docs")
    )
    # The window spans the vocabulary only, so a single partition is bounded.
    w = Window.orderBy(F.col("n_docs").desc(), F.col("pos"))
    return joined.select("term", "n_docs", F.row_number().over(w).cast("int").alias("rank"))


def term_pairs(articles: DataFrame, vocab: Sequence[str]) -> DataFrame:
    """(term_a, term_b, n_both, n_either, overlap) for every two vocabulary terms, zero counts kept.

    Articles are counted per distinct set of mentioned terms first, so pairs are formed from few
    rows; no article or posting list is shuffled.
    """
    # Intersecting from the vocabulary's side gives equal sets the same order.
    mentioned = F.array_intersect(vocabulary_array(vocab), tokens("text"))
    sets = articles.groupBy(mentioned.alias("terms")).agg(F.count(F.lit(1)).alias("n"))
    one = sets.select("n", "terms", F.explode("terms").alias("term_a"))
    both = one.select("n", "term_a", F.explode("terms").alias("term_b")).groupBy("term_a", "term_b").agg(F.sum("n").alias("n_both"))
    names = list(vocab)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1 :]]
    frame = articles.sparkSession.createDataFrame(pairs, "term_a string, term_b string")
    single = both.where("term_a = term_b")
    n_a = single.select("term_a", F.col("n_both").alias("n_a"))
    n_b = single.select("term_b", F.col("n_both").alias("n_b"))
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long")
    joined = frame.join(both, ["term_a", "term_b"], "left").join(n_a, "term_a", "left").join(n_b, "term_b", "left")
    counted = joined.select("term_a", "term_b", count("n_both").alias("n_both"), (count("n_a") + count("n_b") - count("n_both")).alias("n_either"))
    overlap = F.when(F.col("n_either") > 0, F.col("n_both") / F.col("n_either")).otherwise(F.lit(0.0))
    return counted.withColumn("overlap", overlap)


def inverted_index(articles: DataFrame, vocab: Sequence[str], id_col: str = "line_id") -> DataFrame:
    """Nested inverted index: term -> ascending ids of mentioning articles; unmatched terms absent.

    The nested form puts each term's whole posting list in one row; ``article_terms`` is the
    long form to use when posting lists are too large for one row.
    """
    long = article_terms(articles, vocab, id_col)
    return long.groupBy("term").agg(
        F.array_distinct(F.sort_array(F.collect_list(F.col(id_col)))).alias("line_ids")
    ).select("term", "line_ids", F.size("line_ids").cast("long").alias("n_docs"))


def rank_counts(counts: DataFrame, vocab: Sequence[str]) -> DataFrame:
    """Rank (term, n_docs) rows by count descending, ties by vocabulary position."""
    pos = vocabulary_frame(counts.sparkSession, vocab)
    # One row per mentioned term at most, so the ordering window is vocabulary-sized.
    w = Window.orderBy(F.col("n_docs").desc(), F.col("pos"))
    return counts.join(pos, "term").select("term", "n_docs", F.row_number().over(w).cast("int").alias("rank"))


def rank_from_index(index: DataFrame, vocab: Sequence[str]) -> DataFrame:
    """Ranking read off an inverted index: posting-list sizes, descending; unmatched terms absent."""
    return rank_counts(index.select("term", F.size("line_ids").cast("long").alias("n_docs")), vocab)


def top_words(articles: DataFrame, vocab: Sequence[str], n: int = 20) -> DataFrame:
    """For each term, the ``n`` most frequent other tokens in the articles mentioning it.

    Empty tokens and vocabulary terms are skipped; ties go to the token in code-point order.
    Counting aggregates map-side before the shuffle, and the per-term top-n is a group limit
    applied before and after the exchange.
    """
    counts = word_counts(articles, vocab)
    w = Window.partitionBy("term").orderBy(F.col("n").desc(), F.col("token"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("term", "rank", "token", "n")
    )


def word_counts(articles: DataFrame, vocab: Sequence[str]) -> DataFrame:
    """(term, token, n): how often each other non-empty token occurs in the articles mentioning a term."""
    vocab_arr = vocabulary_array(vocab)
    with_terms = articles.select(tokens("text").alias("toks"), mentioned_terms("text", vocab).alias("terms")).where(
        F.size("terms") > 0
    )
    words = (
        with_terms.select("terms", F.explode("toks").alias("token"))
        .where((F.col("token") != F.lit("")) & ~F.array_contains(vocab_arr, F.col("token")))
        .select(F.explode("terms").alias("term"), "token")
    )
    return words.groupBy("term", "token").agg(F.count(F.lit(1)).alias("n"))


def approx_distinct_titles(articles: DataFrame, vocab: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """Per term, a HyperLogLog++ estimate of the distinct titles of mentioning articles."""
    pairs = articles.select("title", F.explode(mentioned_terms("text", vocab)).alias("term"))
    return pairs.groupBy("term").agg(F.approx_count_distinct("title", rsd).cast("double").alias("approx_titles"))


def keywords(articles: DataFrame, counts: DataFrame, n: int = 10, id_col: str = "line_id") -> DataFrame:
    """(id, rank, word, weight): the ``n`` words that set each article apart most, by n ln(N / d).

    ``counts`` holds (id, word, n) as from ``word_frequencies``; pass it from a stored table, so that adaptive
    execution can split the rows of a word that most articles contain. Words that all articles contain are left out.
    """
    total = articles.count()
    spread = counts.groupBy("word").agg(F.count("*").alias("d")).where(F.col("d") < total)
    weighted = counts.join(spread, "word").withColumn("weight", F.col("n") * F.log(F.lit(float(total)) / F.col("d")))
    order = Window.partitionBy(id_col).orderBy(F.round("weight", 9).desc(), "word")
    return weighted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).select(id_col, "rank", "word", "weight")


def word_frequencies(articles: DataFrame, id_col: str = "line_id") -> DataFrame:
    """(id, word, n): how often each article holds each of its non-empty tokens."""
    words = articles.select(id_col, F.explode(tokens("text")).alias("word")).where("word <> ''")
    return words.groupBy(id_col, "word").agg(F.count("*").alias("n"))
