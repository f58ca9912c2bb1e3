"""Question/answer dump: headerless comma-separated lines without quoting.

Fields: postingType, id, acceptedAnswer, parentId, score[, tags]. Trailing empty fields are
dropped before counting; at least five must remain. Integers are base-10 with an optional
sign; acceptedAnswer and parentId may be empty (null). A sixth field is the tag, verbatim.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.session import spread, table_path

INTEGER = r"\A[+-]?[0-9]+\z"

POSTING_SCHEMA = T.StructType(
    [
        T.StructField("posting_type", T.IntegerType()),
        T.StructField("id", T.LongType()),
        T.StructField("accepted_answer", T.LongType()),
        T.StructField("parent_id", T.LongType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("tags", T.StringType()),
    ]
)


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw ``posting_lines`` table (line)."""
    return spread(spark.read.parquet(table_path(data_dir, "posting_lines")).select("line"))


def _typed(field: F.Column, kind: str) -> F.Column:
    return F.when(field.rlike(INTEGER), field.try_cast(kind))


def _optional_ok(raw: F.Column, value: F.Column) -> F.Column:
    return (raw == F.lit("")) | value.isNotNull()


def split_fields(line: F.Column) -> F.Column:
    """Fields of a line, with trailing empty fields dropped."""
    return F.split(F.regexp_replace(line, r",+\z", ""), ",", -1)


def parse_fields(fields: F.Column) -> F.Column:
    """A struct of the six typed fields plus ``ok``, computed from a line's field array."""
    n = F.size(fields)
    f = [F.get(fields, k) for k in range(6)]
    ptype, pid, acc, par, score = (
        _typed(f[0], "int"),
        _typed(f[1], "bigint"),
        _typed(f[2], "bigint"),
        _typed(f[3], "bigint"),
        _typed(f[4], "int"),
    )
    ok = (
        (n >= 5)
        & ptype.isNotNull()
        & pid.isNotNull()
        & score.isNotNull()
        & _optional_ok(f[2], acc)
        & _optional_ok(f[3], par)
    )
    return F.struct(
        F.coalesce(ok, F.lit(False)).alias("ok"),
        ptype.alias("posting_type"),
        pid.alias("id"),
        acc.alias("accepted_answer"),
        par.alias("parent_id"),
        score.alias("score"),
        F.when(n >= 6, f[5]).alias("tags"),
    )


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """(line, ok, six typed fields) with every line split and parsed exactly once.

    The typed fields come out of a generator, so the ``ok`` filters applied by callers stay
    above it instead of being pushed into the scan with the parse expression inlined.
    """
    return lines.select(F.col(line_col).alias("line"), split_fields(F.col(line_col)).alias("_f")).select(
        "line", F.inline(F.array(parse_fields(F.col("_f"))))
    )


def parse_postings(lines: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """(distinct typed postings, quarantined raw lines)."""
    parsed = parse_lines(lines, line_col)
    good = parsed.where(F.col("ok")).select(*POSTING_SCHEMA.names)
    bad = parsed.where(~F.col("ok")).select("line")
    return good.distinct(), bad


def read_line_files(spark: SparkSession, folder: str) -> DataFrame:
    """``line``: every line of the UTF-8 text files of a folder. Only a line feed ends a line."""
    return spark.read.option("lineSep", "\n").text(folder).withColumnRenamed("value", "line")


# Kinds of line in the order in which they are tried; the last three are accepted.
LINE_KINDS = ("empty", "short", "bad number", "question", "answer", "other type")


def line_kind(line: F.Column, fields: F.Column) -> F.Column:
    """Which of ``LINE_KINDS`` a line is, by its ``split_fields``. Numbers may be of any length."""
    whole = [F.get(fields, F.lit(k)).rlike(INTEGER) for k in (0, 1, 4)]
    optional = [F.get(fields, F.lit(k)).rlike(INTEGER + r"|\A\z") for k in (2, 3)]
    numbers = whole[0] & whole[1] & whole[2] & optional[0] & optional[1]
    of_type = lambda digit: F.get(fields, F.lit(0)).rlike(rf"\A\+?0*{digit}\z")
    tests = (line == "", F.size(fields) < 5, ~numbers, of_type(1), of_type(2))
    kind = F
    for test, name in zip(tests, LINE_KINDS):
        kind = kind.when(test, F.lit(name))
    return kind.otherwise(F.lit(LINE_KINDS[-1]))
