"""Delimited text files: folders of CSV with a header line each, read into declared types."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHOLE = r"\A[+-]?[0-9]+\z"
REAL = r"\A([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\z"
CLOCK = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
# What a field must look like before it is converted; Spark's own conversion is more lenient.
PATTERNS = {T.LongType(): WHOLE, T.IntegerType(): WHOLE, T.DoubleType(): REAL, T.TimestampNTZType(): CLOCK}


def typed(field: Column, kind: T.DataType) -> Column:
    """A text field as ``kind``, or null where it does not fit; text stays as it is."""
    if kind == T.StringType():
        return field
    return F.when(field.rlike(PATTERNS[kind]), field.try_cast(kind))


def read_headed_csv(
    spark: SparkSession, folder: str, kind_of: Callable[[int, str], T.DataType], line_breaks: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Typed rows of all CSV files of a folder, and the ``line`` of each record that does not fit.

    Column names come from the header that every file starts with, and ``kind_of`` gives the type of each
    from its position and name. Files whose header differs from the first one's raise an error rather than
    being misread. A record is set aside if it has more or fewer fields than the header, or a field that
    is not of its column's type. An empty field is null, a quoted empty one an empty string; quotes inside
    quoted fields are doubled. Fields may hold line breaks, for which every file is read by one task; with
    ``line_breaks`` off, large files are split.
    """
    form = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    reader = spark.read.options(header=True, multiLine=line_breaks, **form)
    names = reader.csv(folder).columns
    broken = "_broken" + "_" * max(map(len, names), default=0)
    text = T.StructType([T.StructField(name, T.StringType()) for name in [*names, broken]])
    # Without pruning, a record's fields are counted whichever columns are asked for.
    # Spark would read a quoted empty field as null too, so it is given as a mark that no field holds.
    empty = uuid.uuid4().hex
    reader = reader.options(emptyValue=empty, mode="PERMISSIVE", columnNameOfCorruptRecord=broken, enforceSchema=False, columnPruning=False)
    raw = reader.schema(text).csv(folder)
    kinds = [kind_of(k, name) for k, name in enumerate(names)]
    quoted = ["`" + name.replace("`", "``") + "`" for name in names]
    raw = raw.select(*(F.when(F.col(name) == empty, F.lit("")).otherwise(F.col(name)).alias(plain) for name, plain in zip(quoted, names)), broken)
    values = [typed(F.col(name), kind).alias(plain) for name, plain, kind in zip(quoted, names, kinds)]
    fits = F.col(broken).isNull()
    for name, value in zip(quoted, values):
        fits = fits & (F.col(name).isNull() | value.isNotNull())
    line = F.coalesce(broken, F.to_csv(F.struct(*quoted), form))
    return raw.where(fits).select(values), raw.where(~fits).select(line.alias("line"))
