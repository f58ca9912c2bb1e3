"""Array-column arithmetic kept inside Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_vector(columns: Sequence[str]) -> Column:
    """Named numeric columns as one ``array<double>`` in the given order."""
    return F.array(*[F.col(c).cast("double") for c in columns])


def lit_vector(values: Sequence[float]) -> Column:
    """A constant ``array<double>``."""
    return F.array(*[F.lit(float(v)) for v in values]).cast("array<double>")


def dot(a, b) -> Column:
    """Dot product of two equally long arrays."""
    return F.aggregate(F.zip_with(col_of(a), col_of(b), lambda x, y: x * y), F.lit(0.0), lambda s, v: s + v)


def squared_distance(a, b) -> Column:
    """Squared Euclidean distance of two equally long arrays."""
    return F.aggregate(
        F.zip_with(col_of(a), col_of(b), lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, v: s + v
    )


def distance9(a, b) -> Column:
    """Euclidean distance rounded to 9 decimals, so equal distances tie exactly."""
    return F.round(F.sqrt(squared_distance(a, b)), 9)


def affine(a, shift: Sequence[float], scale: Sequence[float]) -> Column:
    """Elementwise (x - shift) / scale with constant vectors."""
    return F.zip_with(
        F.zip_with(col_of(a), lit_vector(shift), lambda x, m: x - m), lit_vector(scale), lambda x, s: x / s
    )


def has_no_null(a) -> Column:
    """True when the array itself and all its elements are non-null."""
    arr = col_of(a)
    return arr.isNotNull() & F.forall(arr, lambda x: x.isNotNull())


def _double_sql(v: float) -> str:
    return f"CAST('{float(v)!r}' AS DOUBLE)"


def const_vector(values: Sequence[float]) -> Column:
    """A constant ``array<double>`` built from one SQL expression (one call, exact values)."""
    return F.expr("CAST(array(" + ", ".join(_double_sql(v) for v in values) + ") AS array<double>)")


def const_matrix(rows: Sequence[Sequence[float]]) -> Column:
    """A constant ``array<array<double>>``; folded by the optimizer into one literal."""
    inner = ", ".join("array(" + ", ".join(_double_sql(v) for v in r) + ")" for r in rows)
    return F.expr(f"CAST(array({inner}) AS array<array<double>>)")
