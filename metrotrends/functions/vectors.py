"""Array column expressions over embedding vectors (double precision)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_double_array(c: Column) -> Column:
    return c.cast("array<double>")


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def dot_sized(a: Column, b: Column, dim: int) -> Column:
    """``dot`` of two arrays of equal length, as generated code where that length is ``dim``."""
    plain = F.lit(0.0)
    for k in range(dim):
        plain = plain + F.get(a, F.lit(k)) * F.get(b, F.lit(k))
    return F.when(F.size(a) == dim, plain).otherwise(dot(a, b))


def norm(a: Column) -> Column:
    return F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, v: acc + v * v))


def cosine(a: Column, b: Column) -> Column:
    """Cosine similarity; null for a zero, empty or missing vector and for unequal lengths."""
    na, nb = norm(a), norm(b)
    ok = (F.size(a) == F.size(b)) & (na > 0) & (nb > 0)
    return F.when(ok, dot(a, b) / (na * nb))


def euclidean(a: Column, b: Column) -> Column:
    return F.sqrt(F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v))
