"""Array expressions over feature vectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def l2_norm(features: Column | str) -> Column:
    """Euclidean length of an ``array<double>``."""
    f = F.col(features) if isinstance(features, str) else features
    return F.sqrt(F.aggregate(f, F.lit(0.0), lambda acc, x: acc + x * x))


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equally long ``array<double>`` columns."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def cosine(a: Column, a_norm: Column, b: Column, b_norm: Column) -> Column:
    """Cosine similarity from stored norms; 0 when either vector is zero."""
    return F.when((a_norm == 0) | (b_norm == 0), F.lit(0.0)).otherwise(dot(a, b) / (a_norm * b_norm))


def rank_score(score: Column) -> Column:
    """The value ranking compares: the cosine rounded to 9 places."""
    return F.round(score, 9)


def report_score(score: Column) -> Column:
    """The value answers report: the cosine rounded to 4 places."""
    return F.round(score, 4)
