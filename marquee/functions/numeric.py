"""Numeric expressions: lenient parsing, guarded arithmetic and moments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.text import strip_ws


DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def nan_to_null(col: Column | str) -> Column:
    """NaN is a missing value everywhere in the catalogue."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def lenient_double(col: Column | str) -> Column:
    """Text read as a decimal number; junk, NaN or missing text gives null.

    Surrounding white space is ignored; '2024.0', '1e3' and '-10' parse, while
    'abc', '19 85', '1,5' and '90 min' do not.  ``try_cast`` keeps ANSI mode from
    failing the job on bad rows.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = strip_ws(c)
    # The cast alone would also take hexadecimal numbers and suffixes such as '10d'.
    return F.when(text.rlike(DECIMAL), nan_to_null(text.try_cast("double")))


def lenient_flag(col: Column | str) -> Column:
    """Integer flag parsed like ``lenient_double`` (truncated); null or junk means 0."""
    return F.coalesce(lenient_double(col).try_cast("int"), F.lit(0))


def floor_int(col: Column | str) -> Column:
    """Floor of a double as INT, null-safe."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(c).try_cast("int")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, or 0 when den is 0 or null."""
    return F.coalesce(F.try_divide(num, den), F.lit(0.0))


def corrected_skew(n: Column, g1: Column, m2: Column) -> Column:
    """Bias-corrected sample skewness G1 from Spark's population ``skewness``.

    Null below 3 values; 0 when the variance is 0.
    """
    nd = n.cast("double")
    return (
        F.when(n < 3, F.lit(None).cast("double"))
        .when(m2 == 0, F.lit(0.0))
        .otherwise(g1 * F.sqrt(nd * (nd - 1)) / (nd - 2))
    )


def corrected_kurtosis(n: Column, g2: Column, m2: Column) -> Column:
    """Bias-corrected excess kurtosis from Spark's population ``kurtosis``.

    Null below 4 values; 0 when the variance is 0.
    """
    nd = n.cast("double")
    return (
        F.when(n < 4, F.lit(None).cast("double"))
        .when(m2 == 0, F.lit(0.0))
        .otherwise(((nd + 1) * g2 + 6) * (nd - 1) / ((nd - 2) * (nd - 3)))
    )
