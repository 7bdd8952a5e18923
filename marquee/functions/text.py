"""String expressions: Unicode-aware stripping, lookup keys and splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.isspace sees it: Java's Unicode \s class
# plus the four information separators U+001C..U+001F.
_WS = r"[\s\x{1C}-\x{1F}]"
_STRIP_PATTERN = rf"(?U)^{_WS}+|{_WS}+$"
_WS_RUN_PATTERN = rf"(?U){_WS}+"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tabs and newlines too)."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, _STRIP_PATTERN, "")


def lookup_key(col: Column | str) -> Column:
    """Stripped, lower-cased title: the key exact title lookups compare."""
    return F.lower(strip_ws(col))


def split_words(col: Column | str) -> Column:
    """Split on white-space runs, dropping the empty pieces at either end."""
    c = F.col(col) if isinstance(col, str) else col
    return F.array_remove(F.split(c, _WS_RUN_PATTERN), "")


def split_labels(col: Column | str) -> Column:
    """Split a comma-joined label text without trimming; empty pieces stay."""
    c = F.col(col) if isinstance(col, str) else col
    return F.split(c, ",", -1)


def null_if_missing(col: Column | str) -> Column:
    """The dumps' missing marker: the exact text ``\\N`` or the empty text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when((c == F.lit("\\N")) | (c == F.lit("")), F.lit(None).cast("string")).otherwise(c)
