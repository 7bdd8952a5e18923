"""Comparisons of every row of one table with every row of another, block by block.

Both tables are dealt into blocks of bounded size, and each pair of blocks meets
in one task, which compares them with NumPy or an automaton and returns only what
belongs together.  A row is copied once per block of the other table, never once
per row, and no task grows with either table.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Small tables are split further, down to this many rows, so that every core works.
MIN_ROWS = 256


def compare_blocks(
    left: DataFrame,
    right: DataFrame,
    compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: str,
    left_rows: int,
    right_rows: int,
) -> DataFrame:
    """Union of ``compare(left block, right block)`` over all pairs of blocks."""
    spark = left.sparkSession
    cores = spark.sparkContext.defaultParallelism
    n_left, n_right = left.count(), right.count()
    if not n_left or not n_right:
        return spark.createDataFrame([], schema)
    lefts = math.ceil(n_left / left_rows)
    rights = max(math.ceil(n_right / right_rows), min(math.ceil(cores / lefts), math.ceil(n_right / MIN_ROWS)))
    keys = ["_left", "_right"]

    def deal(table: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        block = F.pmod(F.xxhash64(*table.columns), F.lit(n_own)).cast("int")
        copies = F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))
        return table.select("*", block.alias(own), copies.alias(other)).repartition(min(lefts * rights, 8 * cores), *keys)

    def run(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        return compare(a.drop(columns=keys), b.drop(columns=keys))

    one, two = deal(left, "_left", lefts, "_right", rights), deal(right, "_right", rights, "_left", lefts)
    return one.groupBy(*keys).cogroup(two.groupBy(*keys)).applyInPandas(run, schema)
