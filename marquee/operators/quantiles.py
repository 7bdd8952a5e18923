"""Exact quantiles and summaries of numeric columns with any number of distinct values.

The rows are read once and summed to one count per distinct value before the
shuffle.  Quantiles are then selected in two steps: running sums over value ranges
find the few ranges that hold a wanted rank, and only the values of those are
sorted.  No task or buffer holds all distinct values of a column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES_PER_DOUBLING = 4096  # a range spans about 0.02 % of its values' size


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, value, n): how often each non-null value stands in each of ``columns``."""
    cells = [F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns]
    return (
        df.select(F.explode(F.array(*cells)).alias("cell"))
        .select("cell.column", "cell.value")
        .where(F.col("value").isNotNull())
        .groupBy("column", "value")
        .agg(F.count("*").alias("n"))
    )


def _value_range(value: Column) -> Column:
    # Never falls as the value rises; infinity and NaN share the last range.
    size = F.least(F.log2(1 + F.abs(value)) * RANGES_PER_DOUBLING, F.lit(1e7))
    return F.floor(size) * F.when(value < 0, -1).otherwise(1)


def exact_quantiles(counts: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """(column, quantiles) of a table of value counts, interpolated linearly between neighbours.

    ``quantiles`` has one entry per probability.  NaN counts as the greatest
    value; a column without values has no row.
    """
    ranged = counts.withColumn("range", _value_range(F.col("value")))
    ranges = ranged.groupBy("column", "range").agg(F.sum("n").alias("n")).select(
        "column",
        "range",
        "n",
        (F.sum("n").over(Window.partitionBy("column").orderBy("range")) - F.col("n")).alias("below"),
        F.sum("n").over(Window.partitionBy("column")).alias("total"),
    )
    places = F.array(*[F.lit(float(p)) * (F.col("total") - 1) for p in probabilities])
    ranks = F.array_union(F.transform(places, lambda p: F.floor(p)), F.transform(places, lambda p: F.ceil(p)))

    def among(first: Column, n: Column, ranks: Column) -> Column:
        return F.filter(ranks, lambda r: (r >= first) & (r < first + n))

    wanted = ranges.select("column", "range", "below", "total", among(F.col("below"), F.col("n"), ranks).alias("ranks"))
    # At most two ranges per column and probability are wanted.
    values = ranged.join(F.broadcast(wanted.where(F.size("ranks") > 0)), ["column", "range"])
    running = F.sum("n").over(Window.partitionBy("column", "range").orderBy("value"))
    found = values.withColumn("first", F.col("below") + running - F.col("n")).select(
        "column", "total", "value", F.explode(among(F.col("first"), F.col("n"), F.col("ranks"))).alias("rank")
    )
    at_rank = found.groupBy("column", "total").agg(F.map_from_entries(F.collect_list(F.struct("rank", "value"))).alias("at"))

    def between(place: Column) -> Column:
        low, high = F.col("at")[F.floor(place)], F.col("at")[F.ceil(place)]
        return F.when(low == high, low).otherwise(low * (F.ceil(place) - place) + high * (place - F.floor(place)))

    return at_rank.select("column", F.transform(places, between).alias("quantiles"))


def summaries(counts: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """(column, count, mean, std, min, max, quantiles) of each column in a table of value counts.

    ``std`` is the sample standard deviation, null for a single value.
    """
    value, n = F.col("value"), F.col("n")
    basic = counts.groupBy("column").agg(
        F.sum(n).alias("count"), (F.sum(value * n) / F.sum(n)).alias("mean"), F.min(value).alias("min"), F.max(value).alias("max")
    )
    # One row per column.
    basic = F.broadcast(basic)
    squares = counts.join(basic, "column").groupBy("column").agg(F.sum(n * (value - F.col("mean")) ** 2).alias("squares"))
    std = F.when(F.col("count") > 1, F.sqrt(F.col("squares") / (F.col("count") - 1)))
    return (
        exact_quantiles(counts, probabilities)
        .join(basic, "column")
        .join(F.broadcast(squares), "column")
        .select("column", "count", "mean", std.alias("std"), "min", "max", "quantiles")
    )
