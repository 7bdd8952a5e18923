"""Catalogue profiling: summary statistics, histograms, distributions, correlations.

Every statistic is one aggregation with partial (map-side) combining.  Exact
quantiles interpolate linearly between order statistics: ``percentile`` gives those
of columns with few distinct values (ratings, years, runtimes), and the selection
in ``quantiles`` those of vote counts and of columns of any kind.
Histogram edges come from one min/max aggregate and are applied as literals,
so binning is a projection followed by a grouped count of at most n groups.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.numeric import corrected_kurtosis, corrected_skew
from marquee.functions.text import split_labels, strip_ws
from marquee.operators.quantiles import summaries, value_counts


def _r(c: Column, places: int) -> Column:
    return F.round(c, places)


def rating_stats(df: DataFrame, col: str = "averageRating") -> DataFrame:
    """Mean, exact quartiles, sample spread and bias-corrected skew and kurtosis of ratings (4 places)."""
    v = F.col(col).cast("double")
    q = F.percentile(v, [0.25, 0.5, 0.75])
    base = df.where(v.isNotNull()).agg(
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        q.alias("q"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.skewness(v).alias("g1"),
        F.kurtosis(v).alias("g2"),
        F.var_pop(v).alias("m2"),
    )
    n = F.col("n")
    return base.select(
        _r(F.col("mean"), 4).alias("mean"),
        _r(F.col("q")[1], 4).alias("median"),
        _r(F.col("std"), 4).alias("std"),
        _r(F.col("min"), 4).alias("min"),
        _r(F.col("max"), 4).alias("max"),
        _r(F.col("q")[0], 4).alias("q25"),
        _r(F.col("q")[2], 4).alias("q75"),
        _r(corrected_skew(n, F.col("g1"), F.col("m2")), 4).alias("skew"),
        _r(corrected_kurtosis(n, F.col("g2"), F.col("m2")), 4).alias("kurtosis"),
    )


def vote_stats(df: DataFrame, col: str = "numVotes") -> DataFrame:
    """Vote-count mean, exact quantiles and spread (2 places), integer range and total, mean log votes."""
    counts = value_counts(df, [col])
    value, n = F.col("value"), F.col("n")
    sums = counts.agg(
        F.sum(value.cast("bigint") * n).alias("total"), (F.sum(F.log1p(value) * n) / F.sum(n)).alias("log_mean")
    )
    found = summaries(counts, [0.25, 0.5, 0.75, 0.9, 0.99])
    return sums.join(F.broadcast(found), F.col("column") == col, "left").select(
        _r(F.col("mean"), 2).alias("mean"),
        _r(F.col("quantiles")[1], 2).alias("median"),
        _r(F.col("std"), 2).alias("std"),
        _r(F.col("quantiles")[0], 2).alias("q25"),
        _r(F.col("quantiles")[2], 2).alias("q75"),
        _r(F.col("quantiles")[3], 2).alias("q90"),
        _r(F.col("quantiles")[4], 2).alias("q99"),
        F.col("min").cast("bigint").alias("min"),
        F.col("max").cast("bigint").alias("max"),
        "total",
        _r(F.col("log_mean"), 4).alias("log_mean"),
    )


def year_stats(df: DataFrame, col: str = "startYear") -> DataFrame:
    """Year range, mean, truncated median, smallest mode and the decade span."""
    v = F.col(col).cast("double")
    base = df.agg(
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.avg(v).alias("mean"),
        F.median(v).alias("median"),
        F.mode(v, deterministic=True).alias("mode"),
    )
    return base.select(
        F.floor("min").cast("int").alias("min"),
        F.floor("max").cast("int").alias("max"),
        _r(F.col("mean"), 1).alias("mean"),
        F.col("median").try_cast("int").alias("median"),
        F.floor("mode").cast("int").alias("mode"),
        (((F.col("max") - F.col("min")) / 10).try_cast("int") + 1).alias("n_decades"),
    )


def runtime_stats(df: DataFrame, col: str = "runtimeMinutes") -> DataFrame:
    """Runtime mean, exact median and spread (1 place) and integer range; no row without values."""
    v = F.col(col).cast("double")
    base = df.where(v.isNotNull()).agg(
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.median(v).alias("median"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )
    return base.where(F.col("n") > 0).select(
        _r(F.col("mean"), 1).alias("mean"),
        _r(F.col("median"), 1).alias("median"),
        _r(F.col("std"), 1).alias("std"),
        F.floor("min").cast("int").alias("min"),
        F.floor("max").cast("int").alias("max"),
    )


def _share_of_total(grouped: DataFrame, total: Column | None = None) -> Column:
    # The grouped table holds one row per category (a bounded handful), so a
    # window over all of it is cheap.
    total = total if total is not None else F.sum("count").over(Window.partitionBy())
    return F.round(F.lit(100.0) * F.col("count") / total, 2)


def decade_distribution(df: DataFrame, col: str = "startYear") -> DataFrame:
    """Titles per decade with their share of all rows (null years count in the total)."""
    decade = (F.floor(F.col(col) / 10) * 10).cast("int")
    grouped = df.groupBy(decade.alias("decade")).agg(F.count(F.lit(1)).alias("count"))
    return (
        grouped.withColumn("pct", _share_of_total(grouped))
        .where(F.col("decade").isNotNull())
        .select("decade", "count", "pct")
    )


def genre_distribution(df: DataFrame) -> DataFrame:
    """Titles per untrimmed genre label with the share of titles carrying it."""
    labels = df.select(F.explode(F.array_distinct(split_labels("genres"))).alias("genre"))
    n_titles = F.lit(df.count())
    grouped = labels.groupBy("genre").agg(F.count(F.lit(1)).alias("count"))
    return grouped.select("genre", "count", F.round(F.lit(100.0) * F.col("count") / n_titles, 2).alias("pct"))


def genre_summary(df: DataFrame, fixed_columns: int = 16) -> DataFrame:
    """Vocabulary size, mean distinct labels per title, rows and table width."""
    n_genres = (
        df.select(F.explode(split_labels("genres")).alias("g")).agg(F.count_distinct("g").alias("n")).first()["n"]
    )
    per = df.agg(
        F.avg(F.size(F.array_distinct(split_labels("genres")))).alias("mean_genres"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return per.select(
        F.lit(n_genres).cast("bigint").alias("n_genres"),
        F.round("mean_genres", 2).alias("mean_genres"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.lit(fixed_columns + n_genres).cast("bigint").alias("n_columns"),
    )


def type_distribution(df: DataFrame) -> DataFrame:
    """Titles per title type with their percentage."""
    grouped = df.groupBy("titleType").agg(F.count(F.lit(1)).alias("count"))
    return grouped.select("titleType", "count", _share_of_total(grouped).alias("pct"))


def histogram_edges(lo: float, hi: float, n: int) -> list[float]:
    """Edges lo + i * ((hi - lo) / n), the last one exactly hi (double arithmetic)."""
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / n
    return [lo + i * width for i in range(n)] + [hi]


def histogram(values: DataFrame, col: str, n: int) -> DataFrame | None:
    """(bin, lower, upper, count) over non-null values; None when there are none.

    Bin i holds lower <= v < upper; the last bin also holds v = max.
    """
    spark = values.sparkSession
    v = F.col(col).cast("double")
    stats = values.where(v.isNotNull()).agg(F.min(v).alias("lo"), F.max(v).alias("hi")).first()
    if stats["lo"] is None:
        return None
    edges = histogram_edges(stats["lo"], stats["hi"], n)
    lo, width = edges[0], (edges[-1] - edges[0]) / n
    b0 = F.least(F.greatest(F.floor((v - F.lit(lo)) / F.lit(width)), F.lit(0)), F.lit(n - 1)).cast("int")

    def lower_of(b: Column) -> Column:
        return F.lit(lo) + b.cast("double") * F.lit(width)

    def upper_of(b: Column) -> Column:
        return F.when(b + 1 == n, F.lit(edges[-1])).otherwise(lower_of(b + 1))

    b = (
        F.when(v < lower_of(b0), b0 - 1)
        .when((v >= upper_of(b0)) & (b0 < n - 1), b0 + 1)
        .otherwise(b0)
    )
    counts = values.where(v.isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    bins = spark.createDataFrame(
        [(i, edges[i], edges[i + 1]) for i in range(n)], "bin INT, lower DOUBLE, upper DOUBLE"
    )
    return bins.join(counts, on="bin", how="left").select(
        "bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
    )


def feature_stats(index: DataFrame, names: list[str]) -> DataFrame:
    """Per vector position: mean, population spread, range and share of zeros."""
    spark = index.sparkSession
    exploded = index.select(F.posexplode("features").alias("pos", "x"))
    stats = exploded.groupBy("pos").agg(
        F.avg("x").alias("mean"),
        F.stddev_pop("x").alias("std"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("x") == 0).alias("zeros"),
    )
    named = spark.createDataFrame(list(enumerate(names)), "pos INT, feature STRING")
    return stats.join(named, on="pos", how="left").select(
        F.col("pos").cast("int").alias("pos"),
        "feature",
        _r(F.col("mean"), 6).alias("mean"),
        _r(F.col("std"), 6).alias("std"),
        _r(F.col("min"), 6).alias("min"),
        _r(F.col("max"), 6).alias("max"),
        F.round(F.lit(100.0) * F.col("zeros") / F.col("n"), 2).alias("zeros_pct"),
        F.round(F.lit(100.0) * (F.col("n") - F.col("zeros")) / F.col("n"), 2).alias("nonzero_pct"),
    )


def matrix_health(index: DataFrame) -> DataFrame:
    """Shape, non-zero density, NaN and infinity flags and value range of all vectors."""
    f = F.col("features")
    base = index.agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.size(f)).alias("cols"),
        F.sum(F.size(F.filter(f, lambda x: x != 0))).alias("nonzero"),
        F.sum(F.size(F.filter(f, lambda x: F.isnan(x)))).alias("nan_count"),
        F.max(F.exists(f, lambda x: F.abs(x) == float("inf")).cast("int")).alias("inf"),
        F.min(F.array_min(f)).alias("min_value"),
        F.max(F.array_max(f)).alias("max_value"),
    )
    return base.select(
        F.col("rows").cast("bigint").alias("shape_rows"),
        F.coalesce(F.col("cols"), F.lit(0)).cast("int").alias("shape_cols"),
        F.round(F.lit(100.0) * F.try_divide(F.col("nonzero"), F.col("rows") * F.col("cols")), 2).alias("density_pct"),
        (F.coalesce(F.col("nan_count"), F.lit(0)) > 0).alias("has_nan"),
        (F.coalesce(F.col("inf"), F.lit(0)) > 0).alias("has_inf"),
        F.coalesce(F.col("nan_count"), F.lit(0)).cast("bigint").alias("nan_count"),
        "min_value",
        "max_value",
    )


def _pearson(a: Column, b: Column) -> Column:
    return F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))


def correlations(index: DataFrame, names: list[str], width: int, upper_only: bool) -> DataFrame:
    """Pearson r of feature pairs among the first ``width`` vector positions.

    One aggregation computes every pair; a constant feature gives null.
    """
    spark = index.sparkSession
    d = min(width, len(names))
    f = F.col("features")
    pairs = list(combinations(range(d), 2))
    aggs = [_pearson(f[i], f[j]).alias(f"r_{i}_{j}") for i, j in pairs]
    aggs += [F.stddev_pop(f[i]).alias(f"s_{i}") for i in range(d)]
    aggs.append(F.count(F.lit(1)).alias("n"))
    row = index.agg(*aggs).first() if d else None
    out = []
    if row is not None:
        n = row["n"]
        for i, j in pairs:
            r = row[f"r_{i}_{j}"] if n >= 2 else None
            out.append((names[i], names[j], r))
            if not upper_only:
                out.append((names[j], names[i], r))
        if not upper_only:
            for i in range(d):
                s = row[f"s_{i}"]
                out.append((names[i], names[i], 1.0 if (s is not None and s > 0) else None))
    return spark.createDataFrame(out, "feature_a STRING, feature_b STRING, r DOUBLE")


def describe_numeric(df: DataFrame, columns) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max per column."""
    names = df.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, columns))).alias("column"))
    found = summaries(value_counts(df, columns), [0.25, 0.5, 0.75])
    return names.join(F.broadcast(found), "column", "left").select(
        "column",
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        "mean",
        "std",
        "min",
        F.col("quantiles")[0].alias("q25"),
        F.col("quantiles")[1].alias("median"),
        F.col("quantiles")[2].alias("q75"),
        "max",
    )


def top_by(df: DataFrame, col: str, n: int, columns) -> DataFrame:
    """The n rows with the highest ``col`` (nulls excluded), ties by tconst, ranked."""
    top = df.where(F.col(col).isNotNull()).orderBy(F.col(col).desc(), F.col("tconst").asc()).limit(n)
    w = Window.orderBy(F.col(col).desc(), F.col("tconst").asc())
    # The window runs over the n rows kept by the limit only.
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *columns)


def top_labels(df: DataFrame, n: int = 20) -> DataFrame:
    """The n commonest trimmed genre labels (every piece counts), ranked."""
    pieces = df.where(F.col("genres").isNotNull()).select(
        F.explode(split_labels("genres")).alias("raw")
    ).select(strip_ws("raw").alias("genre"))
    counts = pieces.groupBy("genre").agg(F.count(F.lit(1)).alias("count"))
    top = counts.orderBy(F.col("count").desc(), F.col("genre").asc()).limit(n)
    w = Window.orderBy(F.col("count").desc(), F.col("genre").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "genre", "count")


def hash_sample(df: DataFrame, n: int, seed: str = "42", key: str = "tconst") -> DataFrame:
    """The n rows with the smallest md5(seed || key): repeatable, without replacement."""
    return df.orderBy(F.md5(F.concat(F.lit(seed), F.col(key))).asc(), F.col(key).asc()).limit(n)


def distribution_stats(scores: DataFrame, col: str = "score") -> DataFrame:
    """Mean, exact quantiles, population spread and shares above 0.5 and 0.8 of a score column."""
    v = F.col(col)
    q = F.percentile(v, [0.1, 0.25, 0.5, 0.75, 0.9, 0.99])
    base = scores.agg(
        F.avg(v).alias("mean"),
        q.alias("q"),
        F.stddev_pop(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(v > 0.5).alias("a50"),
        F.count_if(v > 0.8).alias("a80"),
    )
    return base.select(
        _r(F.col("mean"), 6).alias("mean"),
        _r(F.col("q")[2], 6).alias("median"),
        _r(F.col("std"), 6).alias("std"),
        _r(F.col("min"), 6).alias("min"),
        _r(F.col("max"), 6).alias("max"),
        _r(F.col("q")[0], 6).alias("q10"),
        _r(F.col("q")[1], 6).alias("q25"),
        _r(F.col("q")[3], 6).alias("q75"),
        _r(F.col("q")[4], 6).alias("q90"),
        _r(F.col("q")[5], 6).alias("q99"),
        F.round(F.lit(100.0) * F.try_divide(F.col("a50"), F.col("n")), 2).alias("above_50pct"),
        F.round(F.lit(100.0) * F.try_divide(F.col("a80"), F.col("n")), 2).alias("above_80pct"),
    )
