"""Feature engineering: genre vocabulary, flags, min-max scaling and the index.

Fitting (vocabulary, scaler ranges) needs one small aggregation each whose
result is bounded -- a few dozen labels and four ranges -- and is the model's
state, so it is brought to the driver and applied as literal expressions in a
single projection.  Applying the fitted state never shuffles.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.text import lookup_key, split_labels
from marquee.functions.vectors import l2_norm
from marquee.sources import schemas

# Numeric columns scaled into the vector, in vector order.
SCALED_COLUMNS = ("averageRating", "numVotes", "runtimeMinutes", "startYear")


@dataclass(frozen=True)
class FittedTransforms:
    """Vocabulary labels in position order and (median, min, max) per column."""

    labels: tuple[str, ...]
    ranges: dict[str, tuple[float | None, float | None, float | None]]

    @property
    def feature_names(self) -> list[str]:
        return [f"{c}_scaled" for c in SCALED_COLUMNS] + [f"genre_{g}" for g in self.labels]

    @property
    def width(self) -> int:
        return len(SCALED_COLUMNS) + len(self.labels)


def genre_vocabulary(processed: DataFrame) -> DataFrame:
    """Distinct labels of the comma-split genres, numbered by code-point order."""
    labels = processed.select(F.explode(split_labels("genres")).alias("genre")).distinct()
    # Binary collation compares UTF-8 bytes, which orders like code points.
    return labels.select(
        (F.row_number().over(_global_order("genre")) - 1).cast("int").alias("pos"), "genre"
    )


def _global_order(col: str):
    from pyspark.sql import Window

    # The vocabulary is a handful of rows, so one ordered partition is fine.
    return Window.orderBy(F.col(col).asc())


def scaler_ranges(processed: DataFrame) -> DataFrame:
    """Exact median, min and max of each scaled column (nulls skipped)."""
    aggs = []
    for c in SCALED_COLUMNS:
        v = F.col(c).cast("double")
        aggs += [F.median(v).alias(f"{c}__median"), F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max")]
    wide = processed.agg(*aggs)
    stack = ", ".join(
        f"'{c}', `{c}__median`, `{c}__min`, `{c}__max`" for c in SCALED_COLUMNS
    )
    return wide.selectExpr(f"stack({len(SCALED_COLUMNS)}, {stack}) as (column, median, min, max)")


def collect_transforms(vocabulary: DataFrame, ranges: DataFrame) -> FittedTransforms:
    """Bring the fitted state (one row per genre and column) to the driver."""
    labels = vocabulary.orderBy("pos").collect()
    rng = {r["column"]: (r["median"], r["min"], r["max"]) for r in ranges.collect()}
    return FittedTransforms(tuple(r["genre"] for r in labels), rng)


def transforms_frames(spark: SparkSession, fitted: FittedTransforms) -> tuple[DataFrame, DataFrame]:
    """The fitted state as (vocabulary, scaler ranges) DataFrames for saving."""
    vocab = spark.createDataFrame(
        [(i, g) for i, g in enumerate(fitted.labels)], schema=schemas.VOCABULARY
    )
    ranges = spark.createDataFrame(
        [(c, *fitted.ranges.get(c, (None, None, None))) for c in SCALED_COLUMNS],
        schema=schemas.SCALER_RANGES,
    )
    return vocab, ranges


def genre_flags(fitted: FittedTransforms, genres_col: str = "genres"):
    """``array<int>``: 1 where the title carries the vocabulary label, else 0."""
    pieces = split_labels(genres_col)
    pieces = F.coalesce(pieces, F.array().cast("array<string>"))
    if not fitted.labels:
        return F.array().cast("array<int>")
    return F.array(*[F.array_contains(pieces, F.lit(g)).cast("int") for g in fitted.labels])


def encode_genres(processed: DataFrame, fitted: FittedTransforms) -> DataFrame:
    """One row per title with its flags in vocabulary order."""
    return processed.select("tconst", genre_flags(fitted).alias("flags"))


def scaled_value(fitted: FittedTransforms, column: str):
    """(v - min) / (max - min) with v median-filled; 0 for a constant column."""
    median, lo, hi = fitted.ranges.get(column, (None, None, None))
    v = F.coalesce(F.col(column).cast("double"), F.lit(median).cast("double"))
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    if hi == lo:
        return F.when(v.isNull(), F.lit(None).cast("double")).otherwise(F.lit(0.0))
    return (v - F.lit(float(lo))) / F.lit(float(hi) - float(lo))


def scale_minmax(processed: DataFrame, fitted: FittedTransforms) -> DataFrame:
    """Scaled copies of the four numeric columns for every processed title."""
    return processed.select(
        "tconst", *[scaled_value(fitted, c).alias(f"{c}_scaled") for c in SCALED_COLUMNS]
    )


def feature_vector(fitted: FittedTransforms):
    """Scaled numerics then genre flags, as ``array<double>``; null becomes 0."""
    numeric = [F.coalesce(scaled_value(fitted, c), F.lit(0.0)) for c in SCALED_COLUMNS]
    flags = [
        F.array_contains(F.coalesce(split_labels("genres"), F.array().cast("array<string>")), F.lit(g)).cast(
            "double"
        )
        for g in fitted.labels
    ]
    return F.array(*numeric, *flags).cast(T.ArrayType(T.DoubleType()))


def build_index(processed: DataFrame, fitted: FittedTransforms) -> DataFrame:
    """Index rows ``(tconst, title, title_key, features, norm)``.

    The norm is stored once so that scoring never recomputes it.
    """
    return (
        processed.select(
            "tconst",
            F.col("primaryTitle").alias("title"),
            lookup_key("primaryTitle").alias("title_key"),
            feature_vector(fitted).alias("features"),
        )
        .withColumn("norm", l2_norm("features"))
    )


def featurize(rows: DataFrame, fitted: FittedTransforms) -> DataFrame:
    """Vectorize rows with saved state, without refitting; values are not clipped."""
    return rows.select("tconst", feature_vector(fitted).alias("features")).withColumn(
        "norm", l2_norm("features")
    )


def impute_median(df: DataFrame, column: str = "averageRating") -> DataFrame:
    """Each row's value and the value filled with the exact column median.

    The median is one global aggregate (a scalar), joined back as a literal.
    """
    median = df.agg(F.median(F.col(column).cast("double")).alias("m")).first()["m"]
    value = F.col(column).cast("double")
    return df.select(
        "tconst",
        value.alias("value"),
        F.coalesce(value, F.lit(median).cast("double")).alias("filled"),
    )


def text_feature(processed: DataFrame) -> DataFrame:
    """Descriptive text: title | genres | Year: <int> | Rating: <float>."""
    year = F.coalesce(F.col("startYear").try_cast("bigint"), F.lit(0)).cast("string")
    rating = F.coalesce(F.col("averageRating"), F.lit(0.0)).cast("string")
    text = F.concat(
        F.coalesce(F.col("primaryTitle"), F.lit("")),
        F.lit(" | "),
        F.coalesce(F.col("genres"), F.lit("")),
        F.lit(" | Year: "),
        year,
        F.lit(" | Rating: "),
        rating,
    )
    return processed.select("tconst", text.alias("text_feature"))
