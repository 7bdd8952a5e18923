"""Catalogue assembly: join ratings and top cast, filter to the processed catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Title types kept for recommendation by default.
DEFAULT_TITLE_TYPES = ("movie", "tvSeries", "tvMiniSeries", "tvMovie")

MERGED_COLUMNS = (
    "tconst",
    "titleType",
    "primaryTitle",
    "originalTitle",
    "isAdult",
    "startYear",
    "endYear",
    "runtimeMinutes",
    "genres",
    "averageRating",
    "numVotes",
)

TOP_CAST_SIZE = 5


def merge_ratings(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Inner equi-join of typed basics and ratings on ``tconst``.

    Unrated titles and ratings without a title drop out; repeated keys
    multiply as in any join.  Both sides are large, so the planner shuffles
    them on ``tconst`` (or broadcasts one at runtime when it proves small).
    """
    return basics.join(ratings, on="tconst", how="inner").select(*MERGED_COLUMNS)


def top_cast(principals: DataFrame, size: int = TOP_CAST_SIZE) -> DataFrame:
    """First ``size`` principals per title by numeric billing order, comma-joined.

    A ranking window with a literal bound lets the planner keep only ``size``
    rows per title on each map task before the shuffle, so a title with a huge
    cast never gathers all of its rows in one place.  Repeated rows count each
    time; no category filter.
    """
    order = F.col("ordering").try_cast("int")
    w = Window.partitionBy("tconst").orderBy(order.asc_nulls_last(), F.col("nconst").asc_nulls_last())
    ranked = (
        principals.select("tconst", "ordering", "nconst")
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= size)
    )
    return ranked.groupBy("tconst").agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct(F.col("_rn").alias("rn"), F.col("nconst")))),
                lambda s: s["nconst"],
            ),
            ",",
        ).alias("topCast")
    )


def attach_top_cast(merged: DataFrame, cast: DataFrame | None) -> DataFrame:
    """Left-join the top-cast text; null when the title has no principals."""
    if cast is None:
        return merged.withColumn("topCast", F.lit(None).cast("string"))
    return merged.join(cast, on="tconst", how="left")


def filter_titles(
    merged: DataFrame,
    title_types=DEFAULT_TITLE_TYPES,
    min_votes: int = 100,
    min_year: int = 1970,
    exclude_adult: bool = True,
) -> DataFrame:
    """The processed catalogue: rated titles fit for recommendation.

    A row stays when its type is listed, it has enough votes, is recent enough,
    has genres and a positive runtime and (optionally) is not adult; a null in
    a tested column drops it.  Repeated identical rows count once, and a
    ``tconst`` left with several different rows is dropped, so the result has
    one row per ``tconst``.  The de-duplication is one aggregation with partial
    (map-side) combining, so even a very frequent key stays cheap.
    """
    cond = (
        F.col("titleType").isin(list(title_types))
        & (F.col("numVotes") >= F.lit(min_votes))
        & (F.col("startYear") >= F.lit(float(min_year)))
        & F.col("genres").isNotNull()
        & (F.col("runtimeMinutes") > 0)
    )
    if exclude_adult:
        cond = cond & (F.col("isAdult") == 0)
    kept = merged.where(F.coalesce(cond, F.lit(False)))
    return unique_rows_by_key(kept.select(*MERGED_COLUMNS), "tconst")


def unique_rows_by_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key: identical repeats collapse, conflicting keys are dropped."""
    others = [c for c in df.columns if c != key]
    row = F.struct(*[F.col(c) for c in others])
    grouped = df.groupBy(key).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    return grouped.where(F.col("_lo").eqNullSafe(F.col("_hi"))).select(
        key, *[F.col("_lo")[c].alias(c) for c in others]
    )
