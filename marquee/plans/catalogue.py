"""Catalogue jobs: scans, the merged catalogue, top cast and the ingest job."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import catalogue as cat
from marquee.operators import quality
from marquee.plans.context import Catalogue
from marquee.session import fresh_location
from marquee.sources import dumps

log = logging.getLogger(__name__)


def scan_basics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed basics rows, coerced leniently."""
    return Catalogue(spark, data_dir).basics


def scan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ratings rows."""
    return Catalogue(spark, data_dir).ratings


def scan_principals(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-text principals rows."""
    return Catalogue(spark, data_dir).principals


def merge_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed titles joined to their ratings."""
    return Catalogue(spark, data_dir).merged


def top_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five principals of each title, comma-joined."""
    return cat.top_cast(Catalogue(spark, data_dir).principals)


def filter_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The processed catalogue under the training setting (500 votes)."""
    return Catalogue(spark, data_dir).processed


def ingest(
    spark: SparkSession,
    data_dir: str,
    output: str,
    strict: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Whole ingest job: dumps -> merged catalogue with top cast, written to ``output``.

    Missing basics or ratings tables are an error; missing principals leave
    ``topCast`` null.  ``validate_merged`` failures are reported (logged per
    check); with ``strict`` they stop the job before anything is written,
    otherwise the written table itself is checked, so the dumps are joined only
    once.  The table is written with overwrite, so a rerun replaces it.
    Returns (written table, failures).
    """
    for required in ("title_basics", "title_ratings"):
        if not dumps.path_exists(spark, dumps.table_path(data_dir, required)):
            raise FileNotFoundError(dumps.table_path(data_dir, required))
    c = Catalogue(spark, data_dir)
    has_cast = dumps.path_exists(spark, dumps.table_path(data_dir, "title_principals"))
    return write_merged(c.merged, c.principals if has_cast else None, output, strict)


def write_merged(
    catalogue: DataFrame, principals: DataFrame | None, output: str, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Write a merged catalogue with top cast to ``output``, as ``ingest`` describes."""
    spark = catalogue.sparkSession
    merged = cat.attach_top_cast(catalogue, None if principals is None else cat.top_cast(principals))
    if strict:
        quality.raise_on_failures(quality.validate_merged(catalogue))
    merged.write.mode("overwrite").parquet(output)
    written = spark.read.parquet(output)
    failures = quality.validate_merged(written.drop("topCast"))
    if not strict:
        for row in quality.failure_report(failures).collect():  # a row for each check at most
            log.warning("%s", quality.failure_line(row))
    return written, failures


def ingest_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job into a fresh folder of the work root and return the table."""
    written, _ = ingest(spark, data_dir, fresh_location(spark, "merged-catalogue"))
    return written


# SQL statements of the same results, for checking the jobs against DuckDB
# with the input tables registered as views under their own names.


def _sql_text(col: str) -> str:
    return f"NULLIF(NULLIF({col}, '\\N'), '')"


def _sql_number(col: str) -> str:
    v = f"TRY_CAST(trim({_sql_text(col)}) AS DOUBLE)"
    return f"(CASE WHEN isnan({v}) THEN NULL ELSE {v} END)"


TYPED_BASICS_CTE = f"""typed_basics AS (
  SELECT {_sql_text('tconst')} AS tconst, {_sql_text('titleType')} AS titleType,
         {_sql_text('primaryTitle')} AS primaryTitle, {_sql_text('originalTitle')} AS originalTitle,
         COALESCE(TRY_CAST(trunc({_sql_number('isAdult')}) AS INTEGER), 0) AS isAdult,
         {_sql_number('startYear')} AS startYear, {_sql_number('endYear')} AS endYear,
         {_sql_number('runtimeMinutes')} AS runtimeMinutes, {_sql_text('genres')} AS genres
  FROM title_basics)"""

TYPED_RATINGS_CTE = """typed_ratings AS (
  SELECT tconst, CASE WHEN isnan(averageRating) THEN NULL ELSE averageRating END AS averageRating, numVotes
  FROM title_ratings)"""

MERGED_CTE = """merged AS (
  SELECT b.tconst, titleType, primaryTitle, originalTitle, isAdult, startYear, endYear, runtimeMinutes,
         genres, averageRating, numVotes
  FROM typed_basics b JOIN typed_ratings r ON b.tconst = r.tconst)"""

PROCESSED_CTE = """kept AS (
  SELECT DISTINCT * FROM merged
  WHERE titleType IN ('movie', 'tvSeries', 'tvMiniSeries', 'tvMovie') AND numVotes >= 500
    AND startYear >= 1970 AND genres IS NOT NULL AND runtimeMinutes > 0 AND isAdult = 0),
processed AS (
  SELECT * FROM kept WHERE tconst IN (SELECT tconst FROM kept GROUP BY tconst HAVING count(*) = 1))"""

CATALOGUE_CTES = ",\n".join([TYPED_BASICS_CTE, TYPED_RATINGS_CTE, MERGED_CTE, PROCESSED_CTE])

SCAN_BASICS_SQL = f"WITH {TYPED_BASICS_CTE}\nSELECT * FROM typed_basics"

SCAN_RATINGS_SQL = f"WITH {TYPED_RATINGS_CTE}\nSELECT * FROM typed_ratings"

SCAN_PRINCIPALS_SQL = "SELECT " + ", ".join(
    f"{_sql_text(c)} AS {c}" for c in ("tconst", "ordering", "nconst", "category", "job", "characters")
) + " FROM title_principals"

MERGED_CATALOGUE_SQL = f"WITH {CATALOGUE_CTES}\nSELECT * FROM merged"

PROCESSED_CATALOGUE_SQL = f"WITH {CATALOGUE_CTES}\nSELECT * FROM processed"

TOP_CAST_SQL = f"""WITH p AS (
  SELECT {_sql_text('tconst')} AS tconst, TRY_CAST({_sql_text('ordering')} AS INTEGER) AS ord,
         {_sql_text('nconst')} AS nconst
  FROM title_principals),
r AS (SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY ord NULLS LAST, nconst NULLS LAST) AS rn FROM p)
SELECT tconst, string_agg(nconst, ',' ORDER BY rn) AS topCast FROM r WHERE rn <= 5 GROUP BY tconst"""
