"""Feature jobs: fitted state, scaled columns, the index and its persistence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import features as feat
from marquee.operators.lookup import title_keys as keys_of
from marquee.plans.catalogue import CATALOGUE_CTES
from marquee.plans.context import Catalogue
from marquee.session import fresh_location
from marquee.sources import store


def genre_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre labels of the processed catalogue with their vector positions."""
    return Catalogue(spark, data_dir).vocabulary


def encode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary flags of every processed title."""
    c = Catalogue(spark, data_dir)
    return feat.encode_genres(c.processed, c.fitted)


def scaler_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, min and max of the four scaled columns."""
    return Catalogue(spark, data_dir).ranges


def scale_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scaled copies of the numeric columns."""
    c = Catalogue(spark, data_dir)
    return feat.scale_minmax(c.processed, c.fitted)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings of the merged catalogue filled with the exact median."""
    return feat.impute_median(Catalogue(spark, data_dir).merged, "averageRating")


def text_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive text of every processed title."""
    return feat.text_feature(Catalogue(spark, data_dir).processed)


def build_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature vectors bound to ids, titles and lookup keys."""
    return Catalogue(spark, data_dir).index


def title_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The title each distinct lookup key resolves to."""
    return keys_of(Catalogue(spark, data_dir).index)


def index_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the index with its fitted state and run metadata, then reload it."""
    c = Catalogue(spark, data_dir)
    location = fresh_location(spark, "index")
    store.save_index(spark, location, c.index, c.fitted)
    return store.load_index(spark, location).index


def metadata_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the display metadata of the processed catalogue and read it back."""
    c = Catalogue(spark, data_dir)
    location = fresh_location(spark, "metadata")
    store.save_metadata(c.metadata, location)
    return store.load_metadata(spark, location)


def featurize_new_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectorize merged titles outside the processed catalogue with the saved state."""
    c = Catalogue(spark, data_dir)
    location = fresh_location(spark, "index")
    store.save_index(spark, location, c.index, c.fitted)
    saved = store.load_index(spark, location)
    outside = c.merged.join(c.processed.select("tconst"), on="tconst", how="left_anti").distinct()
    return feat.featurize(outside, saved.fitted)


# SQL statements of the same results, for checking the jobs against DuckDB.

GENRE_VOCABULARY_SQL = f"""WITH {CATALOGUE_CTES},
labels AS (SELECT DISTINCT unnest(string_split(genres, ',')) AS genre FROM processed)
SELECT CAST(row_number() OVER (ORDER BY genre) - 1 AS INTEGER) AS pos, genre FROM labels"""

SCALER_RANGES_SQL = f"WITH {CATALOGUE_CTES}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", median(CAST({c} AS DOUBLE)) AS median, min(CAST({c} AS DOUBLE)) AS min, "
    f"max(CAST({c} AS DOUBLE)) AS max FROM processed"
    for c in ("averageRating", "numVotes", "runtimeMinutes", "startYear")
)

IMPUTED_RATINGS_SQL = f"""WITH {CATALOGUE_CTES}
SELECT tconst, averageRating AS value,
       COALESCE(averageRating, (SELECT median(averageRating) FROM merged)) AS filled
FROM merged"""

TITLE_KEYS_SQL = f"""WITH {CATALOGUE_CTES},
keyed AS (SELECT tconst, lower(regexp_replace(primaryTitle, '^\\s+|\\s+$', '', 'g')) AS title_key FROM processed)
SELECT title_key, min(tconst) AS tconst, count(*) AS n_titles FROM keyed WHERE title_key IS NOT NULL GROUP BY title_key"""

TEXT_FEATURE_SQL = f"""WITH {CATALOGUE_CTES}
SELECT tconst,
       COALESCE(primaryTitle, '') || ' | ' || COALESCE(genres, '') || ' | Year: '
       || CAST(COALESCE(CAST(trunc(startYear) AS BIGINT), 0) AS VARCHAR)
       || ' | Rating: ' || CAST(COALESCE(averageRating, 0.0) AS VARCHAR) AS text_feature
FROM processed"""

SCALED_COLUMNS_SQL = f"""WITH {CATALOGUE_CTES},
r AS (SELECT
  median(averageRating) AS m1, min(averageRating) AS lo1, max(averageRating) AS hi1,
  median(CAST(numVotes AS DOUBLE)) AS m2, min(CAST(numVotes AS DOUBLE)) AS lo2, max(CAST(numVotes AS DOUBLE)) AS hi2,
  median(runtimeMinutes) AS m3, min(runtimeMinutes) AS lo3, max(runtimeMinutes) AS hi3,
  median(startYear) AS m4, min(startYear) AS lo4, max(startYear) AS hi4
  FROM processed)
SELECT tconst,
  CASE WHEN hi1 = lo1 THEN 0.0 ELSE (COALESCE(averageRating, m1) - lo1) / (hi1 - lo1) END AS averageRating_scaled,
  CASE WHEN hi2 = lo2 THEN 0.0 ELSE (COALESCE(CAST(numVotes AS DOUBLE), m2) - lo2) / (hi2 - lo2) END AS numVotes_scaled,
  CASE WHEN hi3 = lo3 THEN 0.0 ELSE (COALESCE(runtimeMinutes, m3) - lo3) / (hi3 - lo3) END AS runtimeMinutes_scaled,
  CASE WHEN hi4 = lo4 THEN 0.0 ELSE (COALESCE(startYear, m4) - lo4) / (hi4 - lo4) END AS startYear_scaled
FROM processed, r"""
