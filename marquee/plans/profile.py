"""Profiling jobs over the processed catalogue, the index and the merged catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import profile as prof
from marquee.operators.catalogue import MERGED_COLUMNS
from marquee.operators.neighbours import block_scores
from marquee.plans.catalogue import CATALOGUE_CTES
from marquee.plans.context import Catalogue
from marquee.session import work_root

NUMERIC_COLUMNS = ("averageRating", "numVotes", "runtimeMinutes", "startYear")
TOP_COLUMNS = ("tconst", "primaryTitle", "titleType", "startYear", "averageRating", "numVotes", "genres")
SIMILARITY_SAMPLE = 500
SCATTER_SAMPLE = 5000
HEAD_ROWS = 5000


def rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating statistics of the processed catalogue."""
    return prof.rating_stats(Catalogue(spark, data_dir).processed)


def vote_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vote-count statistics of the processed catalogue."""
    return prof.vote_stats(Catalogue(spark, data_dir).processed)


def year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start-year statistics of the processed catalogue."""
    return prof.year_stats(Catalogue(spark, data_dir).processed)


def runtime_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runtime statistics of the processed catalogue."""
    return prof.runtime_stats(Catalogue(spark, data_dir).processed)


def decade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles per decade of the processed catalogue."""
    return prof.decade_distribution(Catalogue(spark, data_dir).processed)


def genre_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles per genre label of the processed catalogue."""
    return prof.genre_distribution(Catalogue(spark, data_dir).processed)


def genre_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary size, mean labels per title and the processed table's shape."""
    return prof.genre_summary(Catalogue(spark, data_dir).processed)


def type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles per title type of the processed catalogue."""
    return prof.type_distribution(Catalogue(spark, data_dir).processed)


def _empty_bins(spark: SparkSession, extra: str = "") -> DataFrame:
    return spark.createDataFrame([], "bin INT, lower DOUBLE, upper DOUBLE, count BIGINT" + extra)


def rating_bins(processed: DataFrame) -> DataFrame:
    """Fifty equal-width rating bins with the mean rating."""
    h = prof.histogram(processed, "averageRating", 50)
    if h is None:
        return _empty_bins(processed.sparkSession, ", mean DOUBLE")
    mean = processed.agg(F.avg("averageRating")).first()[0]
    return h.withColumn("mean", F.lit(mean).cast("double"))


def vote_bins(processed: DataFrame) -> DataFrame:
    """Fifty equal-width bins of log10 vote counts."""
    values = processed.select(F.log10(F.greatest(F.col("numVotes"), F.lit(1)).cast("double")).alias("v"))
    h = prof.histogram(values, "v", 50)
    return _empty_bins(processed.sparkSession) if h is None else h


def runtime_bins(processed: DataFrame) -> DataFrame:
    """Sixty bins of runtimes up to 300 minutes with the median of all runtimes."""
    h = prof.histogram(processed.where(F.col("runtimeMinutes") <= 300), "runtimeMinutes", 60)
    if h is None:
        return _empty_bins(processed.sparkSession, ", median DOUBLE")
    median = processed.agg(F.median("runtimeMinutes")).first()[0]
    return h.withColumn("median", F.lit(median).cast("double"))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating bins of the processed catalogue."""
    return rating_bins(Catalogue(spark, data_dir).processed)


def vote_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vote-count bins of the processed catalogue."""
    return vote_bins(Catalogue(spark, data_dir).processed)


def runtime_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runtime bins of the processed catalogue."""
    return runtime_bins(Catalogue(spark, data_dir).processed)


def sample_titles(c: Catalogue, n: int) -> DataFrame:
    """Repeatable hash-ordered sample of index titles joined to their catalogue rows."""
    rows = c.index.join(c.processed.select("tconst", "numVotes", "averageRating"), on="tconst", how="inner")
    return prof.hash_sample(rows, n)


def seeded_sample(spark: SparkSession, data_dir: str, n: int = SIMILARITY_SAMPLE) -> DataFrame:
    """Repeatable hash-ordered sample of index titles with votes-versus-rating points."""
    c = Catalogue(spark, data_dir)
    return sample_titles(c, n).select(
        "tconst",
        F.log10(F.col("numVotes").cast("double")).alias("log_votes"),
        F.col("averageRating").alias("rating"),
    )


def pair_scores(c: Catalogue, n: int = SIMILARITY_SAMPLE) -> tuple[DataFrame, int]:
    """Cosine of all ordered pairs of distinct sampled titles, and the sample size."""
    sample = sample_titles(c, n).select("tconst", "title", "features", "norm")
    size = sample.count()
    seeds = sample.select(F.col("tconst").alias("seed_tconst"), "features", "norm")
    pairs = block_scores(seeds, sample, k=None, exclude_self=True, n_seeds=size, n_index=size)
    return pairs.select(F.col("seed_tconst").alias("tconst_a"), F.col("tconst").alias("tconst_b"), "score"), size


def pairwise_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine of all ordered pairs of distinct titles in the 500-title sample."""
    pairs, _ = pair_scores(Catalogue(spark, data_dir))
    return pairs


def pair_stats(pairs: DataFrame, sample_size: int) -> DataFrame:
    """Distribution statistics of pair scores as one row, null for fewer than two titles."""
    stats = prof.distribution_stats(pairs)
    if sample_size < 2:
        stats = stats.select(*[F.lit(None).cast("double").alias(c) for c in stats.columns])
    return stats.withColumn("sample_size", F.lit(sample_size).cast("bigint"))


def pair_bins(pairs: DataFrame) -> DataFrame:
    """Eighty bins of pair scores with their mean and median."""
    h = prof.histogram(pairs, "score", 80)
    if h is None:
        return _empty_bins(pairs.sparkSession, ", mean DOUBLE, median DOUBLE")
    m = pairs.agg(F.avg("score").alias("mean"), F.median("score").alias("median")).first()
    return h.withColumn("mean", F.lit(m["mean"]).cast("double")).withColumn(
        "median", F.lit(m["median"]).cast("double")
    )


def similarity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution statistics of the sample's pairwise cosine similarity."""
    return pair_stats(*pair_scores(Catalogue(spark, data_dir)))


def similarity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bins of the sample's pairwise similarity, which is scored once for all three passes."""
    pairs, _ = pair_scores(Catalogue(spark, data_dir))
    work_root(spark)
    return pair_bins(pairs.checkpoint())


def feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-feature statistics over all index vectors."""
    c = Catalogue(spark, data_dir)
    return prof.feature_stats(c.index, c.fitted.feature_names)


def matrix_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanity figures of the whole feature matrix."""
    return prof.matrix_health(Catalogue(spark, data_dir).index)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of each pair among the first four features (4 places)."""
    return named_correlations(Catalogue(spark, data_dir))


def named_correlations(c: Catalogue) -> DataFrame:
    """(name, r) of each pair among a catalogue's first four features."""
    pairs = prof.correlations(c.index, c.fitted.feature_names, 4, upper_only=True)
    return pairs.select(
        F.concat("feature_a", F.lit("_vs_"), "feature_b").alias("name"), F.round("r", 4).alias("r")
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full Pearson matrix of the first eight features."""
    c = Catalogue(spark, data_dir)
    return prof.correlations(c.index, c.fitted.feature_names, 8, upper_only=False)


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, id uniqueness, missing genres and runtimes, rating and vote ranges of the merged catalogue."""
    m = Catalogue(spark, data_dir).merged
    base = m.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("tconst").alias("n_ids"),
        F.count_if(F.col("genres").isNull()).alias("genres_null"),
        F.count_if(F.col("runtimeMinutes").isNull()).alias("runtime_null"),
        F.min("averageRating").alias("rating_min"),
        F.max("averageRating").alias("rating_max"),
        F.min("numVotes").alias("votes_min"),
        F.max("numVotes").alias("votes_max"),
    )

    def pct(c: str):
        return F.round(F.lit(100.0) * F.try_divide(F.col(c), F.col("n_rows")), 2)

    return base.select(
        F.col("n_rows").cast("bigint"),
        F.col("n_ids").cast("bigint"),
        F.col("genres_null").cast("bigint"),
        pct("genres_null").alias("genres_null_pct"),
        F.col("runtime_null").cast("bigint"),
        pct("runtime_null").alias("runtime_null_pct"),
        "rating_min",
        "rating_max",
        "votes_min",
        "votes_max",
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, spread and exact quartiles of the merged catalogue's numeric columns."""
    return prof.describe_numeric(Catalogue(spark, data_dir).merged, NUMERIC_COLUMNS)


def top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty highest-rated processed titles."""
    return prof.top_by(Catalogue(spark, data_dir).processed, "averageRating", 50, TOP_COLUMNS)


def top_voted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty most-voted processed titles."""
    return prof.top_by(Catalogue(spark, data_dir).processed, "numVotes", 50, TOP_COLUMNS)


def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty commonest trimmed genre labels of the merged catalogue."""
    return prof.top_labels(Catalogue(spark, data_dir).merged, 20)


def dataset_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 5000 processed titles by id, as a training-data snapshot."""
    p = Catalogue(spark, data_dir).processed
    return p.orderBy("tconst").limit(HEAD_ROWS).select(*MERGED_COLUMNS)


def approx_vote_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of merged vote counts (rank error about n / accuracy)."""
    qs = [0.25, 0.5, 0.75, 0.9, 0.99]
    m = Catalogue(spark, data_dir).merged.where(F.col("numVotes").isNotNull())
    row = m.agg(F.percentile_approx("numVotes", qs, accuracy).alias("v"))
    return row.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value")))
    ).select(F.col("q").cast("double"), F.col("value").cast("bigint"))


# SQL statements of the same results, for checking the jobs against DuckDB.

QUALITY_SUMMARY_SQL = f"""WITH {CATALOGUE_CTES}
SELECT count(*) AS n_rows, count(DISTINCT tconst) AS n_ids,
       count(*) FILTER (WHERE genres IS NULL) AS genres_null,
       round(100.0 * count(*) FILTER (WHERE genres IS NULL) / count(*), 2) AS genres_null_pct,
       count(*) FILTER (WHERE runtimeMinutes IS NULL) AS runtime_null,
       round(100.0 * count(*) FILTER (WHERE runtimeMinutes IS NULL) / count(*), 2) AS runtime_null_pct,
       min(averageRating) AS rating_min, max(averageRating) AS rating_max,
       min(numVotes) AS votes_min, max(numVotes) AS votes_max
FROM merged"""

NUMERIC_SUMMARY_SQL = f"WITH {CATALOGUE_CTES}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, median(v) AS median, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CAST({c} AS DOUBLE) AS v FROM merged)"""
    for c in NUMERIC_COLUMNS
)

TYPE_SHARES_SQL = f"""WITH {CATALOGUE_CTES}
SELECT titleType, count(*) AS count, round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS pct
FROM processed GROUP BY titleType"""

DECADE_SHARES_SQL = f"""WITH {CATALOGUE_CTES},
d AS (SELECT CAST(floor(startYear / 10) * 10 AS INTEGER) AS decade FROM processed)
SELECT decade, count(*) AS count, round(100.0 * count(*) / (SELECT count(*) FROM processed), 2) AS pct
FROM d WHERE decade IS NOT NULL GROUP BY decade"""

GENRE_SHARES_SQL = f"""WITH {CATALOGUE_CTES},
g AS (SELECT DISTINCT tconst, unnest(string_split(genres, ',')) AS genre FROM processed)
SELECT genre, count(*) AS count, round(100.0 * count(*) / (SELECT count(*) FROM processed), 2) AS pct
FROM g GROUP BY genre"""


def _top_sql(col: str) -> str:
    return f"""WITH {CATALOGUE_CTES}
SELECT CAST(row_number() OVER (ORDER BY {col} DESC, tconst) AS INTEGER) AS rank,
       tconst, primaryTitle, titleType, startYear, averageRating, numVotes, genres
FROM processed WHERE {col} IS NOT NULL
QUALIFY rank <= 50"""


TOP_RATED_SQL = _top_sql("averageRating")

TOP_VOTED_SQL = _top_sql("numVotes")

TOP_LABELS_SQL = f"""WITH {CATALOGUE_CTES},
l AS (SELECT trim(unnest(string_split(genres, ','))) AS genre FROM merged WHERE genres IS NOT NULL),
c AS (SELECT genre, count(*) AS count FROM l GROUP BY genre)
SELECT CAST(row_number() OVER (ORDER BY count DESC, genre) AS INTEGER) AS rank, genre, count
FROM c QUALIFY rank <= 20"""

FIRST_TITLES_SQL = f"""WITH {CATALOGUE_CTES}
SELECT * FROM processed ORDER BY tconst LIMIT 5000"""

RATING_MOMENTS_SQL = f"""WITH {CATALOGUE_CTES},
v AS (SELECT averageRating AS v FROM processed WHERE averageRating IS NOT NULL)
SELECT round(avg(v), 4) AS mean, round(median(v), 4) AS median, round(stddev_samp(v), 4) AS std,
       round(min(v), 4) AS min, round(max(v), 4) AS max,
       round(quantile_cont(v, 0.25), 4) AS q25, round(quantile_cont(v, 0.75), 4) AS q75,
       round(skewness(v), 4) AS skew, round(kurtosis(v), 4) AS kurtosis
FROM v"""

VOTE_SUMMARY_SQL = f"""WITH {CATALOGUE_CTES},
v AS (SELECT CAST(numVotes AS DOUBLE) AS v, numVotes AS n FROM processed)
SELECT round(avg(v), 2) AS mean, round(median(v), 2) AS median, round(stddev_samp(v), 2) AS std,
       round(quantile_cont(v, 0.25), 2) AS q25, round(quantile_cont(v, 0.75), 2) AS q75,
       round(quantile_cont(v, 0.9), 2) AS q90, round(quantile_cont(v, 0.99), 2) AS q99,
       min(n) AS min, max(n) AS max, CAST(sum(n) AS BIGINT) AS total, round(avg(ln(1 + v)), 4) AS log_mean
FROM v"""

YEAR_SUMMARY_SQL = f"""WITH {CATALOGUE_CTES},
v AS (SELECT startYear AS v FROM processed WHERE startYear IS NOT NULL)
SELECT CAST(floor(min(v)) AS INTEGER) AS min, CAST(floor(max(v)) AS INTEGER) AS max,
       round(avg(v), 1) AS mean, CAST(trunc(median(v)) AS INTEGER) AS median,
       (SELECT CAST(floor(v) AS INTEGER) FROM v GROUP BY v ORDER BY count(*) DESC, v LIMIT 1) AS mode,
       CAST(trunc((max(v) - min(v)) / 10) AS INTEGER) + 1 AS n_decades
FROM v"""

RUNTIME_SUMMARY_SQL = f"""WITH {CATALOGUE_CTES},
v AS (SELECT runtimeMinutes AS v FROM processed WHERE runtimeMinutes IS NOT NULL)
SELECT round(avg(v), 1) AS mean, round(median(v), 1) AS median, round(stddev_samp(v), 1) AS std,
       CAST(floor(min(v)) AS INTEGER) AS min, CAST(floor(max(v)) AS INTEGER) AS max
FROM v HAVING count(*) > 0"""
