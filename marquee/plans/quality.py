"""Contract checks over a folder of tables, the index smoke test and request rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import quality as q
from marquee.operators import recommend as rec
from marquee.operators.catalogue import merge_ratings
from marquee.operators.features import scale_minmax
from marquee.operators.lookup import resolve_seeds, title_keys
from marquee.operators.neighbours import top_k_neighbours
from marquee.plans.catalogue import TYPED_BASICS_CTE, TYPED_RATINGS_CTE
from marquee.plans.context import Catalogue
from marquee.session import fresh_location
from marquee.sources import dumps, schemas

# The index smoke test: probe answer size and the catalogue size it expects.
SMOKE_TOP_K = 5
SMOKE_MIN_TITLES = 1000


def validate_basics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract failures of the typed basics rows."""
    return q.validate_basics(Catalogue(spark, data_dir).basics)


def validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract failures of the ratings rows."""
    return q.validate_ratings(Catalogue(spark, data_dir).ratings)


def validate_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract failures of the merged catalogue."""
    return q.validate_merged(Catalogue(spark, data_dir).merged)


def validate_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract failures of the processed catalogue."""
    return q.validate_filtered(Catalogue(spark, data_dir).processed)


def features_failures(c: Catalogue) -> DataFrame:
    """Contract failures of the processed catalogue with its scaled columns."""
    scaled = c.processed.join(scale_minmax(c.processed, c.fitted), on="tconst", how="inner")
    return q.validate_features(scaled, len(c.fitted.labels))


def validate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract failures of the feature-engineered catalogue."""
    return features_failures(Catalogue(spark, data_dir))


def check_raw_inputs(
    spark: SparkSession,
    data_dir: str,
    location: str,
    lazy: bool = True,
    raise_on_failure: bool = True,
) -> DataFrame:
    """Check the raw basics and ratings, split each into clean and quarantine tables.

    Every input row lands in exactly one of ``<location>/<input>/clean`` and
    ``<location>/<input>/quarantine``.  With ``raise_on_failure`` the job ends
    in ``ContractError`` when failures exist -- after counting all of them in
    lazy mode, at the first one otherwise.
    """
    c = Catalogue(spark, data_dir)
    inputs = {"basics": (c.basics, q.BASICS_RULES), "ratings": (c.ratings, q.RATINGS_RULES)}
    for name, (df, rules) in inputs.items():
        flagged = df.withColumn("_bad", q.any_violation(df, rules))
        flagged.where(F.col("_bad")).drop("_bad").write.mode("overwrite").parquet(f"{location}/{name}/quarantine")
        flagged.where(~F.col("_bad")).drop("_bad").write.mode("overwrite").parquet(f"{location}/{name}/clean")
    failures = q.validate_basics(c.basics).unionByName(q.validate_ratings(c.ratings))
    if raise_on_failure:
        q.raise_on_failures(failures, lazy=lazy)
    return failures


def validate_raw_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All raw-input failures, with clean and quarantine tables written aside."""
    return check_raw_inputs(spark, data_dir, fresh_location(spark, "raw-checks"), raise_on_failure=False)


def stage_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures of every validation stage of a training run, raw dumps to features.

    A column that the dumps lack, or have with another type, fails once in every
    stage that declares it; later stages then go on with nulls in its place.
    """
    raw = {
        name: spark.read.parquet(dumps.table_path(data_dir, name)) for name in ("title_basics", "title_ratings")
    }
    basics_faults = q.column_faults(raw["title_basics"].schema, schemas.BASICS_TEXT)
    ratings_faults = q.column_faults(raw["title_ratings"].schema, schemas.RATINGS)
    basics = dumps.coerce_basics(q.with_declared_columns(raw["title_basics"], schemas.BASICS_TEXT))
    ratings = dumps.coerce_ratings(q.with_declared_columns(raw["title_ratings"], schemas.RATINGS))
    c = Catalogue(spark, data_dir, merged=merge_ratings(basics, ratings))
    both = ratings_faults | basics_faults
    stages = [
        ("basics", q.validate_basics(basics), basics_faults),
        ("ratings", q.validate_ratings(ratings), ratings_faults),
        ("merged", q.validate_merged(c.merged), both),
        ("filtered", q.validate_filtered(c.processed), both),
        ("features", features_failures(c), both),
    ]
    found = [q.without_faulty(failures, schema, faults) for schema, failures, faults in stages]
    return reduce(DataFrame.unionByName, found)


def validate_stages(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Which checks fail in any validation stage, how often, and on which titles first.

    All stages run in any case; with ``strict`` the job then ends in a
    ``ContractError`` that names every failed check.
    """
    report = q.failure_report(stage_failures(spark, data_dir))
    if strict:
        rows = report.orderBy("schema", "column", "check").collect()
        if rows:
            raise q.ContractError(rows)
    return report


def smoke_checks(c: Catalogue, index: DataFrame | None = None) -> DataFrame:
    """Index smoke test rows (check, passed, blocking) with the overall verdict.

    The probe is the first probe title (by id) that resolves by title alone;
    its seed is answered with the same neighbour engine as every request.
    """
    index = c.index if index is None else index
    keys = c.keys if index is c.index else title_keys(index)
    probes = c.probes().select("probe_id", "title", F.lit(None).cast("string").alias("tconst"))
    resolved = resolve_seeds(probes, index, keys, "probe_id").where(F.col("seed_tconst").isNotNull())
    first = resolved.orderBy("probe_id").select("seed_tconst").limit(1).collect()
    stats = index.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.max(F.exists("features", lambda x: F.isnan(x)).cast("int")), F.lit(0)).alias("nan"),
    ).first()
    n_answers = 0
    if first:
        seed = index.where(F.col("tconst") == F.lit(first[0]["seed_tconst"])).select(
            F.col("tconst").alias("seed_tconst"), "features", "norm"
        )
        n_answers = top_k_neighbours(seed, index, SMOKE_TOP_K, n_seeds=1, n_index=stats["n"]).count()
    probe_found = bool(first)
    rows = [
        ("probe_found", probe_found, True),
        ("recommendation_test", probe_found and n_answers == SMOKE_TOP_K, False),
        ("no_nan_features", stats["nan"] == 0, True),
        ("sufficient_titles", stats["n"] > SMOKE_MIN_TITLES, False),
    ]
    overall = all(passed for _, passed, blocking in rows if blocking)
    rows.append(("overall", overall, True))
    return c.spark.createDataFrame(rows, "check STRING, passed BOOLEAN, blocking BOOLEAN")


def validate_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoke test of the built index with its overall verdict."""
    return smoke_checks(Catalogue(spark, data_dir))


def request_rules(log: DataFrame) -> DataFrame:
    """Service request rules and defaults for logged recommend and search requests."""
    reqs = log.where(F.col("endpoint").isin("/recommend", "/search")).dropDuplicates(["request_id"])
    is_rec = F.col("endpoint") == "/recommend"
    top_k = F.when(is_rec, F.coalesce(F.col("top_k"), F.lit(rec.DEFAULT_TOP_K)))
    limit = F.when(~is_rec, F.coalesce(F.col("search_limit"), F.lit(20)))
    t_len, q_len = F.length("title"), F.length("q")
    rec_ok = F.col("title").isNotNull() & t_len.between(1, rec.MAX_TITLE_CHARS) & top_k.between(1, rec.MAX_TOP_K)
    search_ok = F.col("q").isNotNull() & q_len.between(1, 200) & limit.between(1, 100)
    valid = F.coalesce(F.when(is_rec, rec_ok).otherwise(search_ok), F.lit(False))
    return reqs.select(
        "request_id", "endpoint", top_k.cast("int").alias("top_k"), limit.cast("int").alias("search_limit"),
        valid.alias("valid"),
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service request rules and defaults applied to every logged recommend and search."""
    return request_rules(Catalogue(spark, data_dir).table("request_log"))


# SQL statement of the same result, for checking the job against DuckDB.

REQUEST_RULES_SQL = """WITH r AS (
  SELECT DISTINCT ON (request_id) * FROM request_log WHERE endpoint IN ('/recommend', '/search'))
SELECT request_id, endpoint,
       CASE WHEN endpoint = '/recommend' THEN COALESCE(top_k, 10) END AS top_k,
       CASE WHEN endpoint = '/search' THEN COALESCE(search_limit, 20) END AS search_limit,
       COALESCE(CASE WHEN endpoint = '/recommend'
                     THEN title IS NOT NULL AND length(title) BETWEEN 1 AND 500 AND COALESCE(top_k, 10) BETWEEN 1 AND 50
                     ELSE q IS NOT NULL AND length(q) BETWEEN 1 AND 200 AND COALESCE(search_limit, 20) BETWEEN 1 AND 100
                END, false) AS valid
FROM r"""


def _failures_sql(schema: str, source: str, checks: list[tuple[str, str, str, str]]) -> str:
    """UNION ALL of one SELECT per (column, check, violation predicate, value text)."""
    parts = [
        f"SELECT '{schema}' AS schema, '{col}' AS \"column\", '{check}' AS \"check\", "
        f"CAST(tconst AS VARCHAR) AS key, COALESCE({text}, 'null') AS failure_case FROM {source} WHERE {bad}"
        for col, check, bad, text in checks
    ]
    return "\nUNION ALL\n".join(parts)


_BASICS_CHECKS = [
    ("tconst", "not_null", "tconst IS NULL", "NULL"),
    ("tconst", "id_prefix", "tconst IS NOT NULL AND NOT starts_with(tconst, 'tt')", "tconst"),
    ("titleType", "not_null", "titleType IS NULL", "NULL"),
    ("primaryTitle", "not_null", "primaryTitle IS NULL", "NULL"),
    ("isAdult", "in_set", "isAdult NOT IN (0, 1)", "CAST(isAdult AS VARCHAR)"),
    ("startYear", "in_range", "startYear < 1800 OR startYear > 2100", "CAST(startYear AS VARCHAR)"),
    ("endYear", "in_range", "endYear < 1800 OR endYear > 2100", "CAST(endYear AS VARCHAR)"),
    ("runtimeMinutes", "greater_than", "runtimeMinutes <= 0", "CAST(runtimeMinutes AS VARCHAR)"),
]

_RATINGS_CHECKS = [
    ("tconst", "not_null", "tconst IS NULL", "NULL"),
    ("tconst", "id_prefix", "tconst IS NOT NULL AND NOT starts_with(tconst, 'tt')", "tconst"),
    ("averageRating", "not_null", "averageRating IS NULL", "NULL"),
    ("averageRating", "in_range", "averageRating < 0 OR averageRating > 10", "CAST(averageRating AS VARCHAR)"),
    ("numVotes", "not_null", "numVotes IS NULL", "NULL"),
    ("numVotes", "greater_than", "numVotes <= 0", "CAST(numVotes AS VARCHAR)"),
]

BASICS_FAILURES_SQL = f"WITH {TYPED_BASICS_CTE}\n" + _failures_sql("basics", "typed_basics", _BASICS_CHECKS)

RATINGS_FAILURES_SQL = f"WITH {TYPED_RATINGS_CTE}\n" + _failures_sql("ratings", "typed_ratings", _RATINGS_CHECKS)
