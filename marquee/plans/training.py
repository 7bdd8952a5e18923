"""The training job: merged catalogue -> index, saved state, smoke test and reports.

Steps, in order: check the merged catalogue (warn, or fail when strict);
filter and fit; check the feature-engineered catalogue (warn, or fail when
strict); write the index, vocabulary, scaler ranges and display metadata;
smoke-test the written index (the verdict); write the report tables, the
statistic blocks and the run manifest as JSON.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import profile as prof
from marquee.operators import quality as q
from marquee.operators import recommend as rec
from marquee.operators.catalogue import DEFAULT_TITLE_TYPES, merge_ratings
from marquee.plans import profile
from marquee.plans.catalogue import write_merged
from marquee.plans.context import TRAINING_MIN_VOTES, Catalogue
from marquee.plans.profile import NUMERIC_COLUMNS, SCATTER_SAMPLE, TOP_COLUMNS, sample_titles
from marquee.plans.quality import features_failures, smoke_checks
from marquee.session import fresh_location, work_root
from marquee.sources import dumps, store

log = logging.getLogger(__name__)

VERSION = "1"


@dataclass
class TrainingRun:
    index: DataFrame
    checks: DataFrame
    passed: bool
    location: str
    manifest: dict


def metrics(c: Catalogue, checks: DataFrame | None = None, similarity: DataFrame | None = None) -> DataFrame:
    """Named scalar metrics of a training run as (metric, value) rows.

    Each block is one small aggregation; only the resulting scalars reach the
    driver.  Null or NaN metrics are left out.
    """
    values: dict[str, float | None] = {}
    n_raw = c.merged.count()
    p = c.processed
    base = p.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("averageRating").alias("avg_rating"),
        F.stddev_samp("averageRating").alias("std_rating"),
        F.median("numVotes").alias("median_votes"),
        F.avg("numVotes").alias("mean_votes"),
        F.max("numVotes").alias("max_votes"),
        F.min("startYear").alias("year_min"),
        F.max("startYear").alias("year_max"),
        F.avg("startYear").alias("year_mean"),
        F.avg("runtimeMinutes").alias("runtime_mean"),
        F.median("runtimeMinutes").alias("runtime_median"),
    ).first()
    n = base["n"]
    values["n_raw_titles"] = n_raw
    values["n_titles"] = n
    values["filter_ratio_pct"] = round(100.0 * n / n_raw, 2) if n_raw else None
    values["n_features"] = c.fitted.width
    values["n_genres"] = len(c.fitted.labels)
    values["avg_rating"] = _round(base["avg_rating"], 4)
    values["std_rating"] = _round(base["std_rating"], 4)
    values["median_votes"] = base["median_votes"]
    values["mean_votes"] = base["mean_votes"]
    values["max_votes"] = base["max_votes"]
    values["feature_matrix_density_pct"] = prof.matrix_health(c.index).first()["density_pct"]
    checks = checks if checks is not None else smoke_checks(c)
    for row in checks.collect():
        name = "validation_passed" if row["check"] == "overall" else f"validation.{row['check']}"
        values[name] = 1.0 if row["passed"] else 0.0
    values["year_min"] = _trunc(base["year_min"])
    values["year_max"] = _trunc(base["year_max"])
    values["year_mean"] = _round(base["year_mean"], 1)
    values["runtime_mean"] = _round(base["runtime_mean"], 1)
    values["runtime_median"] = _round(base["runtime_median"], 1)
    sim = (similarity if similarity is not None else profile.pair_stats(*profile.pair_scores(c))).first().asDict()
    for key, value in sim.items():
        values[f"similarity.{key}"] = value
    rows = [
        (k, float(v))
        for k, v in values.items()
        if v is not None and not (isinstance(v, float) and math.isnan(v))
    ]
    return c.spark.createDataFrame(rows, "metric STRING, value DOUBLE")


def _round(v, places):
    return None if v is None else round(float(v), places)


def _trunc(v):
    return None if v is None else float(math.trunc(v))


def report_tables(c: Catalogue, pairs: DataFrame, similarity: DataFrame) -> dict:
    """Builders of every report table and statistic block of a run.

    Each value is a zero-argument function, so tables whose construction needs
    a small action of its own (histogram ranges, sample answers) can be built
    concurrently with the others.  ``pairs`` are the scores of sampled titles,
    ``similarity`` their statistics.
    """
    p, idx, names = c.processed, c.index, c.fitted.feature_names

    def samples():
        probes = c.probes().select("probe_id", "title", "tconst", F.lit(5).alias("top_k"))
        ans = rec.answer_requests(probes, idx, c.keys, "probe_id", max_k=5).where(F.col("error").isNull())
        return ans.select(
            "probe_id", "query", "rank", F.col("title").alias("recommended"),
            F.col("similarity_score").alias("similarity"), "tconst",
        )

    def votes_vs_rating():
        return sample_titles(c, SCATTER_SAMPLE).select(
            "tconst", F.log10(F.col("numVotes").cast("double")).alias("log_votes"),
            F.col("averageRating").alias("rating"),
        )

    return {
        "top_rated": lambda: prof.top_by(p, "averageRating", 50, TOP_COLUMNS),
        "top_voted": lambda: prof.top_by(p, "numVotes", 50, TOP_COLUMNS),
        "genre_distribution": lambda: prof.genre_distribution(p),
        "type_distribution": lambda: prof.type_distribution(p),
        "decade_distribution": lambda: prof.decade_distribution(p),
        "sample_recommendations": samples,
        "dataset_head": lambda: p.orderBy("tconst").limit(5000),
        "votes_vs_rating": votes_vs_rating,
        "rating_stats": lambda: prof.rating_stats(p),
        "vote_stats": lambda: prof.vote_stats(p),
        "year_stats": lambda: prof.year_stats(p),
        "runtime_stats": lambda: prof.runtime_stats(p),
        "genre_summary": lambda: prof.genre_summary(p),
        "feature_stats": lambda: prof.feature_stats(idx, names),
        "matrix_health": lambda: prof.matrix_health(idx),
        "correlation_matrix": lambda: prof.correlations(idx, names, 8, upper_only=False),
        "feature_correlations": lambda: profile.named_correlations(c),
        "similarity_stats": lambda: similarity,
        "similarity_histogram": lambda: profile.pair_bins(pairs),
        "describe_numeric": lambda: prof.describe_numeric(c.merged, NUMERIC_COLUMNS),
        "rating_histogram": lambda: profile.rating_bins(p),
        "runtime_histogram": lambda: profile.runtime_bins(p),
        "vote_histogram": lambda: profile.vote_bins(p),
    }


def write_reports(c: Catalogue, location: str, checks: DataFrame, config: dict) -> dict:
    """Write report tables and the run manifest under ``location``."""
    pairs, size = profile.pair_scores(c)
    work_root(c.spark)
    pairs = pairs.checkpoint()
    block = profile.pair_stats(pairs, size)
    # One row: keep it as a literal table so both reports reuse it.
    similarity = c.spark.createDataFrame([block.first()], block.schema)
    tables = report_tables(c, pairs, similarity)
    tables["run_metrics"] = lambda: metrics(c, checks, similarity)
    tables["validation_checks"] = checks
    paths = store.write_report_tables(tables, f"{location}/reports")
    manifest = {
        "version": VERSION,
        "written_at": datetime.now(timezone.utc).isoformat(),
        "n_titles": c.index.count(),
        "feature_names": c.fitted.feature_names,
        "reports": paths,
        "config": config,
    }
    store.write_manifest(c.spark, f"{location}/reports/manifest", manifest)
    return manifest


def train(
    spark: SparkSession,
    data_dir: str,
    location: str,
    min_votes: int = 500,
    min_year: int = 1970,
    strict: bool = False,
    reports: bool = True,
    title_types: Sequence[str] = DEFAULT_TITLE_TYPES,
    merged: DataFrame | None = None,
    dump: str = "",
) -> TrainingRun:
    """Run the whole training job, writing everything under ``location``.

    ``merged`` is the table that ingest wrote; without it the dumps in
    ``data_dir`` are joined and written once, and every step reads that table.
    ``dump`` is the ending of those dumps' names.
    """
    if merged is None:
        Catalogue(spark, data_dir, dump=dump).merged.write.mode("overwrite").parquet(f"{location}/catalogue")
        merged = spark.read.parquet(f"{location}/catalogue")
    c = Catalogue(spark, data_dir, min_votes=min_votes, min_year=min_year, title_types=title_types, merged=merged)
    config = {"min_votes": min_votes, "min_year": min_year, "title_types": list(c.title_types), "strict": strict}
    # Independent jobs are submitted from a few threads so their small stages
    # share the cluster instead of queueing one behind another.
    with ThreadPoolExecutor(max_workers=2) as pool:
        reports_of = pool.map(lambda f: q.failure_report(f).collect(), [q.validate_merged(c.merged), features_failures(c)])
        failed = [row for rows in reports_of for row in rows]
    for row in failed:
        log.warning("%s", q.failure_line(row))
    if strict and failed:
        raise q.ContractError(failed)
    with ThreadPoolExecutor(max_workers=2) as pool:
        wrote = [
            pool.submit(store.save_index, spark, f"{location}/model", c.index, c.fitted, {"config": config}),
            pool.submit(store.save_metadata, c.metadata, f"{location}/model/metadata"),
        ]
        for done in wrote:
            done.result()
    saved = store.load_index(spark, f"{location}/model")
    checks = smoke_checks(c, saved.index)
    passed = bool(checks.where(F.col("check") == "overall").first()["passed"])
    manifest = write_reports(c, location, checks, config) if reports else {}
    if not passed:
        log.error("index smoke test failed; see %s/reports/validation_checks", location)
    return TrainingRun(saved.index, checks, passed, location, manifest)


def train_from_dumps(
    spark: SparkSession,
    basics: str,
    ratings: str,
    principals: str | None,
    data_dir: str,
    location: str,
    title_types: Sequence[str] = (*DEFAULT_TITLE_TYPES, "tvSpecial"),
    min_votes: int = TRAINING_MIN_VOTES,
    min_year: int = 1970,
    strict: bool = False,
) -> TrainingRun:
    """Ingest tab-separated dumps, plain or ``.gz``, and train from the written catalogue.

    The dumps are paths of files; a missing principals file leaves ``topCast``
    null, a missing basics or ratings file is an error.  ``data_dir`` holds the
    probe titles of the smoke test.
    """
    merged = merge_ratings(dumps.scan_basics_tsv(spark, basics), dumps.scan_ratings_tsv(spark, ratings))
    has_cast = principals is not None and dumps.path_exists(spark, principals)
    cast = dumps.scan_principals_tsv(spark, principals) if has_cast else None
    written, _ = write_merged(merged, cast, f"{location}/catalogue", strict)
    return train(spark, data_dir, location, min_votes, min_year, strict, title_types=title_types, merged=written)


def train_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train into a fresh folder of the work root; returns the written index."""
    run = train(spark, data_dir, fresh_location(spark, "training"))
    return run.index


def training_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every report of a training run; returns (report, path, rows) per file."""
    c = Catalogue(spark, data_dir)
    location = fresh_location(spark, "training-report")
    manifest = write_reports(c, location, smoke_checks(c), {"min_votes": c.min_votes, "min_year": c.min_year})
    rows = [(name, path, spark.read.json(path).count()) for name, path in manifest["reports"].items()]
    rows.append(("manifest", f"{location}/reports/manifest", 1))
    return spark.createDataFrame(rows, "report STRING, path STRING, n_rows BIGINT")


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named scalar metrics of a training run as (metric, value) rows."""
    return metrics(Catalogue(spark, data_dir))
