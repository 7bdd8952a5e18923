"""Monitoring jobs over the request log and the model-load log."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import monitoring as mon
from marquee.operators import recommend as rec
from marquee.plans.context import Catalogue

# Default moment for gauge readings: the end of the logged span.
DEFAULT_NOW = datetime(2026, 3, 30, tzinfo=timezone.utc)


def _counted(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.counted_requests(Catalogue(spark, data_dir).table("request_log"))


def request_rate(spark: SparkSession, data_dir: str, seconds: int = 60) -> DataFrame:
    """Requests per second by endpoint and status per one-minute window of the log."""
    return mon.request_rate(_counted(spark, data_dir), seconds)


def outcome_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend and search outcomes per second per five-minute window."""
    return mon.outcome_rate(_counted(spark, data_dir), 300)


def error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Handler errors per second and as a share of requests per five-minute window."""
    return mon.error_rate(_counted(spark, data_dir), 300)


def bucket_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative service histograms per five-minute window."""
    return mon.bucket_histogram(_counted(spark, data_dir), 300)


def bucket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard percentiles per five-minute window."""
    return mon.bucket_quantiles(_counted(spark, data_dir), 300)


def in_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests in flight per instance at every minute of its span."""
    return mon.in_flight(_counted(spark, data_dir))


def service_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health-check totals per instance: requests served and mean latency in ms."""
    return mon.service_totals(_counted(spark, data_dir))


def latest_gauges(spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Latest model-load gauge readings per instance at ``now``, with uptime."""
    return mon.latest_gauges(Catalogue(spark, data_dir).table("model_loads"), now)


def similarity_live_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative histogram of scores returned to successful recommend requests."""
    c = Catalogue(spark, data_dir)
    reqs = c.recommend_requests()
    answers = rec.answer_requests(reqs, c.index, c.keys, "request_id").where(F.col("rank").isNotNull())
    ok = reqs.where(F.col("status_code") == 200).select("request_id", "ts")
    obs = answers.join(ok, on="request_id", how="inner").select(
        F.lit("similarity").alias("metric"),
        mon.window_start("ts", 300).alias("window_start"),
        F.col("similarity_score").alias("v"),
    )
    hist = mon.cumulative_buckets(obs, {"similarity": mon.SIMILARITY_BOUNDS})
    return hist.select("window_start", "le", "count")


# SQL statements of the same results, for checking the jobs against DuckDB.

COUNTED_CTE = """counted AS (SELECT DISTINCT ON (request_id) * FROM request_log WHERE endpoint <> '/metrics')"""


def _window_sql(seconds: int) -> str:
    us = seconds * 1_000_000
    return f"make_timestamp(CAST(floor(epoch_us(ts) / {us}) * {us} AS BIGINT))"


MINUTE_RATES_SQL = f"""WITH {COUNTED_CTE}
SELECT {_window_sql(60)} AS window_start, endpoint, status_code, count(*) AS count, count(*) / 60.0 AS rate
FROM counted GROUP BY ALL"""

OUTCOME_RATES_SQL = f"""WITH {COUNTED_CTE},
o AS (SELECT ts, endpoint,
             CASE WHEN endpoint = '/recommend' AND status_code = 200 THEN 'success'
                  WHEN endpoint = '/recommend' AND status_code = 404 THEN 'not_found'
                  WHEN endpoint = '/recommend' AND status_code = 500 THEN 'error'
                  WHEN endpoint = '/search' AND status_code = 200 THEN 'success'
                  WHEN endpoint = '/search' AND status_code = 500 THEN 'error' END AS outcome
      FROM counted)
SELECT {_window_sql(300)} AS window_start, endpoint, outcome, count(*) AS count, count(*) / 300.0 AS rate
FROM o WHERE outcome IS NOT NULL GROUP BY ALL"""

ERROR_RATES_SQL = f"""WITH {COUNTED_CTE},
e AS (SELECT ts, endpoint,
             endpoint IN ('/recommend', '/search') AND status_code IN (404, 500) AS is_error
      FROM counted)
SELECT {_window_sql(300)} AS window_start, endpoint, count(*) AS requests,
       count(*) FILTER (WHERE is_error) AS errors,
       count(*) FILTER (WHERE is_error) / 300.0 AS errors_per_s,
       count(*) FILTER (WHERE is_error) / count(*) AS error_share
FROM e GROUP BY ALL"""

INSTANCE_TOTALS_SQL = f"""WITH {COUNTED_CTE}
SELECT instance, count(*) AS request_count, round(COALESCE(avg(latency_s) * 1000, 0), 2) AS avg_latency_ms
FROM counted GROUP BY instance"""

LATEST_GAUGES_SQL = """WITH l AS (
  SELECT * FROM model_loads WHERE epoch_us(ts) <= epoch_us(TIMESTAMPTZ '2026-03-30 00:00:00+00') AND value IS NOT NULL),
latest AS (
  SELECT instance, metric, value, make_timestamp(epoch_us(ts)) AS ts
  FROM (SELECT *, row_number() OVER (PARTITION BY instance, metric ORDER BY ts DESC, value DESC) AS rn FROM l)
  WHERE rn = 1)
SELECT * FROM latest
UNION ALL
SELECT instance, 'uptime_seconds', epoch(TIMESTAMPTZ '2026-03-30 00:00:00+00') - value,
       make_timestamp(epoch_us(TIMESTAMPTZ '2026-03-30 00:00:00+00'))
FROM latest WHERE metric = 'started_at'"""


def answer_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shadow check of a rebuilt index against the live service.

    For every logged successful recommend or search request that recorded its
    result count, compare that count with the number of rows the batch jobs
    answer for the same request.  A low share of consistent requests before a
    release means the new index would answer differently from the served one.
    """
    from marquee.operators import search as srch

    c = Catalogue(spark, data_dir)
    rec_counts = (
        rec.answer_requests(c.recommend_requests(), c.index, c.keys, "request_id")
        .groupBy("request_id")
        .agg(F.count("rank").alias("answered_results"))
    )
    search_counts = (
        srch.search(c.search_requests(), c.index, c.metadata)
        .groupBy("request_id")
        .agg(F.count(F.lit(1)).alias("answered_results"))
    )
    logged = (
        c.table("request_log")
        .where(F.col("endpoint").isin("/recommend", "/search") & (F.col("status_code") == 200))
        .where(F.col("n_results").isNotNull())
        .dropDuplicates(["request_id"])
        .select("request_id", "endpoint", F.col("n_results").alias("logged_results"))
    )
    answered = rec_counts.unionByName(search_counts)
    joined = logged.join(answered, on="request_id", how="left")
    got = F.coalesce(F.col("answered_results"), F.lit(0)).cast("bigint")
    return joined.select(
        "request_id",
        "endpoint",
        "logged_results",
        got.alias("answered_results"),
        (got == F.col("logged_results")).alias("consistent"),
    )
