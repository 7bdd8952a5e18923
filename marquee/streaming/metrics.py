"""Continuously maintained service metrics from the request log stream.

* Per-minute request rates: tumbling windows with a watermark on completion
  time that trails by more than the log's worst lateness (four hours), so no
  late row is dropped and window state is still released eventually.  Updates
  are emitted as windows change; the latest emission per window is final.
* The dashboard: outcomes, errors and histograms per five-minute window, each by
  a stream of its own with the operator that the batch job uses.
* Health-check totals: a running aggregate per instance, re-emitted in full
  every micro-batch.

Each micro-batch is written to its own folder with overwrite, so replays after
a restart are idempotent; progress lives in the checkpoint folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.operators import monitoring as mon
from marquee.session import apply_sql_defaults, fresh_location
from marquee.sources import dumps

LATENESS = "5 hours"
DEDUP_DELAY = "1 hour"


def _start(stream: DataFrame, mode: str, output: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    writer = stream.writeStream.outputMode(mode).foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _counted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log's requests as they arrive, each once, with a watermark on completion time."""
    log = dumps.stream_table(spark, data_dir, "request_log")
    return (
        log.where(F.col("endpoint") != "/metrics")
        .withWatermark("ts", LATENESS)
        .dropDuplicatesWithinWatermark(["request_id"])
    )


def run_request_rate(
    spark: SparkSession, data_dir: str, output: str, checkpoint: str, seconds: int = 60, available_now: bool = True
) -> StreamingQuery:
    """Start the per-minute request-rate stream writing window updates to ``output``."""
    counted = _counted(spark, data_dir)
    return _start(mon.request_rate(counted, seconds), "update", output, checkpoint, available_now)


def latest_rows(spark: SparkSession, output: str, *keys: str) -> DataFrame:
    """The row of each key that a stream has written last."""
    newest = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    ranked = spark.read.parquet(output).withColumn("_n", F.row_number().over(newest))
    return ranked.where(F.col("_n") == 1).drop("_n", "batch_id", "batch")


def final_rates(spark: SparkSession, output: str) -> DataFrame:
    """The latest emitted value of every (window, endpoint, status) key."""
    rows = latest_rows(spark, output, "window_start", "endpoint", "status_code")
    return rows.select("window_start", "endpoint", "status_code", "count", "rate")


def run_dashboard(
    spark: SparkSession, data_dir: str, output: str, checkpoint: str, seconds: int = 300, available_now: bool = True
) -> list[StreamingQuery]:
    """Start the dashboard's streams, each writing window updates to its folder of ``output``."""
    tables = {
        "outcomes": lambda requests: mon.outcome_rate(requests, seconds),
        "errors": lambda requests: mon.error_rate(requests, seconds),
        "buckets": lambda requests: mon.bucket_counts(mon.observations(requests, seconds), mon.HISTOGRAM_BOUNDS),
    }
    return [
        _start(table(_counted(spark, data_dir)), "update", f"{output}/{name}", f"{checkpoint}/{name}", available_now)
        for name, table in tables.items()
    ]


def dashboard(spark: SparkSession, output: str, seconds: int = 300) -> DataFrame:
    """(panel, window_start, series, point, value): every panel from what the streams wrote last."""
    outcomes = latest_rows(spark, f"{output}/outcomes", "window_start", "endpoint", "outcome")
    errors = latest_rows(spark, f"{output}/errors", "window_start", "endpoint")
    buckets = latest_rows(spark, f"{output}/buckets", "window_start", "metric")
    requests = errors.groupBy("window_start").agg((F.sum("requests") / float(seconds)).alias("rate"))
    counts = buckets.select("metric", "window_start", F.inline("buckets"))
    quantiles = mon.quantiles_of(buckets, mon.DASHBOARD_QUANTILES)

    def panel(name: str, rows: DataFrame, series, value: str, point=None) -> DataFrame:
        return rows.select(
            F.lit(name).alias("panel"),
            "window_start",
            series.alias("series"),
            (F.lit(None) if point is None else F.col(point)).cast("double").alias("point"),
            F.col(value).cast("double").alias("value"),
        )

    panels = [
        panel("request_rate", requests, F.lit("all"), "rate"),
        panel("outcome_rate", outcomes, F.concat_ws(" ", "endpoint", "outcome"), "rate"),
        panel("errors_per_s", errors, F.col("endpoint"), "errors_per_s"),
        panel("error_share", errors, F.col("endpoint"), "error_share"),
        panel("bucket_count", counts, F.col("metric"), "count", "le"),
        panel("quantile", quantiles, F.col("metric"), "value", "q"),
    ]
    return reduce(DataFrame.union, panels)


def run_service_totals(
    spark: SparkSession, data_dir: str, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the running health-total stream writing the full table every micro-batch."""
    log = dumps.stream_table(spark, data_dir, "request_log")
    counted = (
        log.where(F.col("endpoint") != "/metrics")
        .withWatermark("logged_at", DEDUP_DELAY)
        .dropDuplicatesWithinWatermark(["request_id"])
    )
    return _start(mon.service_totals(counted), "complete", output, checkpoint, available_now)


def latest_totals(spark: SparkSession, output: str) -> DataFrame:
    """The most recent full table of totals."""
    rows = spark.read.parquet(output)
    last = rows.agg(F.max("batch_id")).first()[0]
    return rows.where(F.col("batch_id") == F.lit(last)).select("instance", "request_count", "avg_latency_ms")


def request_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rate stream over the whole log once and return each window's final value."""
    apply_sql_defaults(spark)
    run = fresh_location(spark, "request-rate-stream")
    run_request_rate(spark, data_dir, f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return final_rates(spark, f"{run}/out")


def service_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the totals stream over the whole log once and return the latest table."""
    apply_sql_defaults(spark)
    run = fresh_location(spark, "service-totals-stream")
    run_service_totals(spark, data_dir, f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return latest_totals(spark, f"{run}/out")


def live_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dashboard's streams over the whole log once and return every panel's final values."""
    apply_sql_defaults(spark)
    run = fresh_location(spark, "dashboard")
    for query in run_dashboard(spark, data_dir, f"{run}/out", f"{run}/checkpoint"):
        query.awaitTermination()
    return dashboard(spark, f"{run}/out")
