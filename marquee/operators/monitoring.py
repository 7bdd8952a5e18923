"""Service metrics from the request log: rates, histograms, quantiles, gauges.

All windows are tumbling and aligned to the UTC epoch on the completion time
``ts``.  Counting is exact per window (no scraping interval), and windows
without events produce no row.  The windowed aggregations accept batch or
streaming frames; state per window is a few counters per label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Fixed upper bounds of the service's histograms, per observed metric.
HISTOGRAM_BOUNDS = {
    "request_latency": (0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0, 10.0),
    "recommend_latency": (0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5),
    "top_k": (3.0, 5.0, 10.0, 15.0, 20.0, 25.0, 30.0, 40.0, 50.0),
    "search_results": (0.0, 1.0, 5.0, 10.0, 15.0, 20.0, 50.0, 100.0),
}
SIMILARITY_BOUNDS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 1.0)

# Dashboard percentiles per metric.
DASHBOARD_QUANTILES = {
    "request_latency": (0.5, 0.95, 0.99),
    "recommend_latency": (0.5, 0.95, 0.99),
    "top_k": (0.5, 0.95),
    "search_results": (0.5, 0.95),
}

INF = float("inf")
HANDLER_ENDPOINTS = ("/recommend", "/search")


def counted_requests(log: DataFrame) -> DataFrame:
    """Requests the service counts: everything but scrapes, each request once."""
    return log.where(F.col("endpoint") != "/metrics").dropDuplicates(["request_id"])


def window_start(ts: str | Column, seconds: int) -> Column:
    """Start of the tumbling window holding ``ts``, aligned to the UTC epoch.

    Plain arithmetic on epoch microseconds keeps the projection inside
    whole-stage code generation.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    us = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(c) / F.lit(us)).cast("bigint") * F.lit(us))


def by_window(requests: DataFrame, seconds: int) -> Column:
    """Column ``window_start`` to group requests by their completion time.

    Only a whole ``window`` carries the watermark to a stream's state store, which
    then drops windows that no late row can reach any more.  ``starts_only`` turns
    it into its start once the rows are grouped.
    """
    window = F.window("ts", f"{seconds} seconds") if requests.isStreaming else window_start("ts", seconds)
    return window.alias("window_start")


def starts_only(grouped: DataFrame) -> DataFrame:
    """``window_start`` as a timestamp, also where a stream was grouped by whole windows."""
    return grouped.withColumn("window_start", F.col("window_start.start")) if grouped.isStreaming else grouped


def request_rate(requests: DataFrame, seconds: int = 60) -> DataFrame:
    """Requests per second by endpoint and status code per tumbling window."""
    grouped = requests.groupBy(by_window(requests, seconds), "endpoint", "status_code").agg(
        F.count(F.lit(1)).alias("count")
    )
    return starts_only(grouped).select(
        "window_start", "endpoint", "status_code", "count", (F.col("count") / F.lit(float(seconds))).alias("rate")
    )


def outcome(endpoint: Column, status: Column) -> Column:
    """Recommend: success / not_found / error; search: success / error."""
    rec = endpoint == "/recommend"
    srch = endpoint == "/search"
    return (
        F.when(rec & (status == 200), "success")
        .when(rec & (status == 404), "not_found")
        .when(rec & (status == 500), "error")
        .when(srch & (status == 200), "success")
        .when(srch & (status == 500), "error")
    )


def outcome_rate(requests: DataFrame, seconds: int = 300) -> DataFrame:
    """Recommend (success, not_found, error) and search (success, error) outcomes per second per window."""
    o = outcome(F.col("endpoint"), F.col("status_code"))
    grouped = (
        requests.withColumn("outcome", o)
        .where(F.col("outcome").isNotNull())
        .groupBy(by_window(requests, seconds), "endpoint", "outcome")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return starts_only(grouped).withColumn("rate", F.col("count") / F.lit(float(seconds)))


def error_rate(requests: DataFrame, seconds: int = 300) -> DataFrame:
    """Handler errors (404/500 on recommend and search) per second and as a share of requests, per window and endpoint."""
    is_err = F.col("endpoint").isin(*HANDLER_ENDPOINTS) & F.col("status_code").isin(404, 500)
    grouped = requests.groupBy(by_window(requests, seconds), "endpoint").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(is_err).alias("errors")
    )
    return starts_only(grouped).select(
        "window_start",
        "endpoint",
        "requests",
        "errors",
        (F.col("errors") / F.lit(float(seconds))).alias("errors_per_s"),
        F.coalesce(F.try_divide(F.col("errors").cast("double"), F.col("requests")), F.lit(0.0)).alias("error_share"),
    )


def observations(requests: DataFrame, seconds: int = 300) -> DataFrame:
    """(metric, window_start, v) for every observed value of the four histograms.

    One pass over the requests: each row emits the observations it carries.
    """
    ep, st = F.col("endpoint"), F.col("status_code")

    def obs(metric: str, value: Column) -> Column:
        return F.struct(F.lit(metric).alias("metric"), value.cast("double").alias("v"))

    items = F.array(
        obs("request_latency", F.col("latency_s")),
        F.when((ep == "/recommend") & (st == 200), obs("recommend_latency", F.col("compute_s"))),
        F.when((ep == "/recommend") & st.isin(200, 404, 500), obs("top_k", F.coalesce(F.col("top_k"), F.lit(10)))),
        F.when((ep == "/search") & (st == 200), obs("search_results", F.col("n_results"))),
    )
    return (
        requests.select(by_window(requests, seconds), F.explode(F.array_compact(items)).alias("o"))
        .select(F.col("o.metric").alias("metric"), "window_start", F.col("o.v").alias("v"))
        .where(F.col("v").isNotNull())
    )


def _bucket_index(metric_bounds: dict[str, tuple[float, ...]]) -> Column:
    """Index of the first bound >= v for the row's metric (+Inf is the last)."""
    expr = None
    for metric, bounds in metric_bounds.items():
        idx = F.lit(len(bounds))
        for i in reversed(range(len(bounds))):
            idx = F.when(F.col("v") <= F.lit(bounds[i]), F.lit(i)).otherwise(idx)
        cond = F.col("metric") == metric
        expr = F.when(cond, idx) if expr is None else expr.when(cond, idx)
    return expr


def bucket_counts(obs: DataFrame, metric_bounds: dict[str, tuple[float, ...]]) -> DataFrame:
    """(metric, window_start, buckets) with an array of (le, count), count = observations <= le.

    One aggregation with a counter per bound, so that a stream keeps one row of
    state per metric and window.
    """
    longest = max(map(len, metric_bounds.values())) + 1
    counters = [F.count_if(F.col("_bucket") <= i).alias(f"_n{i}") for i in range(longest)]
    counted = obs.withColumn("_bucket", _bucket_index(metric_bounds)).groupBy("metric", "window_start").agg(*counters)
    buckets = None
    for metric, bounds in metric_bounds.items():
        own = F.array(
            *[F.struct(F.lit(float(b)).alias("le"), F.col(f"_n{i}").alias("count")) for i, b in enumerate((*bounds, INF))]
        )
        buckets = F.when(F.col("metric") == metric, own) if buckets is None else buckets.when(F.col("metric") == metric, own)
    return starts_only(counted).select("metric", "window_start", buckets.alias("buckets"))


def cumulative_buckets(obs: DataFrame, metric_bounds: dict[str, tuple[float, ...]]) -> DataFrame:
    """(metric, window_start, le, count) with count = observations <= le."""
    return bucket_counts(obs, metric_bounds).select("metric", "window_start", F.inline("buckets"))


def bucket_histogram(requests: DataFrame, seconds: int = 300) -> DataFrame:
    """Cumulative fixed-bound histograms of latency, top_k and search result counts per window."""
    return cumulative_buckets(observations(requests, seconds), HISTOGRAM_BOUNDS)


def interpolated_quantiles(buckets: DataFrame, quantiles: dict[str, tuple[float, ...]]) -> DataFrame:
    """Percentiles per (metric, window) interpolated inside (metric, window_start, le, count) rows."""
    per_window = buckets.groupBy("metric", "window_start").agg(
        F.array_sort(F.collect_list(F.struct("le", "count"))).alias("buckets")
    )
    return quantiles_of(per_window, quantiles)


def quantiles_of(counted: DataFrame, quantiles: dict[str, tuple[float, ...]]) -> DataFrame:
    """(metric, window_start, q, value) from the rows of ``bucket_counts``.

    The first bucket whose cumulative count reaches q * total is taken and the
    value interpolated linearly between its bound and the previous one (0 and
    0 before the first).  A first bucket with bound <= 0 gives its bound; the
    +Inf bucket gives the highest finite bound.  Every step looks at one row, so
    streams can take it too.
    """
    of_metric = F.create_map(*[x for m, qs in quantiles.items() for x in (F.lit(m), F.array(*map(F.lit, qs)))])
    # Each array lookup becomes its own column, computed once per row.
    x = counted.where(F.element_at("buckets", -1)["count"] > 0).select(
        "metric", "window_start", "buckets", F.explode(of_metric[F.col("metric")]).alias("q")
    )
    x = x.withColumn("r", F.col("q") * F.element_at("buckets", -1)["count"])
    x = x.withColumn("before", F.filter("buckets", lambda b: b["count"] < F.col("r")))
    x = x.withColumn("at", F.element_at("buckets", F.size("before") + 1))
    x = x.withColumn("previous", F.try_element_at("before", F.lit(-1)))
    upper, lower = F.col("at")["le"], F.coalesce(F.col("previous")["le"], F.lit(0.0))
    below = F.coalesce(F.col("previous")["count"], F.lit(0)).cast("double")
    value = (
        F.when(upper == F.lit(INF), F.try_element_at("buckets", F.lit(-2))["le"])
        .when((F.size("before") == 0) & (upper <= 0), upper)
        .otherwise(lower + (upper - lower) * (F.col("r") - below) / (F.col("at")["count"].cast("double") - below))
    )
    return x.select("metric", "window_start", "q", value.alias("value"))


def bucket_quantiles(requests: DataFrame, seconds: int = 300) -> DataFrame:
    """Dashboard percentiles interpolated from the cumulative bucket histograms."""
    return quantiles_of(bucket_counts(observations(requests, seconds), HISTOGRAM_BOUNDS), DASHBOARD_QUANTILES)


_MINUTE_US = 60_000_000


def in_flight(requests: DataFrame) -> DataFrame:
    """Requests in flight per instance at every whole UTC minute of its span.

    A request is in flight on [ts - latency_s, ts).  Each request adds +1 at
    the first minute at or after its start and -1 at the first minute at or
    after its end; per-minute deltas are summed with map-side combining and
    only the per-minute counters (not the requests) are accumulated in order.
    """
    r = requests.where(F.col("latency_s").isNotNull())
    end_us = F.unix_micros("ts").cast("double")
    start_us = end_us - F.col("latency_s") * F.lit(1e6)

    def ceil_minute(us: Column) -> Column:
        return (F.ceil(us / F.lit(float(_MINUTE_US))) * F.lit(_MINUTE_US)).cast("bigint")

    def floor_minute(us: Column) -> Column:
        return (F.floor(us / F.lit(float(_MINUTE_US))) * F.lit(_MINUTE_US)).cast("bigint")

    events = r.select(
        "instance",
        F.explode(
            F.array(
                F.struct(ceil_minute(start_us).alias("m"), F.lit(1).alias("d")),
                F.struct(ceil_minute(end_us).alias("m"), F.lit(-1).alias("d")),
            )
        ).alias("e"),
    ).select("instance", F.col("e.m").alias("m"), F.col("e.d").alias("d"))
    deltas = events.groupBy("instance", "m").agg(F.sum("d").alias("d"))
    span = r.groupBy("instance").agg(
        F.min(floor_minute(start_us)).alias("lo"), F.max(floor_minute(end_us)).alias("hi")
    )
    minutes = span.select(
        "instance", F.explode(F.sequence("lo", "hi", F.lit(_MINUTE_US).cast("bigint"))).alias("m")
    )
    # Deltas before the first grid minute cannot exist (the grid starts at the
    # earliest start's minute), so a running sum over the grid is complete
    # once the deltas at and before each minute are merged in.
    merged = minutes.join(deltas, on=["instance", "m"], how="full")
    w = Window.partitionBy("instance").orderBy("m").rowsBetween(Window.unboundedPreceding, 0)
    running = merged.select(
        "instance", "m", F.sum(F.coalesce(F.col("d"), F.lit(0))).over(w).alias("n")
    )
    return running.join(minutes, on=["instance", "m"], how="inner").select(
        "instance", F.timestamp_micros("m").alias("t"), F.col("n").cast("bigint").alias("in_flight")
    )


def service_totals(requests: DataFrame) -> DataFrame:
    """Per instance: counted requests and mean latency in ms (0 without latency)."""
    return requests.groupBy("instance").agg(
        F.count(F.lit(1)).alias("request_count"),
        F.round(F.coalesce(F.avg("latency_s") * 1000.0, F.lit(0.0)), 2).alias("avg_latency_ms"),
    )


def latest_gauges(loads: DataFrame, now) -> DataFrame:
    """Latest reading of each gauge per instance at ``now``, plus uptime."""
    now_ts = F.lit(now).cast("timestamp")
    rows = loads.where((F.col("ts") <= now_ts) & F.col("value").isNotNull())
    latest = rows.groupBy("instance", "metric").agg(F.max(F.struct("ts", "value")).alias("x")).select(
        "instance", "metric", F.col("x.value").alias("value"), F.col("x.ts").alias("ts")
    )
    uptime = latest.where(F.col("metric") == "started_at").select(
        "instance",
        F.lit("uptime_seconds").alias("metric"),
        (F.unix_micros(now_ts).cast("double") / 1e6 - F.col("value")).alias("value"),
        now_ts.alias("ts"),
    )
    return latest.unionByName(uptime)
