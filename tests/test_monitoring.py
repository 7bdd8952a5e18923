"""Request-log metrics against brute-force computations."""

from __future__ import annotations

import datetime as dt

from marquee.operators import monitoring as mon

T0 = dt.datetime(2026, 3, 2, 10, 0, 0, tzinfo=dt.timezone.utc)


def _log(spark, rows):
    # Made-up request-log rows for the test.
    return spark.createDataFrame(
        rows, "request_id BIGINT, instance STRING, ts TIMESTAMP, endpoint STRING, status_code INT, latency_s DOUBLE"
    )


def test_in_flight_matches_brute_force(spark):
    rows = [
        (1, "a", T0 + dt.timedelta(seconds=30), "/", 200, 45.0),
        (2, "a", T0 + dt.timedelta(minutes=2), "/", 200, 0.0),
        (3, "a", T0 + dt.timedelta(minutes=3, seconds=1), "/", 200, 121.0),
        (4, "b", T0 + dt.timedelta(minutes=1), "/", 200, 60.0),
        (5, "b", T0 + dt.timedelta(minutes=1), "/", 200, None),
    ]
    got = {(r["instance"], r["t"].replace(tzinfo=dt.timezone.utc)): r["in_flight"]
           for r in mon.in_flight(_log(spark, rows)).collect()}
    expected = {}
    for inst in ("a", "b"):
        reqs = [(ts - dt.timedelta(seconds=lat), ts) for _, i, ts, _, _, lat in rows if i == inst and lat is not None]
        lo = min(s for s, _ in reqs).replace(second=0, microsecond=0)
        hi = max(e for _, e in reqs).replace(second=0, microsecond=0)
        t = lo
        while t <= hi:
            expected[(inst, t)] = sum(1 for s, e in reqs if s <= t < e)
            t += dt.timedelta(minutes=1)
    assert got == expected


def test_quantile_interpolation(spark):
    buckets = spark.createDataFrame(
        [("m", T0, 1.0, 2), ("m", T0, 2.0, 6), ("m", T0, 4.0, 10), ("m", T0, float("inf"), 10),
         ("z", T0, 0.0, 5), ("z", T0, 1.0, 5), ("z", T0, float("inf"), 10)],
        "metric STRING, window_start TIMESTAMP, le DOUBLE, count BIGINT",
    )
    got = {(r["metric"], r["q"]): r["value"] for r in
           mon.interpolated_quantiles(buckets, {"m": (0.5, 0.95), "z": (0.5, 0.95)}).collect()}
    assert got[("m", 0.5)] == 1.0 + (2.0 - 1.0) * (5 - 2) / (6 - 2)
    assert abs(got[("m", 0.95)] - (2.0 + 2.0 * (9.5 - 6) / 4)) < 1e-12
    assert got[("z", 0.5)] == 0.0
    assert got[("z", 0.95)] == 1.0


def test_cumulative_buckets(spark):
    obs = spark.createDataFrame(
        [("m", T0, 0.5), ("m", T0, 1.0), ("m", T0, 3.0), ("m", T0, 99.0)], "metric STRING, window_start TIMESTAMP, v DOUBLE"
    )
    got = sorted((r["le"], r["count"]) for r in mon.cumulative_buckets(obs, {"m": (1.0, 2.0, 5.0)}).collect())
    assert got == [(1.0, 2), (2.0, 2), (5.0, 3), (float("inf"), 4)]


def test_which_requests_each_histogram_counts(spark):
    # Made-up request-log rows for the test.
    log = spark.createDataFrame(
        [(T0, "/recommend", 200, 0.1, 0.05, None, None), (T0, "/recommend", 404, 0.2, 0.07, 5, None),
         (T0, "/recommend", 422, 0.3, 0.01, 99, None), (T0, "/search", 200, 0.4, None, None, 7),
         (T0, "/search", 500, 0.5, None, None, 3), (T0, "/health", 200, None, None, None, None)],
        "ts TIMESTAMP, endpoint STRING, status_code INT, latency_s DOUBLE, compute_s DOUBLE, top_k INT, n_results INT",
    )
    assert sorted((r["metric"], r["v"]) for r in mon.observations(log).collect()) == [
        ("recommend_latency", 0.05), *(("request_latency", v) for v in (0.1, 0.2, 0.3, 0.4, 0.5)),
        ("search_results", 7.0), ("top_k", 5.0), ("top_k", 10.0),
    ]
