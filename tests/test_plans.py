"""Plan shapes: partial top-k before shuffles, pushed-down scans, no per-row Python."""

from __future__ import annotations
from marquee.plans.context import Catalogue


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, small):
    c = Catalogue(spark, small)
    plan = c.recommend_requests()._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(endpoint), EqualTo(endpoint,/recommend)]" in plan
    read = plan[plan.index("ReadSchema: ") :].split("\n")[0]
    assert read.startswith("ReadSchema: struct<request_id:bigint,ts:timestamp,endpoint:string,status_code:int")
    for unused in ("logged_at", "latency_s", "compute_s", "search_limit", "n_results", "instance", "method"):
        assert unused not in read
