"""Persistence round trips, the TSV reader and streams against their batch jobs."""

from __future__ import annotations

import gzip
import os
import tempfile
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marquee.plans import monitoring
from marquee.plans.context import Catalogue
from marquee.session import fresh_location
from marquee.sources import dumps, store
from marquee.streaming import metrics as stream_metrics

from .helpers import assert_same_rows


def test_index_roundtrip_and_missing_location(spark, small):
    c = Catalogue(spark, small)
    location = fresh_location(spark, "test-index")
    store.save_index(spark, location, c.index, c.fitted)
    saved = store.load_index(spark, location)
    assert_same_rows(
        [(r["tconst"], r["title"], r["title_key"], tuple(r["features"]), r["norm"]) for r in saved.index.collect()],
        [(r["tconst"], r["title"], r["title_key"], tuple(r["features"]), r["norm"]) for r in c.index.collect()],
    )
    assert saved.fitted == c.fitted
    assert store.read_manifest(spark, f"{location}/manifest")["n_titles"] == c.index.count()
    with pytest.raises(FileNotFoundError):
        store.load_index(spark, location + "-absent")
    assert store.load_metadata(spark, location + "-absent") is None


def test_tsv_reader_keeps_quoted_fields(spark):
    # Made-up rows: quoted fields with a tab, a newline and doubled quotes.
    header = "tconst\ttitleType\tprimaryTitle\toriginalTitle\tisAdult\tstartYear\tendYear\truntimeMinutes\tgenres\n"
    body = (
        'tt0000001\tmovie\t"Tab\there"\tX\t0\t 1999\t\\N\t90 min\tDrama\n'
        'tt0000002\tmovie\t"Line\nbreak"\tX\t\\N\t2024.0\t\\N\t45\t\n'
        'tt0000003\tmovie\t"Say ""hi"""\tNA\t2\tNaN\t\\N\t1e2\tComedy,Drama\n'
    )
    folder = tempfile.mkdtemp(prefix="marquee-tsv-")
    with gzip.open(os.path.join(folder, "basics.tsv.gz"), "wt", encoding="utf-8") as fh:
        fh.write(header + body)
    rows = {r["tconst"]: r for r in dumps.scan_basics_tsv(spark, folder, partitions=2).collect()}
    assert rows["tt0000001"]["primaryTitle"] == "Tab\there"
    assert rows["tt0000001"]["startYear"] == 1999.0 and rows["tt0000001"]["runtimeMinutes"] is None
    assert rows["tt0000002"]["primaryTitle"] == "Line\nbreak"
    assert rows["tt0000002"]["isAdult"] == 0 and rows["tt0000002"]["genres"] is None
    assert rows["tt0000003"]["primaryTitle"] == 'Say "hi"' and rows["tt0000003"]["originalTitle"] == "NA"
    assert rows["tt0000003"]["isAdult"] == 2 and rows["tt0000003"]["startYear"] is None
    assert rows["tt0000003"]["runtimeMinutes"] == 100.0


def _answers(df):
    return [tuple(r) for r in df.collect()]


def test_metric_streams_equal_batch(spark, small):
    assert_same_rows(
        _answers(stream_metrics.request_rate_stream(spark, small)), _answers(monitoring.request_rate(spark, small))
    )
    assert_same_rows(
        _answers(stream_metrics.service_totals_stream(spark, small)),
        _answers(monitoring.service_totals(spark, small)),
    )


def _panels(spark, folder) -> list[tuple]:
    """The dashboard's rows worked out from the batch jobs."""
    errors = monitoring.error_rate(spark, folder).collect()
    requests = defaultdict(int)
    for r in errors:
        requests[r["window_start"]] += r["requests"]
    rows = [("request_rate", start, "all", None, n / 300) for start, n in requests.items()]
    for r in monitoring.outcome_rate(spark, folder).collect():
        rows.append(("outcome_rate", r["window_start"], f"{r['endpoint']} {r['outcome']}", None, r["rate"]))
    for panel in ("errors_per_s", "error_share"):
        rows += [(panel, r["window_start"], r["endpoint"], None, r[panel]) for r in errors]
    for r in monitoring.bucket_histogram(spark, folder).collect():
        rows.append(("bucket_count", r["window_start"], r["metric"], r["le"], float(r["count"])))
    for r in monitoring.bucket_quantiles(spark, folder).collect():
        rows.append(("quantile", r["window_start"], r["metric"], r["q"], r["value"]))
    return rows


def test_dashboard_of_a_log_that_arrives_in_parts(spark, small, tmp_path):
    log = pq.read_table(f"{small}/request_log.parquet").sort_by("logged_at")
    cut, folder = len(log) // 4, tmp_path / "request_log.parquet"
    folder.mkdir()
    out, progress = f"{fresh_location(spark, 'test-dashboard')}/out", fresh_location(spark, "test-dashboard-progress")
    for part in range(4):
        # The last rows of a part come again in the next one.
        start = max(0, part * cut - 5)
        pq.write_table(log.slice(start, cut + 5 if part < 3 else None), folder / f"part-{part}.parquet")
        if part != 1:  # stopped and started again, once with two new parts
            streams = stream_metrics.run_dashboard(spark, str(tmp_path), out, progress)
            for query in streams:
                query.awaitTermination()
    assert_same_rows(_answers(stream_metrics.dashboard(spark, out)), _panels(spark, small))
    # Windows that no late row can reach have left the state.
    windows = monitoring.error_rate(spark, small).count()
    errors = [o for q in streams for o in q.lastProgress["stateOperators"] if o["operatorName"] == "stateStoreSave"][1]
    assert errors["numRowsTotal"] < windows / 4


def test_ratings_of_another_type_are_refused(spark, tmp_path):
    path = str(tmp_path / "title_ratings.parquet")
    spark.createDataFrame([("tt1", 7, 10)], "tconst string, averageRating int, numVotes long").write.parquet(path)
    with pytest.raises(ValueError, match="averageRating is int"):
        dumps.scan_ratings(spark, str(tmp_path))
    spark.createDataFrame([("tt1", 7.0)], "tconst string, averageRating double").write.mode("overwrite").parquet(path)
    with pytest.raises(ValueError, match="numVotes is missing"):
        dumps.scan_ratings(spark, str(tmp_path))
