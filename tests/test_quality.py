"""Contracts report every injected fault, and clean rows pass."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from marquee.operators import quality as q
from marquee.plans import quality as jobs
from marquee.sources.dumps import coerce_basics


def test_basics_faults(spark):
    # Made-up dump rows for the test, each carrying one fault.
    raw = spark.createDataFrame(
        [
            ("tt0000001", "movie", "Test Movie", "Test Movie", "0", "2020", "\\N", "120", "Action,Drama"),
            ("nm0000001", "movie", "Bad Id", "Bad Id", "0", "2020", "\\N", "90", "Drama"),
            ("tt0000003", "movie", "Negative", "Negative", "0", "2020", "\\N", "-10", "Drama"),
            ("tt0000004", "movie", "Adult Two", "Adult Two", "2", "1700", "\\N", "90", "Drama"),
            ("tt0000005", "\\N", "\\N", "\\N", "x", "abc", "\\N", "0", "\\N"),
        ],
        ", ".join(f"{c} STRING" for c in ("tconst", "titleType", "primaryTitle", "originalTitle", "isAdult",
                                          "startYear", "endYear", "runtimeMinutes", "genres")),
    )
    got = {(r["column"], r["check"], r["key"], r["failure_case"]) for r in q.validate_basics(coerce_basics(raw)).collect()}
    assert got == {
        ("tconst", "id_prefix", "nm0000001", "nm0000001"),
        ("runtimeMinutes", "greater_than", "tt0000003", "-10.0"),
        ("isAdult", "in_set", "tt0000004", "2"),
        ("startYear", "in_range", "tt0000004", "1700.0"),
        ("titleType", "not_null", "tt0000005", "null"),
        ("primaryTitle", "not_null", "tt0000005", "null"),
        ("runtimeMinutes", "greater_than", "tt0000005", "0.0"),
    }


def test_merged_faults_unique_and_missing_column(spark):
    # Made-up catalogue rows for the test.
    rows = spark.createDataFrame(
        [("tt1", "movie", "A", 0, 2020.0, 100.0, "Drama", 8.0, 10),
         ("tt1", "movie", "A", 0, 2020.0, 100.0, "Drama", 8.0, 10),
         ("tt2", "movie", "B", 0, 2020.0, 100.0, "Drama", 99.0, -1)],
        "tconst STRING, titleType STRING, primaryTitle STRING, isAdult INT, startYear DOUBLE, "
        "runtimeMinutes DOUBLE, genres STRING, averageRating DOUBLE, numVotes BIGINT",
    )
    got = sorted((r["column"], r["check"], r["key"]) for r in q.validate_merged(rows).collect())
    assert got == [
        ("averageRating", "in_range", "tt2"),
        ("numVotes", "greater_than", "tt2"),
        ("tconst", "unique", "tt1"),
        ("tconst", "unique", "tt1"),
    ]
    missing = q.validate_merged(rows.drop("averageRating")).collect()
    assert ("averageRating", "column_in_dataframe") in {(r["column"], r["check"]) for r in missing}


def test_feature_contract_size_rules(spark):
    # A made-up single-row catalogue for the test.
    rows = spark.createDataFrame(
        [("tt1", "A", 8.0, 10, 0.5, 0.5, 0.5, 1.5)],
        "tconst STRING, primaryTitle STRING, averageRating DOUBLE, numVotes BIGINT, averageRating_scaled DOUBLE, "
        "numVotes_scaled DOUBLE, runtimeMinutes_scaled DOUBLE, startYear_scaled DOUBLE",
    )
    got = {(r["column"], r["check"], r["failure_case"]) for r in q.validate_features(rows, n_genres=0).collect()}
    assert got == {
        ("startYear_scaled", "in_range", "1.5"),
        ("genre_*", "has_genres", "0"),
        ("*", "min_rows", "1"),
    }


def test_filtered_faults(spark):
    schema = "tconst STRING, titleType STRING, primaryTitle STRING, isAdult INT, startYear DOUBLE, "
    schema += "runtimeMinutes DOUBLE, genres STRING, averageRating DOUBLE, numVotes INT"
    # Made-up catalogue rows for the test.
    rows = [
        ("tt1", "movie", "A", 0, 2020.0, 100.0, "Drama", 8.0, 10),
        ("tt2", "short", "B", 1, 1960.0, 100.0, None, 8.0, 10),
        ("tt3", "movie", "C", 0, 2020.0, 0.0, "Drama", None, 0),
    ]
    got = {(r["column"], r["check"], r["key"]) for r in q.validate_filtered(spark.createDataFrame(rows, schema)).collect()}
    assert got == {
        ("titleType", "in_set", "tt2"), ("isAdult", "in_set", "tt2"), ("startYear", "in_range", "tt2"), ("genres", "not_null", "tt2"),
        ("runtimeMinutes", "greater_than", "tt3"), ("averageRating", "not_null", "tt3"), ("numVotes", "in_range", "tt3"),
    }
    empty = q.validate_filtered(spark.createDataFrame([], schema)).collect()
    assert [(r["column"], r["check"]) for r in empty] == [("*", "min_rows")]


def test_stage_report_sums_up_every_contract(spark, odd):
    every = (jobs.validate_basics, jobs.validate_ratings, jobs.validate_merged, jobs.validate_filtered, jobs.validate_features)
    keys = defaultdict(list)
    for r in (r for job in every for r in job(spark, odd).collect()):
        keys[r["schema"], r["column"], r["check"]].append(r["key"])
    report = jobs.validate_stages(spark, odd).collect()
    expected = {check: (len(found), sorted({k for k in found if k})[:10]) for check, found in keys.items()}
    assert {(r["schema"], r["column"], r["check"]): (r["n_failures"], r["first_keys"]) for r in report} == expected
    assert len(report) == len(expected) > 5
    with pytest.raises(q.ContractError) as error:
        jobs.validate_stages(spark, odd, strict=True)
    for (schema, column, check), (n, _) in expected.items():
        assert f"{schema}.{column} {check}: {n}" in str(error.value)


def test_absent_and_mistyped_columns_fail_once_per_stage(spark, small, tmp_path):
    os.symlink(f"{small}/probe_titles.parquet", tmp_path / "probe_titles.parquet")
    basics = spark.read.parquet(f"{small}/title_basics.parquet").drop("genres")
    basics.write.parquet(str(tmp_path / "title_basics.parquet"))
    ratings = spark.read.parquet(f"{small}/title_ratings.parquet")
    ratings.withColumn("averageRating", ratings["averageRating"].cast("string")).write.parquet(str(tmp_path / "title_ratings.parquet"))
    report = jobs.validate_stages(spark, str(tmp_path)).collect()
    found = {(r["schema"], r["column"]): (r["check"], r["n_failures"], r["first_keys"]) for r in report if r["column"] in ("genres", "averageRating")}
    later = ("merged", "filtered", "features")
    assert found == {(s, "genres"): ("present", 1, []) for s in ("basics", *later)} | {(s, "averageRating"): ("type", 1, []) for s in ("ratings", *later)}
    assert ("filtered", "*", "min_rows") in {(r["schema"], r["column"], r["check"]) for r in report}


def test_errors_name_the_failed_checks(spark):
    rows = [("ratings", "numVotes", "not_null", f"tt{i % 12:02d}", "null") for i in range(30)] + [("ratings", "*", "min_rows", None, "0")]
    failures = spark.createDataFrame(rows, ", ".join(f"{c} STRING" for c in q.FAILURE_COLUMNS))
    with pytest.raises(q.ContractError) as error:
        q.raise_on_failures(failures)
    assert error.value.n_failures == 31
    assert str(error.value).splitlines()[1:] == [
        "ratings.* min_rows: 1",
        "ratings.numVotes not_null: 30, first on " + ", ".join(f"tt{i:02d}" for i in range(10)),
    ]
    with pytest.raises(q.ContractError) as error:
        q.raise_on_failures(failures, lazy=False)
    assert error.value.n_failures == 1
    q.raise_on_failures(failures.limit(0))
