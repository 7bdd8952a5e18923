"""The served index changes only when a new dump trains one that passes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marquee.plans import refresh as job
from marquee.plans.context import Catalogue
from marquee.session import fresh_location
from marquee.sources import store


@pytest.fixture
def folder(small, tmp_path):
    """The small tables by link, so that a test can replace some of them."""
    for name in os.listdir(small):
        os.symlink(f"{small}/{name}", tmp_path / name)
    return tmp_path


def test_changes_equal_both_catalogues(spark, medium):
    found = {r["tconst"]: (r["title"], r["change"]) for r in job.refresh_index(spark, medium).collect()}
    of = lambda dump: {r["tconst"]: r for r in Catalogue(spark, medium, dump=dump).metadata.collect()}
    old, new = of(""), of("_next")
    expected = {}
    for t in old.keys() | new.keys():
        a, b = old.get(t), new.get(t)
        differs = a and b and any(a[c] != b[c] for c in job.COMPARED)
        expected[t] = ((b or a)["primaryTitle"], "added" if not a else "removed" if not b else "changed" if differs else "same")
    assert found == expected and {c for _, c in found.values()} == {"added", "removed", "changed", "same"}


def test_a_failing_dump_leaves_the_served_index(spark, small, folder):
    location = fresh_location(spark, "test-refresh")
    first = job.refresh(spark, str(folder), location, reports=False)
    assert first.switched and {r["change"] for r in first.changes.collect()} == {"added"}
    served = f"{location}/versions/{first.served}"
    before = sorted(tuple(r) for r in store.load_index(spark, f"{served}/model").index.select("tconst", "norm").collect())

    # The same rows in another order and other files bring nothing new.
    for name in ("title_basics", "title_ratings"):
        rows = spark.read.parquet(f"{small}/{name}.parquet")
        rows.orderBy(F.rand(1)).repartition(3).write.parquet(str(folder / f"{name}_again.parquet"))
    again = job.refresh(spark, str(folder), location, "_again", reports=False)
    assert again.version is None and again.served == first.served
    assert {r["change"] for r in again.changes.collect()} == {"same"}

    # In this dump no title has enough votes, so its index answers no probe.
    spark.read.parquet(f"{small}/title_basics.parquet").write.parquet(str(folder / "title_basics_bad.parquet"))
    few = spark.read.parquet(f"{small}/title_ratings.parquet").withColumn("numVotes", F.lit(1).cast("long"))
    few.write.parquet(str(folder / "title_ratings_bad.parquet"))
    failed = job.refresh(spark, str(folder), location, "_bad", reports=False)
    assert failed.version and not failed.switched and store.served_version(spark, location) == first.served
    assert {r["change"] for r in failed.changes.collect()} == {"removed"}
    after = store.load_index(spark, f"{served}/model").index.select("tconst", "norm").collect()
    assert sorted(tuple(r) for r in after) == before

    passed = job.refresh(spark, small, location, "_next", reports=False)
    assert passed.switched and store.served_version(spark, location) == passed.version != first.served


def test_an_error_while_training_leaves_the_served_index(spark, folder, monkeypatch):
    location = fresh_location(spark, "test-refresh")
    first = job.refresh(spark, str(folder), location, reports=False)
    with pytest.raises(Exception, match="(?i)exist"):
        job.refresh(spark, str(folder), location, "_absent", reports=False)
    assert store.served_version(spark, location) == first.served
