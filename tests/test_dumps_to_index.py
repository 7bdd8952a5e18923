"""Training from tab-separated dumps, the reports it writes and its errors."""

from __future__ import annotations

import gzip

import pytest

from marquee.plans import training
from marquee.plans.context import Catalogue
from marquee.sources import store

# Made-up dump rows for the test.
BASICS = [
    ("tt1", "movie", "One", "One", "0", "2001", "\\N", "90", "Drama"),
    ("tt2", "tvSpecial", '"Two\tparts"', "Two", "0", "2002", "\\N", "60", "Comedy,Drama"),
    ("tt3", "movie", "Three", "Three", "0", "2003", "\\N", "120", "Action"),
    ("tt4", "short", "Four", "Four", "0", "2004", "\\N", "10", "Drama"),
]
BASICS_HEAD = "tconst titleType primaryTitle originalTitle isAdult startYear endYear runtimeMinutes genres".split()
RATINGS = [("tt1", "7.5", "900"), ("tt2", "NaN", "800"), ("tt3", "6.1", "700"), ("tt4", "5.0", "600")]


def write(path, head, rows):
    text = "".join("\t".join(r) + "\n" for r in [head, *rows])
    path.write_bytes(gzip.compress(text.encode()) if path.suffix == ".gz" else text.encode())
    return str(path)


@pytest.mark.parametrize("ending", ["tsv", "tsv.gz"])
def test_dumps_to_saved_index(spark, small, tmp_path, ending):
    basics = write(tmp_path / f"basics.{ending}", BASICS_HEAD, BASICS)
    ratings = write(tmp_path / f"ratings.{ending}", ["tconst", "averageRating", "numVotes"], RATINGS)
    cast = write(
        tmp_path / f"principals.{ending}", "tconst ordering nconst category job characters".split(),
        [("tt1", "2", "nm2", "actor", "\\N", "\\N"), ("tt1", "1", "nm1", "actor", "\\N", "\\N")],
    )
    run = training.train_from_dumps(spark, basics, ratings, cast, small, str(tmp_path / "run"))
    rows = {r["tconst"]: r for r in run.index.collect()}
    assert {t: r["title"] for t, r in rows.items()} == {"tt1": "One", "tt2": "Two\tparts", "tt3": "Three"}
    # Rating (the missing one is the median), votes, runtime, year; Action, Comedy, Drama.
    assert rows["tt2"]["features"] == pytest.approx([0.5, 0.5, 0, 0.5, 0, 1, 1])
    written = {r["tconst"]: r["topCast"] for r in spark.read.parquet(str(tmp_path / "run/catalogue")).collect()}
    assert written == {"tt1": "nm1,nm2", "tt2": None, "tt3": None, "tt4": None}
    assert store.load_index(spark, str(tmp_path / "run/model")).fitted.labels == ("Action", "Comedy", "Drama")
    reports = store.read_manifest(spark, str(tmp_path / "run/reports/manifest"))
    assert "tvSpecial" in reports["config"]["title_types"]
    assert {"similarity_histogram", "feature_correlations", "rating_histogram"} <= reports["reports"].keys()
    bins = spark.read.json(reports["reports"]["similarity_histogram"])
    assert bins.agg({"count": "sum"}).first()[0] == 6


def test_faulty_dumps_are_errors(spark, small, tmp_path):
    basics = write(tmp_path / "basics.tsv", BASICS_HEAD, BASICS)
    short = write(tmp_path / "short.tsv", ["tconst", "averageRating"], [r[:2] for r in RATINGS])
    words = write(tmp_path / "words.tsv", ["tconst", "averageRating", "numVotes"], [("tt1", "good", "900")])
    for ratings in (short, words, str(tmp_path / "none.tsv")):
        with pytest.raises(Exception, match="(?i)header|malformed|exist"):
            training.train_from_dumps(spark, basics, ratings, None, small, str(tmp_path / "run"))


def test_merged_table_replaces_the_dumps(spark, small):
    merged = Catalogue(spark, small).merged
    again = Catalogue(spark, "/nowhere", merged=merged)
    assert again.processed.count() == Catalogue(spark, small).processed.count()
