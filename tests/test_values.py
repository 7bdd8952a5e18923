"""Values of the feature, profiling and recommendation jobs against NumPy and pandas."""

from __future__ import annotations

import hashlib
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from marquee.operators.features import SCALED_COLUMNS
from marquee.plans import catalogue, features, profile, training
from tests.conftest import duck


class Model:
    """The processed catalogue and its vectors, worked out without Spark."""

    def __init__(self, folder: str) -> None:
        con = duck(folder)
        self.con = con
        self.rows = con.execute(catalogue.PROCESSED_CATALOGUE_SQL).df().sort_values("tconst", ignore_index=True)
        self.ids = self.rows["tconst"].tolist()
        self.place = {t: i for i, t in enumerate(self.ids)}
        self.keys = [t.strip().lower() for t in self.rows["primaryTitle"]]
        own = [set(g.split(",")) for g in self.rows["genres"]]
        self.labels = sorted(set().union(*own))
        self.flags = np.array([[int(label in g) for label in self.labels] for g in own])
        numbers = self.rows[list(SCALED_COLUMNS)].astype(float)
        numbers = numbers.fillna(numbers.median())
        scaled = (numbers - numbers.min()) / (numbers.max() - numbers.min())
        self.vectors = np.hstack([scaled.to_numpy(), self.flags])
        self.names = [f"{c}_scaled" for c in SCALED_COLUMNS] + [f"genre_{g}" for g in self.labels]
        self.norms = np.linalg.norm(self.vectors, axis=1)
        self.cosine = self.vectors @ self.vectors.T / np.outer(self.norms, self.norms)

    def resolve(self, title: str | None, tconst: str | None) -> tuple[str, str] | None:
        key = (title or "").strip().lower()
        if tconst in self.place:
            return tconst, "id"
        exact = [t for t, k in zip(self.ids, self.keys) if k == key and key]
        if exact:
            return min(exact), "exact"
        partial = [(len(k), t) for t, k in zip(self.ids, self.keys) if key and (key in k or k in key)]
        return (min(partial)[1], "partial") if partial else None

    def neighbours(self, seed: str, k: int) -> list[str]:
        scores = np.round(self.cosine[self.place[seed]], 9)
        return [t for _, t in sorted((-s, t) for s, t in zip(scores, self.ids) if t != seed)[:k]]

    def sample(self, n: int) -> list[str]:
        return sorted(self.ids, key=lambda t: (hashlib.md5(f"42{t}".encode()).hexdigest(), t))[:n]


@pytest.fixture(scope="module")
def model(medium):
    return Model(medium)


@pytest.fixture(scope="module")
def seeds(model):
    """Probe id -> (title, seed, how it was found) of the probes that resolve."""
    probes = model.con.execute("SELECT probe_id, title, tconst FROM probe_titles").fetchall()
    found = {p: (title, model.resolve(title, tconst)) for p, title, tconst in probes}
    assert any(f for _, f in found.values())
    return {p: (title, *f) for p, (title, f) in found.items() if f}


def test_index_vectors_and_flags(spark, medium, model):
    rows = {r["tconst"]: r for r in features.build_index(spark, medium).collect()}
    assert sorted(rows) == model.ids
    for i, t in enumerate(model.ids):
        assert rows[t]["title"] == model.rows["primaryTitle"][i] and rows[t]["title_key"] == model.keys[i]
        np.testing.assert_allclose(rows[t]["features"], model.vectors[i], atol=1e-12)
        assert abs(rows[t]["norm"] - model.norms[i]) < 1e-9
    flags = {r["tconst"]: r["flags"] for r in features.encode_genres(spark, medium).collect()}
    assert flags == dict(zip(model.ids, model.flags.tolist()))


def test_display_metadata_comes_back(spark, medium, model):
    columns = ["tconst", "primaryTitle", "titleType", "startYear", "runtimeMinutes", "genres", "averageRating", "numVotes"]
    found = features.metadata_roundtrip(spark, medium).select(*columns).toPandas().sort_values("tconst", ignore_index=True)
    pd.testing.assert_frame_equal(found, model.rows[columns], check_dtype=False)


def test_top_cast_is_attached(spark, medium, model):
    cast = dict(model.con.execute(catalogue.TOP_CAST_SQL).fetchall())
    merged = sorted(t for (t,) in model.con.execute(f"SELECT tconst FROM ({catalogue.MERGED_CATALOGUE_SQL})").fetchall())
    rows = catalogue.ingest_catalogue(spark, medium).collect()
    assert sorted(r["tconst"] for r in rows) == merged
    assert all(r["topCast"] == cast.get(r["tconst"]) for r in rows)
    assert any(r["topCast"] for r in rows)


def test_feature_statistics(spark, medium, model):
    v = model.vectors
    rows = profile.feature_stats(spark, medium).orderBy("pos").collect()
    assert [r["feature"] for r in rows] == model.names
    found = np.array([[r["mean"], r["std"], r["min"], r["max"]] for r in rows])
    np.testing.assert_allclose(found, np.column_stack([v.mean(0), v.std(0), v.min(0), v.max(0)]), atol=1.1e-6)
    np.testing.assert_allclose([r["zeros_pct"] for r in rows], 100 * (v == 0).mean(0), atol=0.0051)
    health = profile.matrix_health(spark, medium).first()
    assert (health["shape_rows"], health["shape_cols"], health["has_nan"], health["has_inf"]) == (*v.shape, False, False)
    assert abs(health["density_pct"] - 100 * (v != 0).mean()) < 0.0051
    r = np.corrcoef(v[:, :8].T)
    for row in profile.correlation_matrix(spark, medium).collect():
        assert abs(row["r"] - r[model.names.index(row["feature_a"]), model.names.index(row["feature_b"])]) < 1e-9
    named = {row["name"]: row["r"] for row in profile.feature_correlations(spark, medium).collect()}
    assert named.keys() == {f"{model.names[i]}_vs_{model.names[j]}" for i, j in combinations(range(4), 2)}
    assert all(abs(named[f"{model.names[i]}_vs_{model.names[j]}"] - r[i, j]) < 5.1e-5 for i, j in combinations(range(4), 2))


def test_similarity_of_sampled_titles(spark, medium, model):
    sample = model.sample(profile.SIMILARITY_SAMPLE)
    pairs = {(r["tconst_a"], r["tconst_b"]): r["score"] for r in profile.pairwise_similarity(spark, medium).collect()}
    assert pairs.keys() == {(a, b) for a in sample for b in sample if a != b}
    assert all(abs(s - model.cosine[model.place[a], model.place[b]]) < 1e-9 for (a, b), s in pairs.items())
    scores = np.array(list(pairs.values()))
    stats = profile.similarity_stats(spark, medium).first()
    expected = [scores.mean(), np.median(scores), scores.std(), *np.quantile(scores, [0.1, 0.25, 0.75, 0.9, 0.99])]
    np.testing.assert_allclose([stats[c] for c in ("mean", "median", "std", "q10", "q25", "q75", "q90", "q99")], expected, atol=1.1e-6)
    assert stats["sample_size"] == len(sample) and abs(stats["above_50pct"] - 100 * (scores > 0.5).mean()) < 0.0051
    bins = profile.similarity_histogram(spark, medium).orderBy("bin").collect()
    assert len(bins) == 80 and sum(r["count"] for r in bins) == len(scores)
    cumulated = np.cumsum([r["count"] for r in bins])
    for r, n in zip(bins, cumulated):  # a score on an edge may fall on either side
        assert (scores < r["upper"] - 1e-9).sum() <= n <= (scores < r["upper"] + 1e-9).sum()
    points = {r["tconst"]: (r["log_votes"], r["rating"]) for r in profile.seeded_sample(spark, medium, n=20).collect()}
    assert points.keys() == set(model.sample(20))
    for t, (votes, rating) in points.items():
        row = model.rows.iloc[model.place[t]]
        assert abs(votes - np.log10(row["numVotes"])) < 1e-12 and (rating == row["averageRating"] or pd.isna(row["averageRating"]))


def test_runtime_bins_and_genre_summary(spark, medium, model):
    runtimes = model.rows["runtimeMinutes"]
    bins = profile.runtime_histogram(spark, medium).orderBy("bin").collect()
    counts, _ = np.histogram(runtimes[runtimes <= 300], bins=[bins[0]["lower"], *(r["upper"] for r in bins)])
    assert [r["count"] for r in bins] == counts.tolist() and bins[0]["median"] == runtimes.median()
    summary = profile.genre_summary(spark, medium).first()
    assert (summary["n_genres"], summary["n_rows"]) == (len(model.labels), len(model.ids))
    assert abs(summary["mean_genres"] - model.flags.sum(1).mean()) < 0.0051


def test_run_metrics(spark, medium, model):
    found = {r["metric"]: r["value"] for r in training.run_metrics(spark, medium).collect()}
    merged = model.con.execute(f"SELECT count(*) FROM ({catalogue.MERGED_CATALOGUE_SQL})").fetchone()[0]
    expected = {
        "n_raw_titles": merged, "n_titles": len(model.ids), "n_features": len(model.names), "n_genres": len(model.labels),
        "max_votes": model.rows["numVotes"].max(), "median_votes": model.rows["numVotes"].median(),
        "year_min": model.rows["startYear"].min(), "validation_passed": 1,
    }
    assert {k: found[k] for k in expected} == expected
    assert abs(found["avg_rating"] - model.rows["averageRating"].mean()) < 5.1e-5
    assert abs(found["filter_ratio_pct"] - 100 * len(model.ids) / merged) < 0.0051
