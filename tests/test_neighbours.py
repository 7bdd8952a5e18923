"""Exact top-k neighbours against a NumPy brute force, including ties and twins."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marquee.operators import neighbours
from marquee.operators.neighbours import approx_top_k_neighbours, block_scores, split_trees, top_k_neighbours, tree_codes
from marquee.operators.recommend import answer_requests
from marquee.operators.lookup import title_keys


def _index(spark, n=60, width=6, seed=7):
    # Made-up random vectors for the test, with a twin and a zero vector.
    rng = np.random.default_rng(seed)
    mat = rng.integers(0, 3, size=(n, width)).astype(float) / 2.0
    mat[5] = mat[4]  # an identical twin
    mat[9] = 0.0  # a zero vector
    rows = [(f"tt{i:07d}", f"Title {i % 17}", mat[i].tolist()) for i in range(n)]
    df = spark.createDataFrame(rows, "tconst STRING, title STRING, features ARRAY<DOUBLE>")
    df = df.withColumn("norm", F.sqrt(F.aggregate("features", F.lit(0.0), lambda a, x: a + x * x)))
    return df.withColumn("title_key", F.lower("title")), rows


def _brute(rows, k):
    ids = [r[0] for r in rows]
    mat = np.array([r[2] for r in rows])
    norms = np.linalg.norm(mat, axis=1)
    out = {}
    for i, sid in enumerate(ids):
        scores = []
        for j, tid in enumerate(ids):
            if i == j:
                continue
            den = norms[i] * norms[j]
            s = float(mat[i] @ mat[j] / den) if den > 0 else 0.0
            scores.append((-round(s, 9), tid, s))
        scores.sort()
        out[sid] = [(t, round(s, 4)) for _, t, s in scores[:k]]
    return out


@pytest.mark.parametrize("block_rows", [7, 2048])
def test_top_k_matches_brute_force(spark, block_rows):
    index, rows = _index(spark)
    seeds = index.select(F.col("tconst").alias("seed_tconst"), "features", "norm")
    got = top_k_neighbours(seeds, index, 5, block_rows=block_rows).collect()
    by_seed = {}
    for r in sorted(got, key=lambda r: (r["seed_tconst"], r["rank"])):
        by_seed.setdefault(r["seed_tconst"], []).append((r["tconst"], r["similarity_score"]))
    assert by_seed == _brute(rows, 5)


def test_groups_of_flags_leave_rows_out_but_no_neighbour():
    # Made-up titles: four numbers between 0 and 1 and up to three of twelve genres.
    random = np.random.default_rng(4)
    n, k = 6000, 10
    mat = np.zeros((n, 16))
    mat[:, :4] = random.random((n, 4)) * [1, 0.1, 0.3, 1]
    for row, count in zip(mat, random.integers(0, 4, n)):
        row[4 + random.choice(12, count, p=np.arange(12, 0, -1) / 78)] = 1
    mat[50:60, :4] = 0  # only flags
    mat[60:63] = 0
    flags = np.arange(16) >= 4
    own = neighbours.Groups(mat, flags)
    norms = np.linalg.norm(mat, axis=1)
    scored = 0
    for g in range(len(own.sets)):
        rows = own.members([g])
        found = neighbours.reachable(mat[rows], own.rest[rows], own.sets[g], mat, own, k)
        scored += len(rows) * len(found)
        with np.errstate(invalid="ignore", divide="ignore"):
            scores = np.nan_to_num(mat[rows] @ mat.T / np.outer(norms[rows], norms))
        scores[np.arange(len(rows)), rows] = -1
        best = np.partition(scores, -k, axis=1)[:, -k]
        left_out = np.setdiff1d(np.arange(n), found)
        assert (scores[:, left_out] < best[:, None] - 1e-9).all()
    assert scored < 0.4 * n * n


def test_seed_is_never_its_own_neighbour_but_twin_ranks_first(spark):
    index, _ = _index(spark)
    seeds = index.where(F.col("tconst") == "tt0000004").select(
        F.col("tconst").alias("seed_tconst"), "features", "norm"
    )
    got = top_k_neighbours(seeds, index, 3).orderBy("rank").collect()
    assert got[0]["tconst"] == "tt0000005"
    assert got[0]["similarity_score"] == 1.0
    assert all(r["tconst"] != "tt0000004" for r in got)


def test_all_scores_when_k_is_none(spark):
    index, rows = _index(spark, n=12)
    seeds = index.select(F.col("tconst").alias("seed_tconst"), "features", "norm")
    assert block_scores(seeds, index, None, block_rows=5, exclude_self=True).count() == 12 * 11


def test_batch_answers_equal_neighbour_lists(spark):
    index, rows = _index(spark)
    keys = title_keys(index)
    reqs = spark.createDataFrame(
        [(1, "whatever", "tt0000003", 4), (2, "title 2", None, None)],
        "request_id BIGINT, title STRING, tconst STRING, top_k INT",
    )
    got = answer_requests(reqs, index, keys, "request_id").where("error IS NULL").collect()
    expected = _brute(rows, 10)
    first = sorted((r for r in got if r["request_id"] == 1), key=lambda r: r["rank"])
    assert [(r["tconst"], r["similarity_score"]) for r in first] == expected["tt0000003"][:4]
    # 'title 2' is an exact key; the smallest tconst carrying it is tt0000002.
    second = sorted((r for r in got if r["request_id"] == 2), key=lambda r: r["rank"])
    assert [(r["tconst"], r["similarity_score"]) for r in second] == expected["tt0000002"][:10]


def test_approximate_neighbours_recall(spark):
    index, rows = _index(spark, n=200, width=8, seed=3)
    exact = _brute(rows, 5)
    approx = approx_top_k_neighbours(index, 5, tables=16, bucket_rows=16).collect()
    kth = {s: v[-1][1] for s, v in exact.items()}
    hits = sum(1 for r in approx if r["similarity_score"] >= kth[r["seed_tconst"]])
    assert hits >= 0.9 * sum(len(v) for v in exact.values())
    pairs = [(r["seed_tconst"], r["tconst"]) for r in approx]
    assert len(pairs) == len(set(pairs))
    assert all(a != b for a, b in pairs)


def test_buckets_stay_small_as_the_catalogue_grows():
    # Made-up catalogue vectors: four scaled numbers and up to three genre flags.
    rng = np.random.default_rng(5)
    pairs = []
    for n, depth in ((20_000, 4), (80_000, 6)):
        vectors = np.hstack([rng.beta(2, 5, (n, 4)), np.zeros((n, 26))])
        for _ in range(3):
            vectors[np.arange(n), 4 + rng.geometric(0.15, n) % 26] = 1.0
        codes = tree_codes(vectors, split_trees(vectors[:10_000], 4, depth))
        sizes = np.unique(codes, return_counts=True)[1]
        assert sizes.max() < 3 * n / 2**depth
        pairs.append((sizes.astype(float) ** 2).sum())
    assert pairs[1] < 5 * pairs[0]  # four times the titles


def test_scoring_two_blocks_takes_little_memory():
    rng = np.random.default_rng(3)
    vectors = rng.random((8192, 8))
    rows = pd.DataFrame({"tconst": [f"tt{i:05}" for i in range(8192)], "title": "", "features": list(vectors), "norm": np.linalg.norm(vectors, axis=1)})
    tracemalloc.start()
    found = neighbours._score_pair_factory(10, True)(rows[:1024].rename(columns={"tconst": "seed_tconst"}), rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 10 * 1024
    assert peak < 120e6
