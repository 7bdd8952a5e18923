"""Exact and approximate vector search against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from marquee.llm import exact_search, routed_search, tiles

FIELDS = "vec_id long, embedding array<float>, score string"


def vectors(spark, n: int, width: int = 16):
    rows = np.random.default_rng(3).normal(size=(n, width)).astype("f4")
    rows[5:9] = rows[4]  # ties
    return rows, [(i, r.tolist(), "x") for i, r in enumerate(rows)]


def nearest(rows: np.ndarray, query: int, k: int) -> list[tuple]:
    scores = rows @ rows[query]
    order = [i for i in np.lexsort((np.arange(len(rows)), -scores)) if i != query][:k]
    return [(query, rank + 1, int(i), scores[i]) for rank, i in enumerate(order)]


def test_exact_top_k_with_ties_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(tiles, "ROWS_PER_TILE", 50)
    rows, table = vectors(spark, 400)
    odd = [(1000, None, ""), (1001, [], ""), (1002, [1.0, None], ""), (1003, [float("nan")] * 16, ""), (None, [9.0] * 16, ""), (1010, [1.0, 2.0], ""), table[0]]
    found = exact_search.exact_top_k(spark.createDataFrame(table + odd, FIELDS), F.col("id") % 10 == 0, k=7)
    whole = np.floor(1024 * rows.astype(float))
    expected = {x for q in range(0, 400, 10) for x in nearest(whole, q, 7)}
    assert {tuple(r) for r in found.collect()} == expected


def test_large_integers_stay_exact():
    big = np.array([[2.0**40 + 1, 3.0]])
    assert tiles.exact_integers(big, np.array([[2.0**20 + 1, 1.0]]))[0, 0] == (2**40 + 1) * (2**20 + 1) + 3


def test_fewer_candidates_than_k(spark):
    docs = spark.createDataFrame([(0, [1.0, 0.0], ""), (1, [1.0, 1.0], "")], FIELDS)
    assert [tuple(r) for r in exact_search.exact_top_k(docs, F.col("id") == 0).collect()] == [(0, 1, 1, 1024 * 1024)]
    assert [tuple(r) for r in routed_search.nearest_neighbours(docs, F.col("id") == 0).collect()] == [(0, 1, 1, 1.0)]
    assert exact_search.exact_top_k(docs.limit(0), F.col("id") == 0).count() == 0
    assert routed_search.nearest_neighbours(docs.limit(0), F.col("id") == 0).count() == 0


def test_learned_partitions_find_nine_in_ten(spark):
    rows, table = vectors(spark, 3000, 32)
    odd = [(5000, [0.0] * 32, ""), (5001, None, ""), (5002, [float("inf")] * 32, "")]
    found = routed_search.nearest_neighbours(spark.createDataFrame(table + odd, FIELDS), F.col("id") % 20 == 0, k=20).collect()
    rows = rows.astype(float)
    expected = {(q, i) for q in range(0, 3000, 20) for _, _, i, _ in nearest(rows, q, 20)}
    assert len(found) == len(expected)
    assert len(expected & {(r["query_id"], r["vec_id"]) for r in found}) >= 0.9 * len(expected)
    assert all(abs(r["score"] - rows[r["query_id"]] @ rows[r["vec_id"]]) < 1e-9 for r in found)


def test_every_length_and_every_row_of_a_shared_id_takes_part(spark):
    random = np.random.default_rng(8)
    rows = [(i, random.normal(size=width).tolist()) for width, ids in ((6, range(500)), (9, range(400, 700)), (3, range(690, 720))) for i in ids]
    table = spark.createDataFrame([(*r, "x") for r in rows + rows[:50]], FIELDS.replace("float", "double")).repartition(4)

    def nearest_of(vectors: list[tuple], k: int) -> list[tuple]:
        found = []
        for n, (query, own) in enumerate(vectors):
            if query % 20 == 0:
                others = [(-float(np.dot(own, v)), i) for m, (i, v) in enumerate(vectors) if m != n and len(v) == len(own)]
                found += [(query, rank, i, round(-score, 9)) for rank, (score, i) in enumerate(sorted(others)[:k], 1)]
        return found

    exact = exact_search.exact_top_k(table, F.col("id") % 20 == 0, k=5).collect()
    whole = [(i, np.floor(1024 * np.array(v)).tolist()) for i, v in rows]
    assert sorted(tuple(r) for r in exact) == sorted(nearest_of(whole, 5))
    width = {(i, len(v)) for i, v in rows}
    expected = nearest_of(rows, 10)
    found = [(r["query_id"], r["rank"], r["vec_id"], round(r["score"], 9)) for r in routed_search.nearest_neighbours(table, F.col("id") % 20 == 0, k=10).collect()]
    assert len(found) == len(expected)
    for own in (3, 6, 9):
        only = {q for q, w in width if w == own} - {q for q, w in width if w != own}
        right = {(q, i) for q, _, i, _ in expected if q in only}
        assert len(right & {(q, i) for q, _, i, _ in found}) >= 0.9 * len(right) > 0


def test_parts_are_balanced():
    rows = np.random.default_rng(1).normal(size=(640, 8))
    part = routed_search.balanced_parts(routed_search.neighbour_graph(rows, 10), rows, 8)
    assert np.bincount(part).tolist() == [80] * 8
