"""Collocations, languages and clusters against brute force and held-out texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import centroids, jobs, languages, phrases


def brute_collocations(rows: list[tuple], min_count: int, best: int, longest: int = 4) -> set[tuple]:
    counts, words = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            own = re.findall("[^ \t]+", piece)
            words[lang] += len(own)
            for n in range(1, longest + 1):
                counts.setdefault(lang, Counter()).update(tuple(own[i : i + n]) for i in range(len(own) - n + 1))
    found = set()
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = Counter()
        for longer, a in frequent.items():
            for n in range(2, len(longer)):
                for i in range(len(longer) - n + 1):
                    inside[longer[i : i + n]] = max(inside[longer[i : i + n]], a)
        kept = []
        for p, a in frequent.items():
            cuts = [(2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min(cuts)
            if 100 * inside[p] < 80 * a:
                kept.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:best], 1):
            found.add((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return found


def made_up_texts(seed: int, n: int) -> list[tuple]:
    random.seed(seed)
    words = ["a", "B", "cd", "É", "ef-g", "hij", "日本", "\x01k"] + [f"w{i}" for i in range(40)]
    joints = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", " \r\n ", "\x0b", "!?"]
    passage = "the quick brown fox jumps over the lazy dog again and again"
    rows = []
    for i in range(n):
        text = "".join(random.choice(words[: random.choice((4, 12, 48))]) + random.choice(joints) for _ in range(random.randrange(60)))
        rows.append((random.choice(("en", "en", "fr", None)), text + (passage if i % 9 == 0 else "")))
    return rows


def test_collocations_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SPACING", 5)
    monkeypatch.setattr(phrases, "BYTES_AT_ONCE", 3000)
    rows = made_up_texts(1, 700)
    rows += rows[:200] + [("en", None), ("fr", ""), (None, " \t.\n"), ("de", "one"), ("und", "a a a " * 3000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(3)
    found = phrases.collocations(docs, min_count=20, best=150)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    expected = brute_collocations(rows, 20, 150)
    assert {tuple(r) for r in found.collect()} == expected and len(expected) > 150
    longer = phrases.collocations(docs, min_count=25, best=10_000, max_words=6)
    assert {tuple(r) for r in longer.collect()} == brute_collocations(rows, 25, 10_000, 6)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_full_filters_change_no_count(spark, monkeypatch):
    monkeypatch.setattr(phrases, "FILTER_BITS", 8)
    rows = made_up_texts(2, 200)
    found = phrases.collocations(spark.createDataFrame(rows, "lang string, text string"), min_count=10)
    assert {tuple(r) for r in found.collect()} == brute_collocations(rows, 10, 2000)


def test_phrases_of_the_small_corpus(spark, medium):
    found = {tuple(r) for r in jobs.frequent_phrases(spark, medium).collect()}
    docs = spark.read.parquet(f"{medium}/documents.parquet").select("lang", "text")
    assert found == brute_collocations([tuple(r) for r in docs.collect()], 30, 2000)


def test_huge_counts_stay_exact(spark):
    a = 9_000_000_000_000_000_000 // 4
    rows = [("p", "x y", 2, a), ("p", "x", 1, a + 7), ("p", "y", 1, a + 1)]
    found = phrases.cohesion(spark.createDataFrame(rows, "part string, phrase string, words int, f long")).collect()
    assert [r["score"] for r in found] == [2_000_000 * a // (2 * a + 8)]


def test_languages_of_held_out_texts(spark, medium):
    found = jobs.document_languages(spark, medium)
    true = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "lang", F.length("text").alias("chars"))
    rows = found.join(true, "doc_id").where("held_out and lang is not null").collect()
    assert len(rows) > 200 and np.mean([r["lang_pred"] == r["lang"] for r in rows]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert {r["held_out"] for r in found.where("crc32(cast(cast(doc_id as string) as binary)) % 3 = 1").collect()} == {True}


def test_languages_of_odd_texts(spark):
    # Made-up words stand for two languages.
    random.seed(5)
    text = lambda letters: " ".join("".join(random.choices(letters, k=5)) for _ in range(12))
    rows = [(i, text("abcde" if i % 2 else "éfghi"), "one" if i % 2 else "two", "x") for i in range(400)]
    rows += [(900, None, "one", "x"), (901, "12 34 !", "one", "x"), (902, "", "two", "x"), (903, "ABCDE " * 50_000, None, "x"), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    learned = languages.learn(docs, F.col("doc_id") % 5 != 0)
    assert learned.languages == ["one", "two"] and (learned.weights == 0).mean() > 0.9
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in languages.predict_languages(docs, learned).collect()}
    assert all(found[i][0] == lang for i, _, lang, _ in rows[:400])
    assert found[900] == found[901] == found[902] == ("und", 0.0) and found[903][0] == "one"
    nothing = languages.learn(docs.limit(0), F.lit(True))
    assert {r["lang_pred"] for r in languages.predict_languages(docs, nothing).collect()} == {"und"}
    assert languages.predict_languages(docs.limit(0), learned).count() == 0


def test_temperature_makes_scores_honest():
    random = np.random.default_rng(3)
    logits = random.normal(size=(4000, 3))
    labels = np.array([random.choice(3, p=languages.softmax(row)) for row in logits])
    assert languages.best_temperature(logits * 5, labels) == pytest.approx(5, rel=0.1)


def brute_clusters(rows: list[tuple[int, list[float]]], clusters: int, rounds: int, scale: int) -> dict:
    whole = {i: np.floor(np.array(v, float) * scale).astype(np.int64) for i, v in rows}
    order = sorted(whole, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    middle = [whole[i] for i in order[:clusters]]
    for turn in range(rounds + 1):
        nearest = {i: min((int(((v - c) ** 2).sum()), k) for k, c in enumerate(middle)) for i, v in whole.items()}
        if turn < rounds:
            for k in range(len(middle)):
                own = [whole[i] for i, (_, cluster) in nearest.items() if cluster == k]
                if own:
                    middle[k] = np.array([sum(map(int, column)) // len(own) for column in zip(*own)])
    return {i: (k, d, tuple(map(int, middle[k]))) for i, (d, k) in nearest.items()}


def test_clusters_equal_brute_force(spark):
    random = np.random.default_rng(9)
    rows = [(i, row.astype("f4").tolist()) for i, row in enumerate(random.normal(size=(600, 64)) * random.choice([0.1, 3], (600, 1)))]
    rows += [(700 + i, rows[0][1]) for i in range(30)]  # equal vectors, and so empty clusters
    odd = [(900, None), (901, [1.0] * 63), (902, [float("nan")] * 64), (903, [None] + [1.0] * 63), (904, [float("inf")] * 64), (905, [])]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<float>, cluster string").repartition(3)
    found = centroids.cluster_vectors(table, clusters=25, rounds=4, scale=100)
    assert {r["vec_id"]: (r["cluster"], r["distance"], tuple(r["centroid"])) for r in found.collect()} == brute_clusters(rows, 25, 4, 100)
    few = centroids.cluster_vectors(table.where("vec_id < 3"), clusters=25)
    assert sorted(r["distance"] for r in few.collect()) == [0, 0, 0]
    assert centroids.cluster_vectors(table.limit(0)).count() == 0


def test_bit_planes_give_exact_products():
    random = np.random.default_rng(2)
    a, b = random.integers(-4096, 4096, (50, 64)), random.integers(-4096, 4096, (7, 64))
    a[0], b[0] = -4096, 4095
    assert (centroids.unpack(centroids.planes(a, 13)) == a).all()
    assert (centroids.inner_products(centroids.planes(a, 13), centroids.planes(b, 13)) == a @ b.T).all()


def test_cluster_table_of_the_small_vectors(spark, small):
    rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{small}/embeddings.parquet").collect()]
    expected = brute_clusters(rows, 40, 5, 256)
    found = jobs.clustered_vectors(spark, small).collect()
    sums = Counter()
    for cluster, distance, _ in expected.values():
        sums[cluster] += distance
    digest = lambda centroid: hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
    assert {tuple(r) for r in found} == {(i, k, d, sums[k], sum(sums.values()), digest(c)) for i, (k, d, c) in expected.items()}
