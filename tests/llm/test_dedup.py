"""Near-duplicate groups and repeated passages against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from marquee.llm import repeats, simhash
from marquee.llm.components import components


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(10, 60)]
    star = [(500, i) for i in range(501, 540)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (3, 2), (2, 1), (1, 3)], "a long, b long")
    roots = {r["node"]: r["root"] for r in components(links).collect()}
    assert roots == {i: 10 for i in range(10, 61)} | {i: 500 for i in range(500, 540)} | {1: 1, 2: 1, 3: 1}


def test_components_of_no_links(spark):
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_fingerprint(text: str, n: int) -> int:
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_fingerprint_counts_repeated_shingles_and_short_texts():
    for text in ("", " \t\n", "One", "one two", "A b c d", "x y z x y z x y z", "é ü b c d", "w " * 5000):
        assert simhash.fingerprint(text.encode(), 3) % 2**64 == plain_fingerprint(text, 3)


@pytest.mark.parametrize(("distance", "crowded"), [(0, 32), (2, 0), (2, 3), (2, 1000), (4, 3), (4, 1000)])
def test_links_connect_exactly_what_is_near(spark, distance, crowded):
    random.seed(distance)
    base = [random.getrandbits(64) for _ in range(6)]
    prints = sorted({b ^ sum(1 << i for i in random.sample(range(64), random.randrange(6))) for b in base for _ in range(25)})
    signed = [p - 2**64 if p >> 63 else p for p in prints]
    links = simhash.linked_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), distance, crowded)
    found = {r["node"]: r["root"] for r in components(links).collect()}
    root = {p: p for p in signed}
    for _ in signed:
        for a in signed:
            for b in signed:
                if ((a ^ b) % 2**64).bit_count() <= distance:
                    root[a] = root[b] = min(root[a], root[b])
    assert {p: found.get(p, p) for p in signed} == root


def test_near_duplicates_of_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(400))
    rows = [(4, text, 1), (2, text.upper().replace("W", "w"), 1), (9, None, 1), (8, "", 1), (7, "  ", 1), (5, "alone here", 1), (5, "alone here", 1), (None, text, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    groups = Counter((r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(docs).collect())
    assert groups == Counter({(4, 2): 1, (2, 2): 1, (None, 2): 1, (9, 7): 1, (8, 7): 1, (7, 7): 1, (5, 5): 2})
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def plain_removed(texts: list[bytes]) -> list[np.ndarray]:
    n = repeats.LENGTH
    seen = Counter(t[i : i + n] for t in texts for i in range(len(t) - n + 1))
    masks = []
    for t in texts:
        mask = np.zeros(len(t), bool)
        for i in range(len(t) - n + 1):
            if seen[t[i : i + n]] > 1:
                mask[i : i + n] = True
        masks.append(mask)
    return masks


@pytest.mark.parametrize("crowding", [{}, {"sample": 1, "crowd": 2}])
def test_repeated_passages_equal_brute_force(spark, crowding):
    # Made-up texts: passages around the limit of 200 bytes, overlaps, runs of one letter.
    random.seed(1)
    word = lambda: "".join(random.choices("abcdeé", k=random.randrange(1, 9)))
    passages = [" ".join(word() for _ in range(90))[:n] for n in (150, 199, 200, 201, 260, 420)]
    texts = ["", None, "short", "a" * 700, "ab" * 150, "ab" * 101]
    for _ in range(60):
        parts = [random.choice(passages)[random.randrange(30) :] if random.random() < 0.6 else " ".join(word() for _ in range(40)) for _ in range(5)]
        texts.append(random.choice(["", " "]).join(parts))
    texts += texts[10:13]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, key int")
    found = {r["doc_id"]: r for r in repeats.without_repeats(docs, **crowding).collect()}
    raw = [(t or "").encode() for t in texts]
    for i, (text, mask) in enumerate(zip(raw, plain_removed(raw))):
        assert bytes(found[i]["kept"]) == bytes(b for b, gone in zip(text, mask) if not gone)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(int))).reshape(-1, 2)
        assert found[i]["removed"] == edges.tolist() and found[i]["n_bytes"] == len(text)
    for row in repeats.without_repeats(docs, whole_characters=True).collect():
        bytes(row["kept"]).decode()
    assert repeats.without_repeats(docs.limit(0)).count() == 0


def test_a_repeated_row_repeats_itself(spark):
    text = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text), (1, text), (2, "other " + text[:150])], "doc_id long, text string")
    assert sorted((r["doc_id"], len(r["kept"])) for r in repeats.without_repeats(docs).collect()) == [(1, 0), (1, 0), (2, 156)]


def test_edges_of_a_common_passage_do_not_meet_in_one_task(spark, monkeypatch):
    # Made-up texts: one passage with other words around it in each of them.
    random.seed(3)
    words = lambda n: " ".join(f"{random.getrandbits(32):x}" for _ in range(n))
    passage = words(60)
    docs = spark.createDataFrame([(i, f"{words(30)} {passage} {words(30)}") for i in range(6000)], "doc_id long, text string")
    written, settle = {}, repeats.settle
    monkeypatch.setattr(repeats, "settle", lambda frame, label: written.setdefault(label, settle(frame, label)))
    kept = repeats.without_repeats(docs).collect()
    assert len(kept) == 6000 and all(passage.encode() not in bytes(r["kept"]) and len(r["removed"]) == 1 for r in kept)
    assert all(r["n_bytes"] - len(r["kept"]) >= len(passage) for r in kept)
    together = Counter()
    for row in written["anchors"].where("kind = 'open'").collect():
        together.update(np.frombuffer(row["data"], repeats.SITE)["anchor"].tolist())
    assert max(together.values(), default=0) < 5000
