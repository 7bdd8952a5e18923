"""Every column of the jobs' tables, worked out again from small made-up inputs."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

from marquee.llm import byte_bpe, jobs


def made_up_documents() -> list[tuple]:
    random.seed(21)
    words = [f"{a}{b}" for a in ("Ka", "lo", "mi", "tér", "so") for b in ("n", "rA", "st", "vel", "x", "東")]
    text = lambda n: " ".join(random.choices(words, k=n))
    passage, texts = text(90), []
    for i in range(90):
        own = text(random.randrange(1, 120))
        texts.append(f"{own}\n{passage}. {text(9)}" if i % 10 == 0 else own)
    texts += texts[:8] + [texts[20] + " x", texts[21].upper(), None, "", " \t\n", "one", "One two", "a" * 3000, passage * 3]
    texts += ["Released under the MIT License", "you utter scum", "\x0bİ. ß…"]
    rows = [(3 * i + 1, t, ("en", "fr", None)[i % 3], ("web", "books", "code", None)[min(i % 7, 3)]) for i, t in enumerate(texts)]
    random.shuffle(rows)
    return rows


DOCUMENTS = made_up_documents()
TEXTS = {i: t or "" for i, t, _, _ in DOCUMENTS}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    docs = spark.createDataFrame(DOCUMENTS, "doc_id long, text string, lang string, source string")
    docs.repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int("scum" in t)) for i, t in TEXTS.items()]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def by_id(frame, key: str = "doc_id") -> dict:
    rows = frame.collect()
    found = {r[key]: tuple(x for x, name in zip(r, r.__fields__) if name != key) for r in rows}
    assert len(found) == len(rows)
    return found


def test_near_duplicate_groups(spark, folder):
    prints = {}
    for i, text in TEXTS.items():
        words = text.encode().lower().split()
        shingles = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:  # labels travel along links until nothing changes
        new = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
        if new == group:
            break
        group = new
    found = by_id(jobs.near_duplicate_documents(spark, folder))
    assert found == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    assert len(set(group.values())) < len(group) - 10


def test_repeated_bytes(spark, folder):
    data = {i: t.encode() for i, t in TEXTS.items()}
    count = Counter(d[k : k + 200] for d in data.values() for k in range(len(d) - 199))
    expected = {}
    for i, d in data.items():
        gone = np.zeros(len(d) + 1, bool)
        for k in range(len(d) - 199):
            if count[d[k : k + 200]] > 1:
                gone[k : k + 200] = True
        kept = bytes(b for b, g in zip(d, gone) if not g)
        spans = int((gone[:-1] & ~np.concatenate([[False], gone[:-2]])).sum()) if d else 0
        expected[i] = len(d), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()
    assert by_id(jobs.repeated_passages(spark, folder)) == expected
    assert sum(row[1] for row in expected.values()) > 5000


def test_license_notices(spark, folder):
    (found,) = jobs.license_notices(spark, folder).collect()
    assert TEXTS[found["doc_id"]] == "Released under the MIT License"
    assert (found["license"], found["coverage"], found["begin"], found["end"]) == ("MIT", 1.0, 0, 30)


def test_toxicity_columns(spark, folder):
    found = by_id(jobs.toxicity_scores(spark, folder))
    assert found.keys() == TEXTS.keys()
    for i, (held_out, score, predicted) in found.items():
        assert held_out == (zlib.crc32(str(i).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)


def test_token_files(spark, folder):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected, start = {}, 0
    for i in sorted(TEXTS):
        ids = [*library.encode(TEXTS[i], add_special_tokens=False).ids, 1]
        expected[i] = start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert by_id(jobs.packed_tokens(spark, folder)) == expected


def test_source_mix(spark, folder):
    size = {i: len(t.encode().split()) for i, t in TEXTS.items()}
    source = {i: s for i, _, _, s in DOCUMENTS}
    sizes = Counter()
    for i, n in size.items():
        sizes[source[i]] += n
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: k % 3 + 1 for k, s in enumerate(order)}
    target, total = {}, float(sum(sizes.values()))
    while True:  # a source above its limit stops there, and the rest is shared again
        free = [s for s in order if s not in target]
        share = (total - sum(target.values())) / sum(weight[s] for s in free)
        above = [s for s in free if share * weight[s] > 3 * sizes[s]]
        if not above:
            target |= {s: share * weight[s] for s in free}
            break
        target |= {s: 3.0 * sizes[s] for s in above}
    found, taken = by_id(jobs.mixed_documents(spark, folder)), Counter()
    assert found.keys() == TEXTS.keys()
    for i, row in found.items():
        assert row[:2] == (size[i], sizes[source[i]]) and row[2] == pytest.approx(target[source[i]])
        assert 0 <= row[3] <= 3 * size[i]
        taken[source[i]] += row[3]
    assert all(abs(taken[s] - target[s]) <= max(size.values()) for s in order)
    assert by_id(jobs.mixed_documents(spark, folder)) == found


def test_archive(spark, folder):
    rows = [(i, f"http://example.org/{i}", t) for i, t, _, _ in DOCUMENTS]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    last = defaultdict(int)
    for i, text in TEXTS.items():
        last[text] = max(last[text], i)
    expected = {}
    for i, text in TEXTS.items():
        digest = base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
        kind = ("response", None) if last[text] == i else ("revisit", last[text])
        expected[i] = len(text.encode()), digest, *kind
    assert by_id(jobs.archived_pages(spark, folder), "page_id") == expected


def test_byte_bpe(spark, folder):
    ranks = byte_bpe.parse_ranks(open(jobs.tokenizer_file("byte_bpe_50k.tiktoken"), "rb").read())
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    expected = {}
    for i, text in TEXTS.items():
        ids = library.encode_ordinary(text)
        digest = hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        expected[i] = len(ids), digest, hashlib.sha256(text.encode()).hexdigest()
    assert by_id(jobs.byte_bpe_documents(spark, folder)) == expected


def test_vector_searches(spark, folder):
    random = np.random.default_rng(6)
    vectors = {int(i): random.normal(size=12).astype("f4").astype(float) for i in random.choice(3000, 120, replace=False)}
    vectors |= {100: np.ones(12), 200: np.ones(12), 300: np.full(12, -2.0)}
    rows = [(i, v.tolist()) for i, v in vectors.items()] + [(400, None), (500, [float("nan")] * 12), (600, [0.0] * 12)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{folder}/embeddings.parquet")

    def nearest(table: dict, every: int, k: int, score) -> set[tuple]:
        found = set()
        for q in (i for i in table if i % every == 0):
            best = sorted((-score(table[q], v), i) for i, v in table.items() if i != q)[:k]
            found |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
        return found

    whole = {i: np.floor(1024 * v).astype(np.int64) for i, v in (vectors | {600: np.zeros(12)}).items()}
    found = {tuple(r) for r in jobs.exact_neighbours(spark, folder).collect()}
    assert found == nearest(whole, 100, 10, lambda a, b: int(a @ b))
    # So few vectors are one part, and the search is exact.
    found = {(*r[:3], round(r[3], 9)) for r in jobs.near_neighbours(spark, folder).collect()}
    assert found == nearest(vectors, 20, 20, lambda a, b: round(float(a @ b), 9))
