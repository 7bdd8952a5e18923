"""Seed resolution rules and the exact containment joins."""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee.functions.text import lookup_key
from marquee.operators import lookup
from marquee.operators.lookup import contained_pairs, containing_pairs, resolve_seeds, title_keys


def _index(spark):
    # Made-up titles for the test, with namesakes and symbols.
    titles = [
        ("tt0000001", "The Long Harbor"),
        ("tt0000002", "the long harbor "),
        ("tt0000003", "Harbor"),
        ("tt0000004", "Night Harbor Lights"),
        ("tt0000005", "Ash"),
        ("tt0000006", "Ask"),
        ("tt0000007", "50% Off_Sale"),
    ]
    df = spark.createDataFrame(titles, "tconst STRING, title STRING")
    return df.select("tconst", "title", lookup_key("title").alias("title_key"))


def test_resolution_order(spark):
    index = _index(spark)
    keys = title_keys(index)
    reqs = spark.createDataFrame(
        [
            (1, "anything", "tt0000004"),  # id wins
            (2, "  THE LONG HARBOR\t", None),  # exact key, smallest tconst
            (3, "Harbor Lights at Night", "tt9999999"),  # unknown id, key 'harbor' inside query
            (4, "long harb", ""),  # query inside a key: shortest key containing it
            (5, "   ", None),  # blank: not found
            (6, None, None),  # null title: not found
            (7, "zzz", None),  # nothing contains or is contained
            (8, "as", None),  # 'ash' and 'ask' tie on length: smaller tconst
            (9, "off_sale", None),  # '_' and '%' are literal characters
        ],
        "request_id BIGINT, title STRING, tconst STRING",
    )
    got = {r["request_id"]: r for r in resolve_seeds(reqs, index, keys, "request_id").collect()}
    assert (got[1]["seed_tconst"], got[1]["matched_by"]) == ("tt0000004", "id")
    assert (got[2]["seed_tconst"], got[2]["matched_by"]) == ("tt0000001", "exact")
    assert (got[3]["seed_tconst"], got[3]["matched_by"]) == ("tt0000003", "partial")
    assert (got[4]["seed_tconst"], got[4]["matched_by"]) == ("tt0000001", "partial")
    assert got[5]["seed_tconst"] is None and got[5]["error"] == "Title not found: '   '"
    assert got[6]["seed_tconst"] is None and got[6]["error"] == "Title not found: ''"
    assert got[7]["error"] == "Title not found: 'zzz'"
    assert got[8]["seed_tconst"] == "tt0000005"
    assert got[9]["seed_tconst"] == "tt0000007"


def test_containment_joins_match_brute_force(spark):
    words = ["the", "he", "harbor", "a", "ab", "abc", "xabcx", "c", "bca", "long harbor", "the long harbor", "é", "café"]
    q = spark.createDataFrame([(w,) for w in words], "q STRING")
    t = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "t STRING, id INT")
    got_a = {(r["q"], r["t"]) for r in contained_pairs(q, t).collect()}
    got_b = {(r["q"], r["t"]) for r in containing_pairs(q, t).collect()}
    assert got_a == {(a, b) for a in words for b in words if a in b}
    assert got_b == {(a, b) for a in words for b in words if b in a}


def test_requests_for_hot_titles_are_dealt_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(lookup, "REQUESTS_PER_TASK", 10)
    # Made-up requests: most ask for "a", some for "b", one for nothing listed, one has no id.
    asked = [(i, "a" if i % 7 else "b") for i in range(200)] + [(200, "c"), (None, "a"), (3, None)]
    requests = spark.createDataFrame(asked, "id long, key string")
    lists = spark.createDataFrame([("a", [1, 2]), ("b", [3]), ("d", [4])], "key string, found array<int>")
    joined = lookup.join_lists(requests, lists, "key", "id")
    found = {"a": [1, 2], "b": [3]}
    expected = sorted(((i, k, found[k]) for i, k in asked if k in found), key=str)
    assert sorted(((r["id"], r["key"], r["found"]) for r in joined.collect()), key=str) == expected
