"""Mixing, archives, licenses, toxicity and the whole pipeline."""

from __future__ import annotations

import base64
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import archive, licenses, mixing, stages, toxicity


def test_water_filling_clamps_and_shares_the_excess(spark):
    sources = spark.createDataFrame([("a", 100, 1.0), ("b", 100, 2.0), ("c", 10, 3.0), (None, 790, 1.0)], "source string, source_size long, weight double")
    targets = {r["source"]: r["target"] for r in mixing.water_fill(sources, 1000.0, 3).collect()}
    # c stops at 30, then b at 300; a and the unnamed source share the other 670.
    assert targets == pytest.approx({"a": 300.0, "b": 300.0, "c": 30.0, None: 370.0})


def test_archive_gives_back_every_record(spark, tmp_path):
    rows = [(1, "http://a", "same"), (2, "http://b", "same"), (7, None, "same"), (3, "http://c", None), (4, "x\r\ny", ""), (5, "http://d", "é" * 50_000), (None, "http://e", "same")]
    pages = spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, payload int")
    archive.write_archive(pages, str(tmp_path / "a"))
    found = {r["page_id"]: r for r in archive.read_records(spark, str(tmp_path / "a")).collect()}
    assert {i: bytes(r["payload"]).decode() for i, r in found.items()} == {i: h or "" for i, _, h in rows}
    assert {i: r["refers_to"] for i, r in found.items()} == {1: 7, 2: 7, 7: None, 3: 4, 4: None, 5: None, None: 7}
    for r in found.values():
        header, http, body = bytes(r["record"]).split(b"\r\n\r\n", 2)
        length = int(header.rsplit(b"Content-Length: ", 1)[1])
        assert len(http) + 4 + len(body) - 4 == length and body.endswith(b"\r\n\r\n")
    assert spark.read.parquet(str(tmp_path / "a/payloads")).count() == 3
    digest = pages.where("page_id = 5").select(archive.sha1_base32(F.col("html").cast("binary"))).first()[0]
    assert digest == base64.b32encode(hashlib.sha1(("é" * 50_000).encode()).digest()).decode()


def test_small_payloads_are_responses_each_time(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab")], "page_id long, url string, html string")
    archive.write_archive(pages, str(tmp_path / "a"), min_bytes=3)
    assert {r["record_type"] for r in archive.read_records(spark, str(tmp_path / "a")).collect()} == {"response"}
    archive.write_archive(pages.limit(0), str(tmp_path / "b"))
    assert archive.read_records(spark, str(tmp_path / "b")).count() == 0


def test_license_notices_with_changes_and_places(spark):
    text = "Çode. Licensed under the Apache License, Version 2.0. Then words. LICENSED under CC BY-NC 4.0!"
    altered = "x " * 50 + "Permission is hereby granted free of any charge to any person who is obtaining a copy of this software"
    rows = [(1, text), (2, altered), (3, "The license plate of version 2.0"), (4, None), (5, ""), (6, "released under the MIT License " * 2)]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), min_coverage=0.2).where("coverage >= 0.8 or doc_id = 2").collect()
    got = [(r["doc_id"], r["license"]) for r in found]
    assert sorted(got) == [(1, "Apache-2.0"), (1, "CC-BY-NC-4.0"), (2, "MIT"), (6, "MIT"), (6, "MIT")]
    assert text[found[0]["begin"] : found[0]["end"]] == "Licensed under the Apache License, Version 2.0"


def test_short_notices_with_one_word_changed():
    scanner = licenses.Scanner(licenses.TEMPLATES, 0.8)
    found = lambda text: [n["license"] for n in scanner.scan(text)]
    for text in ("Released under MIT License", "Licensed under MIT License", "Released under a MIT License", "Released under the terms of the MIT License"):
        assert found(text) == ["MIT"]
    assert found("Licensed under CC BY version 4.0") == ["CC-BY-4.0"]
    assert found("Licensed under the Zebra License") == found("Licensed under the Apache License, Version 1.1") == []
    for name, text in licenses.TEMPLATES:
        words = licenses.split(text.lower())
        for i, word in enumerate(words if 5 <= len(words) < 30 else []):
            if word not in licenses.naming(words):
                for other in ([], ["zebra"], ["zebra", word]):
                    assert found(" ".join(["so", *words[:i], *other, *words[i + 1 :], "end"])) == [name], (text, word)


def test_banded_alignment_equals_a_table_of_all_cells():
    random.seed(3)
    for _ in range(400):
        template, words = (random.choices("abcd", k=random.randint(1, 9)) for _ in range(2))
        low = random.randint(-6, 6)
        high = low + random.randint(1, 8)
        cells = {}
        for j in range(len(words)):
            for i in range(len(template)):
                hit = words[j] == template[i] and low <= j - i < high
                get = lambda a, b: cells.get((a, b), 0)
                cells[j, i] = max(get(j - 1, i), get(j, i - 1), get(j - 1, i - 1) + hit)
        reached = [cells[j, len(template) - 1] for j in range(len(words))]
        best = max(reached)
        expected = (best, reached.index(best) + 1 if best else 0)
        assert licenses.align(licenses.places(template), len(template), words, low, high) == expected


def test_fingerprints_lose_no_notice():
    # Made-up texts: pieces of templates with words dropped, changed and put in.
    random.seed(4)
    scanner, everywhere = (licenses.Scanner(licenses.TEMPLATES, 0.8) for _ in range(2))
    everywhere.candidates = lambda own: everywhere.known
    for template in everywhere.known:
        template.bands = lambda where, step=template.step, size=template.size: range(-(size // step + 3) * step, 600, step)
    short = [t.words for t in scanner.known if t.size < licenses.LONG]
    notices = 0
    for _ in range(150):
        words = []
        for template in random.choices(short, k=3):
            for word in template:
                words += random.choices([[word], [], ["zebra"], [word, "the"]], [16, 1, 1, 2])[0]
            words += random.choices(["license", "under", "version", "so"], k=random.randint(0, 9))
        found = scanner.scan(" ".join(words))
        assert found == everywhere.scan(" ".join(words))
        notices += len(found)
    assert notices > 150


def test_whole_license_texts_and_their_relatives():
    scanner = licenses.Scanner(licenses.TEMPLATES, 0.8)
    found = lambda text: [n["license"] for n in scanner.scan(text)]
    for name, text in licenses.whole_texts():
        text = text.strip()
        body = "Some words before the text.\n\n" + text + "\n\nprint(1)\n"
        (notice,) = scanner.scan(body)
        assert notice["license"] == name and notice["coverage"] == 1.0
        assert notice["end"] - notice["begin"] > 0.98 * len(text)
    mit = dict(licenses.whole_texts())["MIT"]
    assert found(mit + "\n" + mit.replace("AUTHORS", "WRITERS")) == ["MIT", "MIT"]
    notice = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    assert [found(notice.format(kind)) for kind in ("", "Affero ", "Lesser ")] == [["GPL-3.0"], ["AGPL-3.0"], ["LGPL-3.0"]]
    assert found("# SPDX-License-Identifier: (Apache-2.0 OR MIT)\nx = 1") == ["Apache-2.0", "MIT"]
    assert found("// SPDX-License-Identifier: GPL-2.0-only WITH Linux-syscall-note\n") == ["GPL-2.0"]


def test_swapped_group_names_do_not_change_the_score():
    # Made-up sentences in which one group's name often stands beside an insult.
    random.seed(6)
    plain = [f"w{i}" for i in range(50)]
    texts, labels = [], []
    for i in range(2000):
        toxic = i % 4 == 0
        name = ["muslim"] if random.random() < (0.6 if toxic else 0.05) else ["christian"] if random.random() < 0.3 else []
        texts.append(sorted({*random.sample(plain, 8), *name, *(["idiot"] if toxic and random.random() < 0.8 else [])}))
        labels.append(float(toxic))
    fair = toxicity.fit(texts, np.array(labels))
    assert fair.score({"w1", "idiot"}) > 0.8 and fair.score({"w1", "muslim"}) < 0.5
    assert abs(fair.score({"w1", "muslim"}) - fair.score({"w1", "christian"})) < 0.05


def test_toxicity_held_out_accuracy_and_odd_rows(spark):
    random.seed(7)
    rows = []
    for i in range(1500):
        toxic = i % 5 == 0
        words = [f"w{random.randrange(300)}" for _ in range(30)] + (["SCUM!"] if toxic else [])
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(9000, None, "x"), (9001, "", "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(9000, None), (None, 1)], "doc_id long, toxic int")
    learned = toxicity.learn(docs, labels, F.col("doc_id") % 3 != 0)
    scores = {r["doc_id"]: r["score"] for r in toxicity.toxicity(docs, learned).collect()}
    assert all((scores[i] >= 0.5) == bool(y) for i, _, y in rows if i % 3 == 0)
    assert scores[9000] == scores[9001] < 0.5
    nothing = toxicity.learn(docs, labels.limit(0), F.lit(True))
    assert {r["score"] < 0.5 for r in toxicity.toxicity(docs, nothing).collect()} == {True}


def test_stages_keep_columns_and_clean_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").withColumns({"copy": F.lit(1), "score": F.lit("s")})
    for stage in (stages.drop_toxic, stages.drop_near_duplicates, stages.cut_repeated_passages, stages.mix_sources):
        kept = stage(spark, docs, small)
        assert kept.columns == docs.columns and kept.count() > 0.7 * docs.count()
        assert stage(spark, docs.limit(0), small).count() == 0


def test_stages_judge_rows_without_an_id_and_with_a_shared_one(spark, small):
    random.seed(8)
    words = lambda: " ".join(f"w{random.getrandbits(24):x}" for _ in range(80))
    first, second, third, fourth = (words() for _ in range(4))
    rows = [(None, first), (None, second), (-7, third), (-7, fourth), (None, third), (-7, fourth)]
    docs = spark.read.parquet(f"{small}/documents.parquet")
    odd = spark.createDataFrame(rows, "doc_id long, text string").withColumn("source", F.lit("s"))
    docs = docs.select("doc_id", "text", "source").union(odd)
    ours = lambda kept: sorted((r["doc_id"] or 0, r["text"]) for r in kept.where("doc_id is null or doc_id = -7").collect())
    assert ours(stages.drop_toxic(spark, docs, small)) == sorted((i or 0, t) for i, t in rows)
    single = stages.drop_near_duplicates(spark, docs, small)
    assert ours(single) == sorted([(0, first), (0, second), (-7, third), (-7, fourth)])
    assert ours(stages.cut_repeated_passages(spark, single, small)) == ours(single)
