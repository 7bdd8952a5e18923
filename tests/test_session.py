"""The shared work folder."""

from __future__ import annotations

import os

from marquee import session


def test_only_own_work_folders_are_cleared(spark, monkeypatch):
    monkeypatch.setattr(session, "_made", [])
    own, unused = session.fresh_location(spark, "test-own"), session.fresh_location(spark, "test-unused")
    other = f"{session.work_root(spark)}/test-other"
    for path in (own, other):
        spark.range(3).write.mode("overwrite").parquet(path)
    assert session.clear_work(spark) == 1
    assert not os.path.exists(own) and not os.path.exists(unused) and os.path.exists(other)
    assert session.clear_work(spark) == 0
