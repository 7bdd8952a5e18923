"""Filter trials against the jobs that describe one index each."""

from __future__ import annotations

from marquee.plans import tuning


def test_an_empty_index_misses_everyone_and_fails(spark, small):
    (row,) = tuning.tune_filter(spark, small, min_votes=[10**12], with_specials=[True]).collect()
    assert (row["n_titles"], row["passed"], row["n_exact"], row["n_partial"]) == (0, False, 0, 0) and row["n_missed"] > 0
