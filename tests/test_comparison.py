"""Reviews of the next dump's index, worked out again from collected answers."""

from __future__ import annotations

import pytest

from marquee.plans import comparison
from marquee.plans.context import Catalogue


def test_compared_runs_hold_each_runs_own_values(spark, medium):
    rows = {r["metric"]: r for r in comparison.compare_runs(spark, medium).collect()}
    for column, dump in (("old_value", ""), ("new_value", comparison.NEXT_DUMP)):
        processed = Catalogue(spark, medium, dump=dump).processed.collect()
        assert rows["data.n_titles"][column] == rows["n_titles"][column] == len(processed)
        movies = sum(r["titleType"] == "movie" for r in processed)
        assert rows["data.title_type_counts.movie"][column] == movies
        assert rows["max_votes"][column] == max(r["numVotes"] for r in processed)
