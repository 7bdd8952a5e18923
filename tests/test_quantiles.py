"""Exact quantiles and summaries against NumPy."""

from __future__ import annotations

import math

import numpy as np
import pytest

from marquee.operators import profile as prof
from marquee.operators.quantiles import exact_quantiles, summaries, value_counts

PROBABILITIES = [0.0, 0.1, 0.25, 0.5, 0.9, 0.99, 1.0]


def test_summaries_of_many_shapes_match_numpy(spark):
    rng = np.random.default_rng(5)
    columns = {
        "heavy_tail": np.floor(rng.pareto(0.7, 3000) * 5),
        "both_signs": rng.normal(0, 1e-3, 3000),
        "huge": rng.normal(0, 1, 3000) * 10.0 ** rng.integers(-200, 200, 3000),
        "one_hot_value": np.where(rng.random(3000) < 0.9, 7.0, rng.random(3000) * 10),
        "close_together": 1e9 + rng.random(3000),
    }
    rows = [tuple(map(float, r)) for r in zip(*columns.values())]
    df = spark.createDataFrame(rows, ", ".join(f"{c} DOUBLE" for c in columns)).repartition(4)
    found = {r["column"]: r for r in summaries(value_counts(df, list(columns)), PROBABILITIES).collect()}
    assert found.keys() == columns.keys()
    for name, values in columns.items():
        assert found[name]["quantiles"] == pytest.approx(list(np.quantile(values, PROBABILITIES)), rel=1e-12), name
        assert (found[name]["count"], found[name]["min"], found[name]["max"]) == (3000, values.min(), values.max())
        if name != "huge":
            assert found[name]["mean"] == pytest.approx(values.mean(), rel=1e-9, abs=1e-15)
            assert found[name]["std"] == pytest.approx(values.std(ddof=1), rel=1e-6)


def test_nulls_infinities_and_nan(spark):
    values = [None, 2.0, float("inf"), float("-inf"), float("nan"), 1.0]
    df = spark.createDataFrame([(v,) for v in values], "v DOUBLE")
    low, second, middle, fourth, top = exact_quantiles(value_counts(df, ["v"]), [0, 0.25, 0.5, 0.75, 1]).first()["quantiles"]
    assert (low, second, middle, fourth) == (-math.inf, 1.0, 2.0, math.inf) and math.isnan(top)


def test_columns_without_values_keep_their_row(spark):
    df = spark.createDataFrame([(3, None), (None, None)], "a INT, b INT")
    rows = {r["column"]: tuple(r)[1:] for r in prof.describe_numeric(df, ["a", "b"]).collect()}
    assert rows == {"a": (1, 3.0, None, 3.0, 3.0, 3.0, 3.0, 3.0), "b": (0, *[None] * 7)}
    assert set(prof.vote_stats(df.select(df.b.alias("numVotes"))).first()) == {None}
