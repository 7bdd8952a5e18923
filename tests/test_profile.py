"""Statistics and histograms against pandas and NumPy computed directly."""

from __future__ import annotations

import numpy as np
import pandas as pd

from marquee.operators import profile as prof


def test_histogram_edges_and_counts(spark):
    values = [1.0 + 0.1 * i for i in range(91)] + [10.0, 10.0]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v DOUBLE")
    got = prof.histogram(df, "v", 50).orderBy("bin").collect()
    lo, hi = min(values), max(values)
    edges = [lo + i * ((hi - lo) / 50) for i in range(50)] + [hi]
    expected = [0] * 50
    for v in values:
        i = next(j for j in range(50) if edges[j] <= v < edges[j + 1]) if v < hi else 49
        expected[i] += 1
    assert [r["count"] for r in got] == expected
    assert [r["lower"] for r in got] == edges[:50]
    assert [r["upper"] for r in got] == edges[1:]


def test_constant_histogram_widens(spark):
    df = spark.createDataFrame([(5.0,), (5.0,)], "v DOUBLE")
    got = prof.histogram(df, "v", 4).orderBy("bin").collect()
    assert got[0]["lower"] == 4.5 and got[-1]["upper"] == 5.5
    assert sum(r["count"] for r in got) == 2


def test_rating_moments_match_pandas(spark):
    rng = np.random.default_rng(1)
    vals = np.round(rng.normal(6.5, 1.3, 300), 1)
    df = spark.createDataFrame([(float(v),) for v in vals], "averageRating DOUBLE")
    row = prof.rating_stats(df).first()
    s = pd.Series(vals)
    assert row["skew"] == round(s.skew(), 4)
    assert row["kurtosis"] == round(s.kurt(), 4)
    assert row["median"] == round(s.median(), 4)
    assert row["q25"] == round(s.quantile(0.25), 4)


def test_moments_of_tiny_and_constant_inputs(spark):
    two = prof.rating_stats(spark.createDataFrame([(1.0,), (2.0,)], "averageRating DOUBLE")).first()
    assert two["skew"] is None and two["kurtosis"] is None and two["std"] is not None
    flat = prof.rating_stats(spark.createDataFrame([(3.0,)] * 5, "averageRating DOUBLE")).first()
    assert flat["skew"] == 0.0 and flat["kurtosis"] == 0.0
