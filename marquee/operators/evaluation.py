"""Scoring recorded answers of evaluation runs against expected responses.

Scorers are column functions, so scoring is a projection and the per-run
means one grouped aggregation.  Producing answers is the caller's business: a
predictor can be applied with ``mapInPandas`` (see ``predict_answers``).
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import strip_ws
from marquee.sources.shipping import ship_by_value

ship_by_value(sys.modules[__name__])


def normalized(col: Column) -> Column:
    """Null-safe stripped, lower-cased text (null becomes empty)."""
    return F.lower(strip_ws(F.coalesce(col, F.lit(""))))


def expected_response_match(outputs: Column, expected: Column) -> Column:
    """1.0 when the non-empty normalized expectation occurs in the normalized output."""
    e = normalized(expected)
    o = normalized(outputs)
    return F.when((F.length(e) > 0) & o.contains(e), F.lit(1.0)).otherwise(F.lit(0.0))


def expected_texts(cases: DataFrame) -> DataFrame:
    """(case_id, expected_response), each case once."""
    return cases.select("case_id", F.col("expectations.expected_response").alias("expected")).dropDuplicates(
        ["case_id"]
    )


def answer_match(outputs: DataFrame, cases: DataFrame) -> DataFrame:
    """One score per recorded answer; answers without a case score 0.0."""
    joined = outputs.join(expected_texts(cases), on="case_id", how="left")
    return joined.select("run_id", "case_id", expected_response_match(F.col("outputs"), F.col("expected")).alias("score"))


def evaluate_runs(
    outputs: DataFrame,
    cases: DataFrame,
    scorers: dict[str, Callable[[Column, Column], Column]] | None = None,
) -> DataFrame:
    """Mean of each scorer per run, with the number of scored rows."""
    scorers = scorers or {"mean_match": expected_response_match}
    joined = outputs.join(expected_texts(cases), on="case_id", how="left")
    scored = joined.select(
        "run_id", *[fn(F.col("outputs"), F.col("expected")).alias(name) for name, fn in scorers.items()]
    )
    return scored.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_cases"), *[F.round(F.avg(name), 4).alias(name) for name in scorers]
    )


def predict_answers(
    cases: DataFrame, predict: Callable[[pd.Series], pd.Series], run_id: str
) -> DataFrame:
    """Apply a caller's predictor to every question, batch by batch on executors."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pd.DataFrame(
                {"run_id": run_id, "case_id": pdf["case_id"], "outputs": predict(pdf["question"]).astype(object)}
            )

    questions = cases.select("case_id", F.col("inputs.question").alias("question")).dropDuplicates(["case_id"])
    return questions.mapInPandas(run, "run_id STRING, case_id BIGINT, outputs STRING")
