"""Scalar helpers: lenient parsing, stripping and answer matching."""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee.functions.numeric import lenient_double, lenient_flag
from marquee.functions.text import lookup_key, split_words
from marquee.operators.evaluation import answer_match, evaluate_runs


def test_lenient_numbers(spark):
    texts = ["2024.0", " 1999", "1e3", "-10", "abc", "NaN", "19 85", "1,5", "90 min", "", None, "45.5"]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = [r[0] for r in df.select(lenient_double("t")).collect()]
    assert got == [2024.0, 1999.0, 1000.0, -10.0, None, None, None, None, None, None, None, 45.5]
    flags = [r[0] for r in spark.createDataFrame([(t,) for t in ["0", "1", "2", "x", None, "1.0"]], "t STRING")
             .select(lenient_flag("t")).collect()]
    assert flags == [0, 1, 2, 0, 0, 1]


def test_only_decimal_numbers_parse(spark):
    texts = {"10d": None, "10f": None, "0x1p3": None, " 1e3 ": 1000.0, "-10": -10.0, "+.5": 0.5, "7.": 7.0, "NaN": None, "": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", lenient_double("t")).collect()
    assert dict(map(tuple, rows)) == texts


def test_keys_and_words(spark):
    df = spark.createDataFrame([("  The  Long\tHarbor \n",)], "t STRING")
    row = df.select(lookup_key("t").alias("k"), split_words(F.lower("t")).alias("w")).first()
    assert row["k"] == "the  long\tharbor"
    assert row["w"] == "  The  Long\tHarbor \n".lower().split()


def test_answer_match_edge_rows(spark):
    # Made-up evaluation rows: padding, case, null struct, missing case, repeats.
    cases = spark.createDataFrame(
        [(1, ("q1",), ("  Paris ",)), (1, ("q1",), ("  Paris ",)), (2, ("q2",), ("",)), (3, ("q3",), None),
         (4, None, ("Rome",))],
        "case_id BIGINT, inputs STRUCT<question: STRING>, expectations STRUCT<expected_response: STRING>",
    )
    outputs = spark.createDataFrame(
        [("r", 1, "It is PARIS."), ("r", 2, "anything"), ("r", 3, "x"), ("r", 4, None), ("r", 9, "Paris"),
         ("s", 1, "Lyon")],
        "run_id STRING, case_id BIGINT, outputs STRING",
    )
    got = {(r["run_id"], r["case_id"]): r["score"] for r in answer_match(outputs, cases).collect()}
    assert got == {("r", 1): 1.0, ("r", 2): 0.0, ("r", 3): 0.0, ("r", 4): 0.0, ("r", 9): 0.0, ("s", 1): 0.0}
    means = {r["run_id"]: (r["n_cases"], r["mean_match"]) for r in evaluate_runs(outputs, cases).collect()}
    assert means == {"r": (5, 0.2), "s": (1, 0.0)}


def test_predictor_runs_on_executors_and_is_scored(spark):
    from marquee.operators.evaluation import predict_answers

    # Made-up questions and expectations for the test; the predictor echoes
    # the question, so a case matches when its expectation is in the question.
    cases = spark.createDataFrame(
        [(1, ("Who directed Paris Nights?",), ("paris",)), (2, ("Year?",), ("1999",)), (2, ("Year?",), ("1999",))],
        "case_id BIGINT, inputs STRUCT<question: STRING>, expectations STRUCT<expected_response: STRING>",
    )
    outputs = predict_answers(cases, lambda questions: questions.str.upper(), "echo")
    assert sorted((r["case_id"], r["outputs"]) for r in outputs.collect()) == [
        (1, "WHO DIRECTED PARIS NIGHTS?"),
        (2, "YEAR?"),
    ]
    means = evaluate_runs(outputs, cases).collect()
    assert [(r["run_id"], r["n_cases"], r["mean_match"]) for r in means] == [("echo", 2, 0.5)]
