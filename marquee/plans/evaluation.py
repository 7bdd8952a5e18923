"""Evaluation jobs: per-answer match scores and per-run means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import evaluation as ev
from marquee.plans.context import Catalogue


def answer_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each recorded answer 1.0 when it contains its case's expected response."""
    c = Catalogue(spark, data_dir)
    return ev.answer_match(c.table("eval_outputs"), c.table("eval_cases"))


def evaluate_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean answer-match score and scored-row count per evaluation run."""
    c = Catalogue(spark, data_dir)
    return ev.evaluate_runs(c.table("eval_outputs"), c.table("eval_cases"))


# SQL statements of the same results, for checking the jobs against DuckDB.


def _normalized_sql(col: str) -> str:
    return f"lower(regexp_replace(COALESCE({col}, ''), '^\\s+|\\s+$', '', 'g'))"


ANSWER_SCORES_SQL = f"""WITH c AS (
  SELECT DISTINCT ON (case_id) case_id, expectations.expected_response AS expected FROM eval_cases)
SELECT o.run_id, o.case_id,
       CASE WHEN length({_normalized_sql('expected')}) > 0
             AND contains({_normalized_sql('o.outputs')}, {_normalized_sql('expected')}) THEN 1.0 ELSE 0.0 END AS score
FROM eval_outputs o LEFT JOIN c ON o.case_id = c.case_id"""

RUN_MEANS_SQL = f"""WITH s AS ({ANSWER_SCORES_SQL})
SELECT run_id, count(*) AS n_cases, round(avg(score), 4) AS mean_match FROM s GROUP BY run_id"""
