"""Prepare a training corpus from raw documents, one stage after another.

Each stage reads what its predecessor kept and is written before the next one
starts, so a lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marquee.llm import stages
from marquee.llm.texts import settle

STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", stages.drop_toxic),
    ("near-duplicates", stages.drop_near_duplicates),
    ("repeated passages", stages.cut_repeated_passages),
    ("source mix", stages.mix_sources),
    ("token ids", stages.encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of the corpus that the stages make of the table ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = settle(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
