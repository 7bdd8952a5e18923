"""Stages of a corpus pipeline: each takes documents and returns those it keeps.

A stage is called with (spark, docs, data_dir) and returns the columns of
``docs``; only the last one returns token ids instead.  Every row is judged by
itself, also where ids are missing or repeated; only rows that agree in id, text
and source are treated alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import byte_bpe, mixing, repeats, simhash, toxicity
from marquee.llm.jobs import held_out, table, tokenizer_file


def with_row(docs: DataFrame) -> DataFrame:
    """``docs`` and a column ``__row`` that tells rows apart, ordered by id with missing ids last."""
    return docs.withColumn("__row", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text", "source").alias("content")))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are likelier toxic than not."""
    learned = toxicity.learn(docs, table(spark, data_dir, "labels"), ~held_out(F.col("doc_id")))
    rows = with_row(docs)
    clean = toxicity.toxicity(rows, learned, "__row").where(F.col("score") < 0.5).select("__row")
    return rows.join(clean, "__row", "left_semi").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, once."""
    rows = with_row(docs)
    groups = simhash.near_duplicates(rows, "__row", shingle_words=3, max_distance=2)
    kept = groups.where(F.col("__row") == F.col("component_id")).select("__row")
    return rows.join(kept, "__row", "left_semi").dropDuplicates(["__row"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 200 bytes or more that stand in the corpus more than once."""
    rows = with_row(docs)
    left = repeats.without_repeats(rows, "__row", whole_characters=True).dropDuplicates(["__row"])
    cut = rows.join(left.select("__row", F.col("kept").cast("string").alias("__kept")), "__row")
    own = {"text": F.col("__kept"), "n_chars": F.char_length("__kept").cast("long")}
    return cut.select(*[own.get(c, F.col(c)).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    rows = with_row(docs)
    mixed = mixing.mix(rows, mixing.rotating_weights(docs), "__row").where(F.col("repetitions") > 0).dropDuplicates(["__row"])
    copies = mixed.select("__row", F.explode(F.sequence(F.lit(1), F.col("repetitions"))).alias("__copy"))
    return rows.join(copies, "__row").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """(doc_id, ids): byte-level BPE token ids of each document."""
    return byte_bpe.encode_texts(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
