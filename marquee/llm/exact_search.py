"""Exact top-k search by inner product over integer vectors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.texts import settle
from marquee.llm.tiles import merge_lists, pack, search_tiles, usable


def distinct_rows(vectors: DataFrame) -> DataFrame:
    """(id, mark, vector) of (id, vector), where rows that agree in both count once."""
    return vectors.groupBy("id", F.xxhash64("vector").alias("mark")).agg(F.min("vector").alias("vector"))


def usable_rows(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, vector) of rows with an id and a usable vector."""
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    return rows.where(usable(F.col("vector")) & F.col("id").isNotNull())


def exact_top_k(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    scale: int = 1024,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best other rows of every query row.

    Components become floor(scale * x) and scores are integer inner products,
    ties to the smaller id.  ``is_query`` is a condition on the column ``id``.
    Rows without an id and vectors that are null, empty or hold a null or
    non-finite component take no part; vectors of different lengths are never
    compared.  Rows that agree in id and integers count once; each other row with
    a shared id is a query and a candidate of its own.  With fewer than k
    candidates a query gets all of them, an empty table gives an empty result,
    and other columns are not read.
    """
    spark = vectors.sparkSession
    rows = usable_rows(vectors, id_column, vector_column)
    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("double"))
    whole = settle(distinct_rows(rows.select("id", whole.alias("vector"))), "integers")
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = pack(whole).withColumn("share", F.pmod(F.xxhash64("ids"), F.lit(shares)))
    queries = pack(whole.where(is_query).coalesce(max(1, shares // 8))).select(
        F.col("ids").alias("query_ids"),
        F.col("rows").alias("queries"),
        "width",
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))).alias("share"),
    )
    pairs = queries.join(shards, ["share", "width"])
    return merge_lists(search_tiles(pairs, k, integers=True), k)
