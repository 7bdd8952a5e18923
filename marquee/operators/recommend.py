"""Recommend answers for tables of requests.

A request is (id, title, top_k, tconst).  Invalid requests get one error row;
valid ones are resolved to a seed, and each distinct seed is scored against
the whole index once (however many requests name it) before the answers are
joined back to the requests.  One bad request never fails the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.numeric import floor_int
from marquee.operators.lookup import join_lists, resolve_seeds
from marquee.operators.neighbours import seed_vectors, top_k_neighbours
from marquee.session import work_root

DEFAULT_TOP_K = 10
MAX_TOP_K = 50
MAX_TITLE_CHARS = 500
INVALID = "invalid request"


def request_validity(requests: DataFrame) -> DataFrame:
    """Add ``top_k`` defaulted to 10 and a ``valid`` flag under the service rules."""
    top_k = F.coalesce(F.col("top_k"), F.lit(DEFAULT_TOP_K))
    n = F.length("title")
    valid = (
        F.col("title").isNotNull()
        & (n >= 1)
        & (n <= MAX_TITLE_CHARS)
        & (top_k >= 1)
        & (top_k <= MAX_TOP_K)
    )
    return requests.withColumn("top_k", top_k).withColumn("valid", F.coalesce(valid, F.lit(False)))


def answer_requests(
    requests: DataFrame,
    index: DataFrame,
    keys: DataFrame,
    id_col: str,
    max_k: int = MAX_TOP_K,
    validate: bool = True,
) -> DataFrame:
    """Ranked answers or one error row per request.

    ``requests``: (id_col, title, tconst, top_k) with one row per id.
    Output: id_col, query, rank, tconst, title, similarity_score, error --
    plus the internal ``seed_tconst`` for callers that summarise answers.
    """
    if validate:
        checked = request_validity(requests)
    else:
        checked = requests.withColumn("top_k", F.coalesce(F.col("top_k"), F.lit(DEFAULT_TOP_K))).withColumn(
            "valid", F.lit(True)
        )
    invalid = checked.where(~F.col("valid")).select(
        id_col,
        F.col("title").alias("query"),
        F.lit(None).cast("string").alias("seed_tconst"),
        F.lit(INVALID).alias("error"),
    )
    good = checked.where(F.col("valid"))
    # Resolution feeds three branches (errors, seeds, answers); materialize it
    # once in the checkpoint folder instead of re-running it for each.
    work_root(requests.sparkSession)
    resolved = resolve_seeds(good.select(id_col, "title", "tconst", "top_k"), index, keys, id_col).checkpoint()
    missing = resolved.where(F.col("seed_tconst").isNull()).select(
        id_col, F.col("title").alias("query"), "seed_tconst", "error"
    )
    found = resolved.where(F.col("seed_tconst").isNotNull())
    neighbours = top_k_neighbours(seed_vectors(found, index), index, max_k)
    # Requests outnumber seeds by far: each meets one row with all neighbours of its seed.
    lists = neighbours.groupBy("seed_tconst").agg(
        F.collect_list(F.struct("rank", "tconst", "title", "similarity_score")).alias("neighbours")
    )
    wanted = F.filter("neighbours", lambda x: x["rank"] <= F.col("top_k"))
    asked = found.select(id_col, F.col("title").alias("query"), "seed_tconst", "top_k")
    answered = join_lists(asked, lists, "seed_tconst", id_col)
    rows = answered.select(id_col, "query", "seed_tconst", F.inline(wanted)).select(
        id_col, "query", "rank", "tconst", "title", "similarity_score",
        F.lit(None).cast("string").alias("error"), "seed_tconst",
    )
    errors = invalid.unionByName(missing).select(
        id_col,
        "query",
        F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast("string").alias("tconst"),
        F.lit(None).cast("string").alias("title"),
        F.lit(None).cast("double").alias("similarity_score"),
        "error",
        "seed_tconst",
    )
    # Seeds whose every neighbour lies beyond top_k still answer with no rows,
    # exactly like a one-title index.
    return rows.unionByName(errors)


def cosine_scores(seeds: DataFrame, index: DataFrame, id_col: str) -> DataFrame:
    """Score every index row against each resolved seed (all rows, unrounded).

    ``seeds``: (id_col, seed_tconst).  The seed vectors are scored with the
    same blocked engine as top-k answers, keeping every score.
    """
    from marquee.operators.neighbours import block_scores

    vectors = seed_vectors(seeds, index)
    scores = block_scores(vectors, index, k=None, exclude_self=False)
    return seeds.select(id_col, "seed_tconst").join(scores, on="seed_tconst", how="inner").select(
        id_col, "seed_tconst", "tconst", "score"
    )


def enrich_answers(answers: DataFrame, metadata: DataFrame | None, with_type: bool = True) -> DataFrame:
    """Add display details of each recommended title; rows without metadata stay."""
    cols = ["year", "rating", "votes", "genres", "runtime_minutes"] + (["title_type"] if with_type else [])
    if metadata is None:
        out = answers
        for c, t in zip(cols, ["int", "double", "bigint", "string", "int", "string"]):
            out = out.withColumn(c, F.lit(None).cast(t))
        return out
    meta = metadata.select(
        F.col("tconst").alias("_mt"),
        floor_int("startYear").alias("year"),
        F.col("averageRating").alias("rating"),
        F.col("numVotes").alias("votes"),
        F.col("genres"),
        floor_int("runtimeMinutes").alias("runtime_minutes"),
        F.col("titleType").alias("title_type"),
    )
    joined = answers.join(meta, answers["tconst"] == meta["_mt"], "left")
    return joined.select(*answers.columns, *cols)


def request_summary(answers: DataFrame, index: DataFrame, id_col: str = "request_id") -> DataFrame:
    """Per request: resolved seed title, result count and best score (0 if none).

    All rows of a request name the same seed.
    """
    # With the seed among the keys only numbers are aggregated, which needs no sort of the answers.
    per = answers.groupBy(id_col, "seed_tconst").agg(
        F.count("rank").alias("n_results"),
        F.coalesce(F.max("similarity_score"), F.lit(0.0)).alias("best_score"),
    )
    titles = index.select(F.col("tconst").alias("seed_tconst"), F.col("title").alias("resolved_title"))
    return per.join(titles, on="seed_tconst", how="left").select(
        id_col, "resolved_title", F.col("n_results").cast("bigint"), "best_score"
    )
