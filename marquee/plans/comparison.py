"""Reviews of a newly trained index against the served one, and of what users asked for.

The served index comes from the tables ``title_basics`` and ``title_ratings``,
the new one from the following dump, ``title_basics_next`` and
``title_ratings_next``, with everything fitted afresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import lookup_key
from marquee.operators import profile as prof
from marquee.operators import recommend as rec
from marquee.operators.lookup import resolve_seeds
from marquee.operators.neighbours import seed_vectors, top_k_neighbours
from marquee.plans.context import Catalogue
from marquee.plans.training import metrics

NEXT_DUMP = "_next"


def _neighbour_ids(c: Catalogue, k: int) -> DataFrame:
    seeds = c.index.select(F.col("tconst").alias("seed_tconst"), "features", "norm")
    return top_k_neighbours(seeds, c.index, k).select("seed_tconst", "tconst")


def stability(old: Catalogue, new: Catalogue, k: int = 10) -> DataFrame:
    """Per title in both indexes, how many of its old top-k neighbours the new one keeps."""
    after = _neighbour_ids(new, k).withColumn("_kept", F.lit(1))
    counts = (
        _neighbour_ids(old, k)
        .join(after, on=["seed_tconst", "tconst"], how="left")
        .groupBy(F.col("seed_tconst").alias("tconst"))
        .agg(F.count(F.lit(1)).alias("n_old"), F.count("_kept").alias("n_kept"))
    )
    both = old.index.select("tconst").join(new.index.select("tconst"), on="tconst", how="left_semi")
    return both.join(counts, on="tconst", how="left").select(
        "tconst",
        F.coalesce("n_old", F.lit(0)).alias("n_old"),
        F.coalesce("n_kept", F.lit(0)).alias("n_kept"),
        F.when(F.col("n_old") > 0, F.col("n_kept") / F.col("n_old")).alias("stability"),
    )


def neighbour_stability(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Share of each title's top-k neighbours that the next dump's index leaves unchanged."""
    return stability(Catalogue(spark, data_dir), Catalogue(spark, data_dir, dump=NEXT_DUMP), k)


def _columns_as_rows(row: DataFrame, prefix: str, names: dict[str, str] | None = None) -> DataFrame:
    """(metric, value) for each column of a one-row table, or for those in ``names``."""
    names = names or {c: c for c in row.columns}
    pairs = [F.struct(F.lit(prefix + new).alias("metric"), F.col(c).cast("double").alias("value")) for c, new in names.items()]
    return row.select(F.inline(F.array(*pairs)))


def run_values(c: Catalogue) -> DataFrame:
    """(metric, value) of everything a training run measures; null and NaN are left out."""
    p = c.processed
    parts = [
        metrics(c),
        _columns_as_rows(prof.rating_stats(p), "data.rating."),
        _columns_as_rows(prof.vote_stats(p), "data.votes."),
        _columns_as_rows(prof.year_stats(p), "data.year."),
        _columns_as_rows(prof.runtime_stats(p), "data.runtime."),
        _columns_as_rows(
            prof.genre_summary(p),
            "data.",
            {
                "n_genres": "n_total_genres",
                "mean_genres": "avg_genres_per_title",
                "n_rows": "n_titles",
                "n_columns": "n_columns",
            },
        ),
    ]
    for name, label, table in (
        ("genre", "genre", prof.genre_distribution(p)),
        ("decade", "decade", prof.decade_distribution(p)),
        ("title_type", "titleType", prof.type_distribution(p)),
    ):
        metric = F.concat(F.lit(f"data.{name}_counts."), F.col(label).cast("string"))
        parts.append(table.select(metric.alias("metric"), F.col("count").cast("double").alias("value")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.where(F.col("value").isNotNull() & ~F.isnan("value"))


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All metrics of the runs on this dump and on the next one, side by side."""
    old = run_values(Catalogue(spark, data_dir)).withColumnRenamed("value", "old_value")
    new = run_values(Catalogue(spark, data_dir, dump=NEXT_DUMP)).withColumnRenamed("value", "new_value")
    return old.join(new, on="metric", how="full").select("metric", "old_value", "new_value")


def valid_requests(c: Catalogue) -> DataFrame:
    return rec.request_validity(c.recommend_requests()).where("valid").select("request_id", "title", "tconst", "top_k")


def _answer_ids(c: Catalogue, seeds: DataFrame, name: str) -> DataFrame:
    """(<name>_seed, <name>_ids): each distinct seed's neighbours in rank order, at most 50."""
    found = top_k_neighbours(seed_vectors(seeds, c.index), c.index, rec.MAX_TOP_K)
    ranked = F.array_sort(F.collect_list(F.struct("rank", "tconst")))
    return found.groupBy(F.col("seed_tconst").alias(f"{name}_seed")).agg(ranked["tconst"].alias(f"{name}_ids"))


def replay(requests: DataFrame, old: Catalogue, new: Catalogue) -> DataFrame:
    """Seeds and answers that two indexes give the same requests.

    ``requests``: valid ones as (request_id, title, tconst, top_k), one row per
    id.  Answers are compared once per distinct (seeds, top_k), so a title that
    is asked a million times costs one comparison.
    """
    seeds = requests.select("request_id", "top_k")
    for name, c in (("old", old), ("new", new)):
        found = resolve_seeds(requests.select("request_id", "title", "tconst"), c.index, c.keys, "request_id")
        seeds = seeds.join(found.select("request_id", F.col("seed_tconst").alias(f"{name}_seed")), on="request_id")
    seeds = seeds.checkpoint()
    cases = seeds.select("old_seed", "new_seed", "top_k").distinct()
    for name, c in (("old", old), ("new", new)):
        wanted = seeds.select(F.col(f"{name}_seed").alias("seed_tconst"))
        cases = cases.join(_answer_ids(c, wanted, name), on=f"{name}_seed", how="left")
    none = F.array().cast("array<string>")
    a, b = (F.slice(F.coalesce(F.col(ids), none), F.lit(1), F.col("top_k")) for ids in ("old_ids", "new_ids"))
    counted = cases.select(
        F.col("old_seed").alias("_old"),
        F.col("new_seed").alias("_new"),
        F.col("top_k").alias("_k"),
        F.size(a).cast("long").alias("n_old"),
        F.size(b).cast("long").alias("n_new"),
        F.size(F.array_intersect(a, b)).cast("long").alias("n_common"),
    )
    same = (
        F.col("old_seed").eqNullSafe(F.col("_old"))
        & F.col("new_seed").eqNullSafe(F.col("_new"))
        & (F.col("top_k") == F.col("_k"))
    )
    return seeds.join(counted, same).select("request_id", "old_seed", "new_seed", "n_old", "n_new", "n_common")


def replay_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the logged recommend requests from the served and from the next index."""
    old = Catalogue(spark, data_dir)
    return replay(valid_requests(old), old, Catalogue(spark, data_dir, dump=NEXT_DUMP))


def unmet_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested titles without an exact match in the index, with demand and catalogue votes."""
    c = Catalogue(spark, data_dir)
    resolved = resolve_seeds(valid_requests(c), c.index, c.keys, "request_id")
    unmet = (
        resolved.where(F.col("seed_tconst").isNull() | (F.col("matched_by") == "partial"))
        .groupBy(lookup_key("title").alias("title_key"))
        .agg(F.count(F.lit(1)).alias("n_requests"))
        .where(F.length("title_key") > 0)
    )
    rated = c.merged.select(lookup_key("primaryTitle").alias("title_key"), "tconst", "numVotes")
    return (
        unmet.join(rated, on="title_key", how="left")
        .groupBy("title_key", "n_requests")
        .agg(F.count_distinct("tconst").alias("n_titles"), F.max("numVotes").alias("max_votes"))
    )


def title_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often successful answers recommended each indexed title, and for how many seeds."""
    c = Catalogue(spark, data_dir)
    answered = c.recommend_requests().where(F.col("status_code") == 200)
    answers = rec.answer_requests(answered, c.index, c.keys, "request_id").where(F.col("error").isNull())
    shown = (
        answers.groupBy("tconst", "seed_tconst")
        .agg(F.count(F.lit(1)).alias("n"), F.min("rank").alias("rank"))
        .groupBy("tconst")
        .agg(F.sum("n").alias("n_shown"), F.count(F.lit(1)).alias("n_seeds"), F.min("rank").alias("best_rank"))
    )
    return c.index.select("tconst", "title").join(shown, on="tconst", how="left").select(
        "tconst",
        "title",
        F.coalesce("n_shown", F.lit(0)).alias("n_shown"),
        F.coalesce("n_seeds", F.lit(0)).alias("n_seeds"),
        "best_rank",
    )
