"""Trials of the training filter: what each setting would index, and whom it would serve."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.catalogue import DEFAULT_TITLE_TYPES
from marquee.operators.lookup import resolve_seeds
from marquee.plans.comparison import valid_requests
from marquee.plans.context import Catalogue
from marquee.plans.quality import smoke_checks
from marquee.session import fresh_location

SPECIALS = "tvSpecial"
AT_ONCE = 3  # settings tried side by side, so that their small stages share the cluster


def tune_filter(
    spark: SparkSession,
    data_dir: str,
    min_votes: Sequence[int] = (100, 500, 1000),
    with_specials: Sequence[bool] = (False, True),
) -> DataFrame:
    """Size, smoke test and answered demand of an index for every combination of settings.

    Each index is fitted afresh on one merged catalogue, which is written once.
    The demand is every valid recommend request of the log, whatever became of it;
    it is matched by id or exact title, partially, or not at all.
    """
    location = fresh_location(spark, "filter-trials")
    base = Catalogue(spark, data_dir)
    base.merged.write.parquet(f"{location}/catalogue")
    valid_requests(base).select("request_id", "title", "tconst").write.parquet(f"{location}/requests")
    merged, requests = (spark.read.parquet(f"{location}/{name}") for name in ("catalogue", "requests"))

    def trial(setting: tuple[int, bool]) -> tuple:
        votes, specials = setting
        types = (*DEFAULT_TITLE_TYPES, SPECIALS) if specials else DEFAULT_TITLE_TYPES
        c = Catalogue(spark, data_dir, min_votes=votes, title_types=types, merged=merged)
        passed = smoke_checks(c).where(F.col("check") == "overall").first()["passed"]
        matched = F.col("matched_by")
        demand = resolve_seeds(requests, c.index, c.keys, "request_id").agg(
            F.count_if(matched.isin("id", "exact")), F.count_if(matched == "partial"), F.count_if(matched.isNull())
        )
        row = (votes, specials, c.index.count(), passed, *demand.first())
        for frame in (c.keys, c.index, c.processed):
            frame.unpersist()
        return row

    with ThreadPoolExecutor(max_workers=AT_ONCE) as pool:
        rows = list(pool.map(trial, product(min_votes, with_specials)))
    return spark.createDataFrame(
        rows,
        "min_votes BIGINT, with_specials BOOLEAN, n_titles BIGINT, passed BOOLEAN, n_exact BIGINT, n_partial BIGINT, n_missed BIGINT",
    )
