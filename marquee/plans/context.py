"""Shared derivations of one folder of tables: catalogue, fitted state, index.

A ``Catalogue`` builds each derived frame once per job and persists the ones
that several actions of the same job read (the processed catalogue feeds two
fitting aggregates and the index).  Persisted blocks that an executor loses are
recomputed from lineage, so a lost executor costs time, not answers.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import catalogue as cat
from marquee.operators import features as feat
from marquee.operators.lookup import title_keys
from marquee.session import apply_sql_defaults
from marquee.sources import dumps

# Vote threshold of the training setting (the filter's own default is lower).
TRAINING_MIN_VOTES = 500


class Catalogue:
    """Derived frames of the title tables in ``data_dir``.

    ``dump`` is the ending of the basics and ratings tables' names, such as
    ``"_next"`` for the following month's dump.  ``merged`` is the merged
    catalogue, where it is written already; the dumps are not read then.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        min_votes: int = TRAINING_MIN_VOTES,
        min_year: int = 1970,
        title_types=cat.DEFAULT_TITLE_TYPES,
        dump: str = "",
        merged: DataFrame | None = None,
    ) -> None:
        self.spark = apply_sql_defaults(spark)
        self.data_dir = data_dir
        self.min_votes = min_votes
        self.min_year = min_year
        self.title_types = tuple(title_types)
        self.dump = dump
        if merged is not None:
            self.merged = merged.select(*cat.MERGED_COLUMNS)

    def table(self, name: str) -> DataFrame:
        return dumps.read_table(self.spark, self.data_dir, name)

    @cached_property
    def basics(self) -> DataFrame:
        return dumps.scan_basics(self.spark, self.data_dir, f"title_basics{self.dump}")

    @cached_property
    def ratings(self) -> DataFrame:
        return dumps.scan_ratings(self.spark, self.data_dir, f"title_ratings{self.dump}")

    @cached_property
    def principals(self) -> DataFrame:
        return dumps.scan_principals(self.spark, self.data_dir)

    @cached_property
    def merged(self) -> DataFrame:
        return cat.merge_ratings(self.basics, self.ratings)

    @cached_property
    def processed(self) -> DataFrame:
        df = cat.filter_titles(
            self.merged,
            title_types=self.title_types,
            min_votes=self.min_votes,
            min_year=self.min_year,
            exclude_adult=True,
        )
        return df.persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def vocabulary(self) -> DataFrame:
        return feat.genre_vocabulary(self.processed)

    @cached_property
    def ranges(self) -> DataFrame:
        return feat.scaler_ranges(self.processed)

    @cached_property
    def fitted(self) -> feat.FittedTransforms:
        return feat.collect_transforms(self.vocabulary, self.ranges)

    @cached_property
    def index(self) -> DataFrame:
        return feat.build_index(self.processed, self.fitted).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def keys(self) -> DataFrame:
        return title_keys(self.index).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def metadata(self) -> DataFrame:
        return self.processed.select(
            "tconst",
            "primaryTitle",
            "titleType",
            "startYear",
            "runtimeMinutes",
            "genres",
            "averageRating",
            "numVotes",
        )

    def recommend_requests(self) -> DataFrame:
        """Logged recommend requests, one row per request id."""
        log = self.table("request_log")
        return (
            log.where(F.col("endpoint") == "/recommend")
            .select("request_id", "ts", "status_code", "title", "tconst", "top_k")
            .dropDuplicates(["request_id"])
        )

    def search_requests(self) -> DataFrame:
        """Logged search requests, one row per request id."""
        log = self.table("request_log")
        return (
            log.where(F.col("endpoint") == "/search")
            .select("request_id", "ts", "status_code", "q", "search_limit")
            .dropDuplicates(["request_id"])
        )

    def probes(self) -> DataFrame:
        return self.table("probe_titles")
