"""Scheduled retraining with a safe switch of the served index.

A location holds one folder per trained version and the name of the one that is
served.  A new dump is trained beside the served version, and only an index that
passes its smoke test takes its place.  A run that fails or is stopped leaves a
folder that nobody reads, and the served index as it was.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.comparison import NEXT_DUMP
from marquee.plans.training import train
from marquee.session import fresh_location
from marquee.sources import dumps, store

log = logging.getLogger(__name__)

# A title counts as changed when one of these differs; ratings and votes move every month.
COMPARED = ("titleType", "primaryTitle", "startYear", "runtimeMinutes", "genres")


@dataclass
class Refresh:
    """What a refresh did: ``version`` is what it trained, ``served`` what is served now."""

    served: str | None
    version: str | None
    changes: DataFrame

    @property
    def switched(self) -> bool:
        return self.version is not None and self.version == self.served


def dump_fingerprint(spark: SparkSession, data_dir: str, dump: str = "") -> str:
    """Text that is equal for dumps with the same rows, in any order and any files."""
    parts = []
    for name in ("title_basics", "title_ratings"):
        rows = spark.read.parquet(dumps.table_path(data_dir, f"{name}{dump}"))
        columns = sorted(rows.columns)
        sums = [F.sum(F.xxhash64(F.lit(salt), *columns).cast("decimal(38,0)")) for salt in (1, 2)]
        parts += [name, *columns, *rows.agg(F.count(F.lit(1)), *sums).first()]
    return "|".join(map(str, parts))


def title_changes(old: DataFrame | None, new: DataFrame) -> DataFrame:
    """(tconst, title, change) of every title in the display metadata of either index."""
    old = new.limit(0) if old is None else old
    before = old.select("tconst", F.struct(*COMPARED).alias("_old"))
    after = new.select("tconst", F.struct(*COMPARED).alias("_new"))
    differs = F.lit(False)
    for column in COMPARED:
        differs = differs | ~F.col("_old")[column].eqNullSafe(F.col("_new")[column])
    change = (
        F.when(F.col("_old").isNull(), "added")
        .when(F.col("_new").isNull(), "removed")
        .when(differs, "changed")
        .otherwise("same")
    )
    title = F.coalesce("_new", "_old")["primaryTitle"]
    return before.join(after, on="tconst", how="full").select("tconst", title.alias("title"), change.alias("change"))


def served_metadata(spark: SparkSession, location: str, version: str | None) -> DataFrame | None:
    """Display metadata of one version under ``location``."""
    return None if version is None else store.load_metadata(spark, f"{location}/versions/{version}/model/metadata")


def refresh(spark: SparkSession, data_dir: str, location: str, dump: str = "", reports: bool = True, **settings) -> Refresh:
    """Train on the dumps whose names end in ``dump`` and serve the result if it passes.

    Nothing is trained when the dumps hold the rows that the served version was
    trained on.  ``settings`` are those of ``train``; other settings count as a new
    dump.  The first version that passes is served, and ``changes`` compares the
    trained version with the one that was served before, whether it passed or not.
    """
    served = store.served_version(spark, location)
    source = f"{dump_fingerprint(spark, data_dir, dump)}|{sorted(settings.items())}"
    if served is not None and store.read_manifest(spark, f"{location}/versions/{served}/source")["source"] == source:
        same = served_metadata(spark, location, served)
        return Refresh(served, None, title_changes(same, same))
    version = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    run = train(spark, data_dir, f"{location}/versions/{version}", reports=reports, dump=dump, **settings)
    store.write_manifest(spark, f"{location}/versions/{version}/source", {"source": source, "passed": run.passed})
    changes = title_changes(served_metadata(spark, location, served), served_metadata(spark, location, version))
    if not run.passed:
        log.error("version %s failed its smoke test; %s is still served", version, served)
        return Refresh(served, version, changes)
    store.serve_version(spark, location, version)
    return Refresh(version, version, changes)


def refresh_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve an index of the current dump, refresh it with the next one, and list what changed."""
    location = fresh_location(spark, "served-index")
    refresh(spark, data_dir, location, reports=False)
    return refresh(spark, data_dir, location, NEXT_DUMP, reports=False).changes
