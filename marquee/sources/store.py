"""Persisted model state: index, vocabulary, scaler ranges, metadata, manifests.

Everything is a Parquet (or JSON) directory written with overwrite, so a
rerun replaces it and a reader never sees a half-merged state.  Loading from
a location that does not exist is an error, never an empty index.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import features as feat
from marquee.sources import schemas


@dataclass
class SavedIndex:
    index: DataFrame
    vocabulary: DataFrame
    ranges: DataFrame
    fitted: feat.FittedTransforms


def _exists(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath))


def save_index(
    spark: SparkSession,
    location: str,
    index: DataFrame,
    fitted: feat.FittedTransforms,
    extra: dict | None = None,
) -> dict:
    """Write index, vocabulary, scaler ranges and a run manifest under ``location``."""
    vocab, ranges = feat.transforms_frames(spark, fitted)
    index.select(*schemas.INDEX.names).write.mode("overwrite").parquet(f"{location}/index")
    vocab.write.mode("overwrite").parquet(f"{location}/vocabulary")
    ranges.write.mode("overwrite").parquet(f"{location}/scaler_ranges")
    written = spark.read.parquet(f"{location}/index")
    manifest = {
        "written_at": datetime.now(timezone.utc).isoformat(),
        "n_titles": written.count(),
        "n_features": fitted.width,
        "n_genres": len(fitted.labels),
        "feature_names": fitted.feature_names,
        "paths": {k: f"{location}/{k}" for k in ("index", "vocabulary", "scaler_ranges")},
        **(extra or {}),
    }
    write_manifest(spark, f"{location}/manifest", manifest)
    return manifest


def write_manifest(spark: SparkSession, path: str, manifest: dict) -> None:
    """A one-row JSON table holding the manifest document."""
    spark.createDataFrame([(json.dumps(manifest, default=str),)], "manifest STRING").coalesce(1).write.mode(
        "overwrite"
    ).text(path)


def read_manifest(spark: SparkSession, path: str) -> dict:
    """The manifest document written by ``write_manifest``."""
    return json.loads(spark.read.text(path).first()["value"])


def load_index(spark: SparkSession, location: str) -> SavedIndex:
    """Reload what ``save_index`` wrote; a missing location raises."""
    for part in ("index", "vocabulary", "scaler_ranges"):
        if not _exists(spark, f"{location}/{part}"):
            raise FileNotFoundError(f"{location}/{part}")
    index = spark.read.schema(schemas.INDEX).parquet(f"{location}/index")
    vocab = spark.read.schema(schemas.VOCABULARY).parquet(f"{location}/vocabulary")
    ranges = spark.read.schema(schemas.SCALER_RANGES).parquet(f"{location}/scaler_ranges")
    return SavedIndex(index, vocab, ranges, feat.collect_transforms(vocab, ranges))


def serve_version(spark: SparkSession, location: str, version: str) -> None:
    """Make ``version`` the one that readers of ``location`` use from now on.

    Every switch adds a file under ``served`` with the next number as its name.  It
    appears there complete by a rename, so readers find either the former version
    or the new one, and the files are a history to go back by.
    """
    path, fs = _file_system(spark, f"{location}/served")
    number = max(_served_numbers(fs, path), default=0) + 1
    draft, final = (spark._jvm.org.apache.hadoop.fs.Path(path, name) for name in (f".{version}", f"{number:08d}"))
    out = fs.create(draft, True)
    out.write(bytearray(version.encode()))
    out.close()
    if not fs.rename(draft, final):
        raise RuntimeError(f"another run has switched {location} meanwhile")


def served_version(spark: SparkSession, location: str) -> str | None:
    """The version that ``serve_version`` named last, or None before the first."""
    path, fs = _file_system(spark, f"{location}/served")
    numbers = _served_numbers(fs, path)
    if not numbers:
        return None
    return spark.read.text(f"{location}/served/{max(numbers):08d}").first()["value"]


def _file_system(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def _served_numbers(fs, path) -> list[int]:
    names = [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []
    return [int(name) for name in names if name.isdigit()]


def save_metadata(metadata: DataFrame, location: str) -> None:
    """Write the eight display columns that exist in ``metadata``."""
    cols = [c for c in schemas.METADATA.names if c in metadata.columns]
    metadata.select(*cols).write.mode("overwrite").parquet(location)


def load_metadata(spark: SparkSession, location: str) -> DataFrame | None:
    """Display metadata, or None when it was never written (answers stay plain)."""
    if not _exists(spark, location):
        return None
    return spark.read.schema(schemas.METADATA).parquet(location)


def write_report_tables(tables: dict, location: str, parallel: int = 4) -> dict[str, str]:
    """Write each report table as JSON lines under ``location``; returns the paths.

    Values are DataFrames or zero-argument builders returning one (or None to
    skip).  Report tables are bounded summaries (at most a few thousand rows),
    so each is written as one file.  They are independent jobs, built and
    written from a few threads so that their small stages share the cluster
    instead of queueing.
    """
    from concurrent.futures import ThreadPoolExecutor

    def write(item):
        name, table = item
        df = table() if callable(table) else table
        if df is None:
            return name, None
        path = f"{location}/{name}"
        df.coalesce(1).write.mode("overwrite").json(path)
        return name, path

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        return {name: path for name, path in pool.map(write, tables.items()) if path is not None}
