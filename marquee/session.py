"""Session construction and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# SQL settings every job relies on: UTC timestamps and adaptive execution.
# Broadcasts are decided only from measured sizes: the estimate-based
# threshold is off (estimates of exploded rows are far too low), and adaptive
# execution broadcasts a join side once its shuffle output proves smaller than
# its own threshold; otherwise it keeps the shuffle join and splits skewed
# partitions (a hot title or query) across several tasks.  Coalescing keeps
# partitions of at least 256KB, so small-but-CPU-heavy stages still use every
# core; on large inputs partitions are far above that floor anyway.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256KB",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

SESSION_DEFAULTS = {
    **SQL_DEFAULTS,
    # Checkpointed intermediates are removed by Spark once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def apply_sql_defaults(spark: SparkSession) -> SparkSession:
    """Set the runtime SQL settings the jobs rely on in an existing session."""
    for key, value in SQL_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None,
    app_name: str = "marquee",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect.

    On a cluster leave ``master`` unset so the launcher decides; locally pass
    ``"local[8]"`` and a shuffle partition count near the core count.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return apply_sql_defaults(builder.getOrCreate())


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, stream progress and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``.  Only when that setting is
    missing in a local run is a fresh temporary folder created and registered;
    on a cluster a machine-local folder would not be shared, so that is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on storage shared by the cluster")
        configured = tempfile.mkdtemp(prefix="marquee-work-")
        spark.conf.set("spark.checkpoint.dir", configured)
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


_made: list[str] = []


def fresh_location(spark: SparkSession, label: str) -> str:
    """A new, unused sub-folder of the work root for one run of one job."""
    _made.append(f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}")
    return _made[-1]


def clear_work(spark: SparkSession) -> int:
    """Delete the sub-folders that ``fresh_location`` has named in this process, and uncache tables.

    Results may still read from them, so write or collect what is needed first.
    Returns how many there were; folders of other processes stay.
    """
    spark.catalog.clearCache()
    found = 0
    while _made:
        path = spark._jvm.org.apache.hadoop.fs.Path(_made.pop())
        found += path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return found
