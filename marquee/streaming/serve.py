"""Serving recommend and search requests as they arrive in the request log.

The index is built (or loaded) once and kept for the life of the stream.
Each micro-batch is answered with the same batch operators as the table jobs
and written to its own folder ``batch=<id>`` with overwrite, so a replayed
batch after a failure rewrites the same folder: nothing is lost or doubled.
Progress lives in the checkpoint folder, so a restart resumes where it
stopped.  Repeated request rows are removed by a de-duplication whose state
is bounded by a watermark on the log's arrival time; answers do not depend on
time, so no row is ever dropped for being late.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.operators import recommend as rec
from marquee.operators import search as srch
from marquee.operators.lookup import title_keys
from marquee.plans.context import Catalogue
from marquee.session import apply_sql_defaults, fresh_location
from marquee.sources import dumps, store

DEDUP_DELAY = "1 hour"
ANSWER_COLUMNS = ["request_id", "query", "rank", "tconst", "title", "similarity_score", "error"]
SEARCH_COLUMNS = ["request_id", "rank", "tconst", "title", "tier", "score", "year", "rating", "genres"]


def request_stream(spark: SparkSession, data_dir: str, endpoint: str) -> DataFrame:
    """Logged requests of one endpoint as a stream, each request id once."""
    log = dumps.stream_table(spark, data_dir, "request_log")
    return (
        log.where(F.col("endpoint") == endpoint)
        .withWatermark("logged_at", DEDUP_DELAY)
        .dropDuplicatesWithinWatermark(["request_id"])
    )


def _start(stream: DataFrame, handle, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def serve_recommend(
    spark: SparkSession,
    data_dir: str,
    index_location: str,
    output: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start answering logged recommend requests against a saved index."""
    saved = store.load_index(spark, index_location)
    index = saved.index.persist(StorageLevel.MEMORY_AND_DISK)
    keys = title_keys(index).persist(StorageLevel.MEMORY_AND_DISK)

    def handle(batch: DataFrame, batch_id: int) -> None:
        reqs = batch.select("request_id", "title", "tconst", "top_k").dropDuplicates(["request_id"])
        answers = rec.answer_requests(reqs, index, keys, "request_id").select(*ANSWER_COLUMNS)
        answers.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    return _start(request_stream(spark, data_dir, "/recommend"), handle, checkpoint, available_now)


def serve_search(
    spark: SparkSession,
    data_dir: str,
    index_location: str,
    metadata_location: str,
    output: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start answering logged search requests against a saved index."""
    saved = store.load_index(spark, index_location)
    index = saved.index.persist(StorageLevel.MEMORY_AND_DISK)
    metadata = store.load_metadata(spark, metadata_location)
    if metadata is None:
        metadata = spark.createDataFrame([], "tconst STRING, startYear DOUBLE, averageRating DOUBLE, genres STRING")

    def handle(batch: DataFrame, batch_id: int) -> None:
        reqs = batch.select("request_id", "q", "search_limit").dropDuplicates(["request_id"])
        answers = srch.search(reqs, index, metadata).select(*SEARCH_COLUMNS)
        answers.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    return _start(request_stream(spark, data_dir, "/search"), handle, checkpoint, available_now)


def read_batches(spark: SparkSession, output: str, columns: list[str]) -> DataFrame:
    """All answers written so far (the batch folders without the batch column)."""
    return spark.read.parquet(output).select(*columns)


def _prepare_index(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    c = Catalogue(spark, data_dir)
    index_location = fresh_location(spark, "serving-index")
    store.save_index(spark, index_location, c.index, c.fitted)
    metadata_location = f"{index_location}/metadata"
    store.save_metadata(c.metadata, metadata_location)
    return index_location, metadata_location


def stream_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the whole logged recommend stream once and return every answer written."""
    apply_sql_defaults(spark)
    index_location, _ = _prepare_index(spark, data_dir)
    run = fresh_location(spark, "stream-recommend")
    serve_recommend(spark, data_dir, index_location, f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return read_batches(spark, f"{run}/out", ANSWER_COLUMNS)


def stream_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the whole logged search stream once and return every answer written."""
    apply_sql_defaults(spark)
    index_location, metadata_location = _prepare_index(spark, data_dir)
    run = fresh_location(spark, "stream-search")
    serve_search(
        spark, data_dir, index_location, metadata_location, f"{run}/out", f"{run}/checkpoint"
    ).awaitTermination()
    return read_batches(spark, f"{run}/out", SEARCH_COLUMNS)
