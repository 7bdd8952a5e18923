"""Shared pieces: per-text functions over Arrow batches and tables written once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marquee.session import fresh_location

ROWS_PER_BATCH = 512  # rows handed back to the JVM at once, so long outputs stay small


def settle(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to the shared work folder and return the written table.

    Later steps read the files, so a lost executor costs a read and not a
    recomputation, and Spark plans with the table's true size.
    """
    spark = frame.sparkSession
    path = fresh_location(spark, label)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def map_texts(
    frame: DataFrame,
    make: Callable[[], Callable[[bytes], tuple]],
    fields: str,
    text_column: str = "text",
    keep: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """Columns ``keep`` of each row followed by ``fields`` computed from its text.

    ``make`` runs once per task and returns a function from the text's UTF-8
    bytes (a null text is empty) to one value per field.
    """
    text = F.coalesce(F.col(text_column).cast("binary"), F.lit(b"").cast("binary"))
    source = frame.select(*[F.col(c) for c in keep], text.alias("__text"))
    schema = StructType([source.schema[c] for c in keep] + StructType.fromDDL(fields).fields)
    arrow = to_arrow_schema(schema)
    kept = len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_PER_BATCH):
                batch = whole.slice(start, ROWS_PER_BATCH)
                columns = zip(*(compute(text.as_py()) for text in batch.column(kept)))
                new = [pa.array(c, t.type) for c, t in zip(columns, list(arrow)[kept:])]
                old = [batch.column(i).cast(arrow[i].type) for i in range(kept)]
                yield pa.RecordBatch.from_arrays(old + new, schema=arrow)

    return source.mapInArrow(run, schema)
