"""Readers for the catalogue dumps and the service's logs.

The dumps arrive either as Parquet with every field as text, or as the
published tab-separated files (optionally gzip-compressed).  Both paths use a
declared schema bound by column name, treat only ``\\N`` and the empty text as
missing, and then apply the same lenient coercion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.functions.numeric import lenient_double, lenient_flag, nan_to_null
from marquee.functions.text import null_if_missing
from marquee.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of one table inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read a table of the folder with its declared schema (bound by name)."""
    schema = schema or schemas.TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``; used for optional inputs."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm_path))


def coerce_basics(raw: DataFrame) -> DataFrame:
    """Typed basics from the all-text dump.

    Text columns keep their text, except that ``\\N`` and the empty text become
    null.  Years and runtime parse leniently to doubles; ``isAdult`` parses the
    same way and falls back to 0.
    """
    text = {c: null_if_missing(c) for c in raw.columns}
    return raw.select(
        text["tconst"].alias("tconst"),
        text["titleType"].alias("titleType"),
        text["primaryTitle"].alias("primaryTitle"),
        text["originalTitle"].alias("originalTitle"),
        lenient_flag(text["isAdult"]).alias("isAdult"),
        lenient_double(text["startYear"]).alias("startYear"),
        lenient_double(text["endYear"]).alias("endYear"),
        lenient_double(text["runtimeMinutes"]).alias("runtimeMinutes"),
        text["genres"].alias("genres"),
    )


def coerce_ratings(raw: DataFrame) -> DataFrame:
    """Ratings as given, with NaN ratings treated as missing."""
    return raw.select(
        F.col("tconst"),
        nan_to_null("averageRating").alias("averageRating"),
        F.col("numVotes"),
    )


def coerce_principals(raw: DataFrame) -> DataFrame:
    """Principals stay text; only ``\\N`` and the empty text become null."""
    return raw.select(*[null_if_missing(c).alias(c) for c in raw.columns])


def scan_basics(spark: SparkSession, data_dir: str, name: str = "title_basics") -> DataFrame:
    """Typed basics rows of one of the folder's basics tables."""
    return coerce_basics(read_table(spark, data_dir, name, schemas.BASICS_TEXT))


def scan_ratings(spark: SparkSession, data_dir: str, name: str = "title_ratings") -> DataFrame:
    """Typed ratings rows; a column of another type fails the read."""
    found = dict(spark.read.parquet(table_path(data_dir, name)).dtypes)
    for field in schemas.RATINGS:
        if found.get(field.name) != field.dataType.simpleString():
            raise ValueError(f"{name}.{field.name} is {found.get(field.name, 'missing')}, not {field.dataType.simpleString()}")
    return coerce_ratings(read_table(spark, data_dir, name, schemas.RATINGS))


def scan_principals(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-text principals rows with missing markers turned into nulls."""
    return coerce_principals(read_table(spark, data_dir, "title_principals"))


def read_tsv(
    spark: SparkSession,
    path: str,
    schema,
    multiline: bool = False,
) -> DataFrame:
    """Read a published tab-separated dump with a header line.

    Quoted fields may hold tabs, newlines and doubled quotes; ``multiline``
    must be on when any field holds a newline.  Only ``\\N`` marks a missing
    value; the empty field is handled by the coercion step.
    """
    return (
        spark.read.schema(schema)
        .option("sep", "\t")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "\\N")
        .option("emptyValue", "")
        .option("multiLine", multiline)
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .csv(path)
    )


def scan_basics_tsv(
    spark: SparkSession, path: str, partitions: int | None = None, multiline: bool = True
) -> DataFrame:
    """Typed basics from a tab-separated dump, plain or ``.gz``.

    Gzip does not split, so one task reads the whole file; the rows are then
    spread over ``partitions`` partitions (default: the session's parallelism)
    so that later stages run on the whole cluster.
    """
    raw = read_tsv(spark, path, schemas.BASICS_TEXT, multiline=multiline)
    raw = raw.select(*[F.coalesce(F.col(c), F.lit("\\N")).alias(c) for c in raw.columns])
    n = partitions or spark.sparkContext.defaultParallelism
    return coerce_basics(raw.repartition(n))


def scan_ratings_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Typed ratings from a tab-separated dump; malformed numbers fail the read."""
    return coerce_ratings(read_tsv(spark, path, schemas.RATINGS))


def scan_principals_tsv(spark: SparkSession, path: str) -> DataFrame:
    """All-text principals from a tab-separated dump."""
    raw = read_tsv(spark, path, schemas.PRINCIPALS_TEXT, multiline=True)
    return coerce_principals(raw.select(*[F.coalesce(F.col(c), F.lit("\\N")).alias(c) for c in raw.columns]))


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table of the folder as a stream of its files, with the declared schema.

    The table is a file or a folder of files; new files in the folder are picked
    up as they arrive, and progress lives in the query's checkpoint.
    """
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # As a pattern, the path may be one file as well as a folder.
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parque[t]")
