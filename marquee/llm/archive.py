"""Content-addressed WARC archive: each payload once, record headers apart.

The archive is two tables.  ``payloads`` holds every distinct payload under its
SHA-256 address; ``records`` holds the exact header text of every record with
the address of its payload.  ``read_records`` joins them into whole records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"  # how conv() writes base 32
CRLF = "\r\n"


def sha1_base32(payload: Column) -> Column:
    """Upper-case base32 SHA-1 digest: five hex digits give four base32 digits."""
    text = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(text, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), SPARK_DIGITS, BASE32)


def _lines(*fields: tuple[str, Column]) -> Column:
    """Header lines; a field whose value is null is left out."""
    return F.concat(*[F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(CRLF)), F.lit("")) for name, value in fields])


def _urn(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))


def write_archive(
    pages: DataFrame,
    path: str,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    date: str = "1970-01-01T00:00:00Z",
    min_bytes: int = 0,
) -> None:
    """Write one record per row of ``pages`` below ``path``, each payload once.

    A payload is the page's text in UTF-8, empty for null.  Of the pages with
    equal payloads of at least ``min_bytes`` bytes the one with the largest id
    is the response and the others revisit it; smaller payloads are responses
    each time.  A page without an id refers to the response like others and is
    a response itself if no page with an id has its payload.  An empty table
    gives an empty archive, and other columns are not read.
    """
    pages = pages.select(
        F.col(id_column).alias("page_id"),
        F.regexp_replace(F.col(url_column), "[\r\n]+", " ").alias("url"),
        F.coalesce(F.col(html_column).cast("binary"), F.lit(b"").cast("binary")).alias("payload"),
    ).withColumn("address", F.sha2("payload", 256))
    spark = pages.sparkSession
    pages.groupBy("address").agg(
        F.max("page_id").alias("response_id"), F.any_value("payload").alias("payload")
    ).withColumns({"digest": sha1_base32(F.col("payload")), "length": F.octet_length("payload").cast("long")}).write.parquet(f"{path}/payloads")
    known = spark.read.parquet(f"{path}/payloads").drop("payload")
    revisit = (F.col("length") >= min_bytes) & ~F.col("page_id").eqNullSafe(F.col("response_id")) & F.col("response_id").isNotNull()
    records = pages.drop("payload").join(known, "address").withColumn("revisit", revisit)
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "), F.col("length").cast("string"), F.lit(CRLF * 2)
    )
    block = F.octet_length(http) + F.when(F.col("revisit"), 0).otherwise(F.col("length"))
    target = F.when(F.col("revisit"), F.col("response_id"))
    header = F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        _lines(
            ("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
            ("WARC-Record-ID", _urn(F.col("page_id"))),
            ("WARC-Target-URI", F.col("url")),
            ("WARC-Date", F.lit(date)),
            ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
            ("WARC-Refers-To", _urn(target)),
            ("WARC-Profile", F.when(F.col("revisit"), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            ("Content-Type", F.lit("application/http; msgtype=response")),
            ("Content-Length", block.cast("string")),
        ),
        F.lit(CRLF),
    )
    records.select("page_id", "address", header.alias("header"), http.alias("http_header")).write.parquet(f"{path}/records")


def _field(name: str) -> Column:
    return F.nullif(F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)\r\n", 1), F.lit(""))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, record_type, refers_to, url, record, payload) of every record.

    ``record`` is the record's exact bytes, in which a revisit has no payload;
    ``payload`` is always the full payload.  A payload that no longer matches
    its address raises an error.
    """
    payloads = spark.read.parquet(f"{path}/payloads").select("address", "payload")
    intact = F.when(F.sha2("payload", 256) == F.col("address"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("address"))).cast("binary")
    )
    joined = spark.read.parquet(f"{path}/records").join(payloads.select("address", intact.alias("payload")), "address")
    body = F.when(_field("WARC-Type") == "revisit", F.lit(b"").cast("binary")).otherwise(F.col("payload"))
    return joined.select(
        "page_id",
        _field("WARC-Type").alias("record_type"),
        F.regexp_extract(_field("WARC-Refers-To"), r"(-?\d+)>$", 1).cast("long").alias("refers_to"),
        _field("WARC-Target-URI").alias("url"),
        F.concat(F.col("header").cast("binary"), F.col("http_header").cast("binary"), body, F.lit((CRLF * 2).encode()).cast("binary")).alias("record"),
        "payload",
    )
