"""Declared schemas of every input table; columns bind by name, never by position."""

from pyspark.sql import types as T

_S = T.StringType()

# Raw title dump: every field is text, as published.
BASICS_TEXT = T.StructType(
    [
        T.StructField(name, _S, True)
        for name in (
            "tconst",
            "titleType",
            "primaryTitle",
            "originalTitle",
            "isAdult",
            "startYear",
            "endYear",
            "runtimeMinutes",
            "genres",
        )
    ]
)

# Typed basics after lenient coercion.
BASICS = T.StructType(
    [
        T.StructField("tconst", _S, True),
        T.StructField("titleType", _S, True),
        T.StructField("primaryTitle", _S, True),
        T.StructField("originalTitle", _S, True),
        T.StructField("isAdult", T.IntegerType(), True),
        T.StructField("startYear", T.DoubleType(), True),
        T.StructField("endYear", T.DoubleType(), True),
        T.StructField("runtimeMinutes", T.DoubleType(), True),
        T.StructField("genres", _S, True),
    ]
)

RATINGS = T.StructType(
    [
        T.StructField("tconst", _S, True),
        T.StructField("averageRating", T.DoubleType(), True),
        T.StructField("numVotes", T.LongType(), True),
    ]
)

PRINCIPALS_TEXT = T.StructType(
    [
        T.StructField(name, _S, True)
        for name in ("tconst", "ordering", "nconst", "category", "job", "characters")
    ]
)

REQUEST_LOG = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("instance", _S, True),
        T.StructField("ts", T.TimestampType(), True),
        T.StructField("logged_at", T.TimestampType(), True),
        T.StructField("method", _S, True),
        T.StructField("endpoint", _S, True),
        T.StructField("status_code", T.IntegerType(), True),
        T.StructField("latency_s", T.DoubleType(), True),
        T.StructField("compute_s", T.DoubleType(), True),
        T.StructField("title", _S, True),
        T.StructField("tconst", _S, True),
        T.StructField("top_k", T.IntegerType(), True),
        T.StructField("q", _S, True),
        T.StructField("search_limit", T.IntegerType(), True),
        T.StructField("n_results", T.IntegerType(), True),
    ]
)

MODEL_LOADS = T.StructType(
    [
        T.StructField("instance", _S, True),
        T.StructField("ts", T.TimestampType(), True),
        T.StructField("metric", _S, True),
        T.StructField("value", T.DoubleType(), True),
    ]
)

PROBE_TITLES = T.StructType(
    [
        T.StructField("probe_id", T.LongType(), True),
        T.StructField("title", _S, True),
        T.StructField("tconst", _S, True),
    ]
)

EVAL_CASES = T.StructType(
    [
        T.StructField("case_id", T.LongType(), True),
        T.StructField("inputs", T.StructType([T.StructField("question", _S, True)]), True),
        T.StructField(
            "expectations", T.StructType([T.StructField("expected_response", _S, True)]), True
        ),
    ]
)

EVAL_OUTPUTS = T.StructType(
    [
        T.StructField("run_id", _S, True),
        T.StructField("case_id", T.LongType(), True),
        T.StructField("outputs", _S, True),
    ]
)

# Index, vocabulary and scaler tables as persisted by the training job.
INDEX = T.StructType(
    [
        T.StructField("tconst", _S, True),
        T.StructField("title", _S, True),
        T.StructField("title_key", _S, True),
        T.StructField("features", T.ArrayType(T.DoubleType(), True), True),
        T.StructField("norm", T.DoubleType(), True),
    ]
)

VOCABULARY = T.StructType([T.StructField("pos", T.IntegerType(), True), T.StructField("genre", _S, True)])

SCALER_RANGES = T.StructType(
    [
        T.StructField("column", _S, True),
        T.StructField("median", T.DoubleType(), True),
        T.StructField("min", T.DoubleType(), True),
        T.StructField("max", T.DoubleType(), True),
    ]
)

METADATA = T.StructType(
    [
        T.StructField("tconst", _S, True),
        T.StructField("primaryTitle", _S, True),
        T.StructField("titleType", _S, True),
        T.StructField("startYear", T.DoubleType(), True),
        T.StructField("runtimeMinutes", T.DoubleType(), True),
        T.StructField("genres", _S, True),
        T.StructField("averageRating", T.DoubleType(), True),
        T.StructField("numVotes", T.LongType(), True),
    ]
)

TABLE_SCHEMAS = {
    "title_basics": BASICS_TEXT,
    "title_ratings": RATINGS,
    "title_basics_next": BASICS_TEXT,
    "title_ratings_next": RATINGS,
    "title_principals": PRINCIPALS_TEXT,
    "request_log": REQUEST_LOG,
    "model_loads": MODEL_LOADS,
    "probe_titles": PROBE_TITLES,
    "eval_cases": EVAL_CASES,
    "eval_outputs": EVAL_OUTPUTS,
}
