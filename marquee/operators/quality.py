"""Data contracts: rules evaluated in one pass, failures returned as a table.

A rule names a column, a check and the predicate that marks a violation.
Every rule of a contract is evaluated in the same projection and the
violations are turned into rows with ``inline(array_compact(...))``, so a
contract costs one scan however many rules it has.  Uniqueness needs the key's
row count, computed by a grouped count (partially aggregated, so a very
frequent key is cheap) and joined back.

Failure rows: (schema, column, check, key, failure_case) where key is the
row's tconst and failure_case the offending value as text ('null' for null).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.catalogue import DEFAULT_TITLE_TYPES
from marquee.session import work_root

FAILURE_COLUMNS = ("schema", "column", "check", "key", "failure_case")


class ContractError(ValueError):
    """Raised when a contract has failures and the caller asked to stop.

    ``report`` holds the rows of ``failure_report``, and the message has a line
    for each of them.
    """

    def __init__(self, report: list[T.Row]):
        self.report = report
        self.n_failures = sum(r["n_failures"] for r in report)
        super().__init__("\n".join([f"{self.n_failures} contract failure(s)", *map(failure_line, report)]))


def failure_line(row: T.Row) -> str:
    """One line of text for one row of ``failure_report``."""
    first = f", first on {', '.join(row['first_keys'])}" if row["first_keys"] else ""
    return f"{row['schema']}.{row['column']} {row['check']}: {row['n_failures']}{first}"


@dataclass(frozen=True)
class Rule:
    column: str
    check: str
    nullable: bool = True
    values: tuple = ()
    low: float | None = None
    high: float | None = None

    def violation(self) -> Column:
        c = F.col(self.column)
        if self.check == "not_null":
            return c.isNull()
        if self.check == "id_prefix":
            bad = ~c.startswith("tt")
        elif self.check == "in_set":
            bad = ~c.isin(list(self.values))
        elif self.check == "in_range":
            bad = F.lit(False)
            if self.low is not None:
                bad = bad | (c < F.lit(self.low))
            if self.high is not None:
                bad = bad | (c > F.lit(self.high))
        elif self.check == "greater_than":
            bad = c <= F.lit(self.low)
        else:
            raise ValueError(self.check)
        # Value checks skip nulls; a missing required value is not_null's job.
        return c.isNotNull() & bad


def _not_null(col: str) -> Rule:
    return Rule(col, "not_null", nullable=False)


BASICS_RULES = (
    _not_null("tconst"),
    Rule("tconst", "id_prefix"),
    _not_null("titleType"),
    _not_null("primaryTitle"),
    _not_null("isAdult"),
    Rule("isAdult", "in_set", values=(0, 1)),
    Rule("startYear", "in_range", low=1800, high=2100),
    Rule("endYear", "in_range", low=1800, high=2100),
    Rule("runtimeMinutes", "greater_than", low=0),
)

RATINGS_RULES = (
    _not_null("tconst"),
    Rule("tconst", "id_prefix"),
    _not_null("averageRating"),
    Rule("averageRating", "in_range", low=0, high=10),
    _not_null("numVotes"),
    Rule("numVotes", "greater_than", low=0),
)

MERGED_RULES = tuple(r for r in BASICS_RULES if r.column not in ("originalTitle", "endYear")) + tuple(
    r for r in RATINGS_RULES if r.column != "tconst"
)

# Types accepted in the processed catalogue: the recommender's four plus specials.
FILTERED_TYPES = DEFAULT_TITLE_TYPES + ("tvSpecial",)

FILTERED_RULES = (
    Rule("titleType", "in_set", values=FILTERED_TYPES),
    _not_null("primaryTitle"),
    Rule("isAdult", "in_set", values=(0,)),
    _not_null("startYear"),
    Rule("startYear", "in_range", low=1970),
    _not_null("runtimeMinutes"),
    Rule("runtimeMinutes", "greater_than", low=0),
    _not_null("genres"),
    _not_null("averageRating"),
    Rule("averageRating", "in_range", low=0, high=10),
    Rule("numVotes", "in_range", low=1),
)

FEATURE_RULES = (
    _not_null("primaryTitle"),
    Rule("averageRating", "in_range", low=0, high=10),
    Rule("numVotes", "greater_than", low=0),
    Rule("averageRating_scaled", "in_range", low=0, high=1),
    Rule("numVotes_scaled", "in_range", low=0, high=1),
    Rule("runtimeMinutes_scaled", "in_range", low=0, high=1),
    Rule("startYear_scaled", "in_range", low=0, high=1),
)


def _as_text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def rule_failures(df: DataFrame, schema: str, rules, key: str = "tconst") -> DataFrame:
    """One row per failed (row, rule); rules on absent columns fail once."""
    present = [r for r in rules if r.column in df.columns]
    missing = sorted({r.column for r in rules if r.column not in df.columns})
    items = [
        F.when(
            r.violation(),
            F.struct(
                F.lit(r.column).alias("column"),
                F.lit(r.check).alias("check"),
                F.col(key).cast("string").alias("key"),
                _as_text(F.col(r.column)).alias("failure_case"),
            ),
        )
        for r in present
    ]
    spark = df.sparkSession
    out = spark.createDataFrame([], "schema STRING, column STRING, check STRING, key STRING, failure_case STRING")
    if items:
        out = df.select(F.explode(F.array_compact(F.array(*items))).alias("f")).select(
            F.lit(schema).alias("schema"), "f.column", "f.check", "f.key", "f.failure_case"
        )
    if missing:
        absent = spark.createDataFrame(
            [(schema, c, "column_in_dataframe", None, c) for c in missing],
            "schema STRING, column STRING, check STRING, key STRING, failure_case STRING",
        )
        out = out.unionByName(absent)
    return out


def any_violation(df: DataFrame, rules) -> Column:
    """True when the row breaks at least one rule (for quarantine splits)."""
    flag = F.lit(False)
    for r in rules:
        if r.column in df.columns:
            flag = flag | F.coalesce(r.violation(), F.lit(False))
    return flag


def unique_failures(df: DataFrame, schema: str, key: str = "tconst") -> DataFrame:
    """Every row whose key occurs more than once fails once with 'unique'."""
    dup = df.groupBy(key).count().where(F.col("count") > 1).select(key)
    rows = df.select(key).where(F.col(key).isNotNull()).join(dup, on=key, how="inner")
    return rows.select(
        F.lit(schema).alias("schema"),
        F.lit(key).alias("column"),
        F.lit("unique").alias("check"),
        F.col(key).cast("string").alias("key"),
        _as_text(F.col(key)).alias("failure_case"),
    )


def table_failure(df: DataFrame, schema: str, column: str, check: str, failed: bool, case: str) -> DataFrame:
    """A single table-level failure row when ``failed``."""
    spark = df.sparkSession
    rows = [(schema, column, check, None, case)] if failed else []
    return spark.createDataFrame(rows, "schema STRING, column STRING, check STRING, key STRING, failure_case STRING")


def validate_basics(basics: DataFrame) -> DataFrame:
    """Failures of typed basics rows against the basics contract."""
    return rule_failures(basics, "basics", BASICS_RULES)


def validate_ratings(ratings: DataFrame) -> DataFrame:
    """Failures of ratings rows against the ratings contract."""
    return rule_failures(ratings, "ratings", RATINGS_RULES)


def validate_merged(merged: DataFrame) -> DataFrame:
    """Failures of the merged catalogue: basics and ratings rules plus unique ids."""
    return rule_failures(merged, "merged", MERGED_RULES).unionByName(unique_failures(merged, "merged"))


def validate_filtered(processed: DataFrame) -> DataFrame:
    """Failures of the processed catalogue against the filtered-data contract."""
    n = processed.limit(1).count()
    return (
        unique_failures(processed, "filtered")
        .unionByName(rule_failures(processed, "filtered", FILTERED_RULES))
        .unionByName(table_failure(processed, "filtered", "*", "min_rows", n == 0, "0"))
    )


def validate_features(with_scaled: DataFrame, n_genres: int, min_rows: int = 100) -> DataFrame:
    """Feature contract: ids, scaled ranges, a non-empty vocabulary, > min_rows rows."""
    n = with_scaled.count()
    return (
        unique_failures(with_scaled, "features")
        .unionByName(rule_failures(with_scaled, "features", FEATURE_RULES))
        .unionByName(table_failure(with_scaled, "features", "genre_*", "has_genres", n_genres == 0, "0"))
        .unionByName(table_failure(with_scaled, "features", "*", "min_rows", n <= min_rows, str(n)))
    )


def failure_report(failures: DataFrame, n_keys: int = 10) -> DataFrame:
    """(schema, column, check, n_failures, first_keys) per failed check.

    ``first_keys`` are the ``n_keys`` smallest distinct keys, in order.  Failures
    are counted per key first, and each task passes on only its smallest keys,
    so a check that every row fails costs no more than others.
    """
    work_root(failures.sparkSession)
    check = ["schema", "column", "check"]
    per_key = failures.groupBy(*check, "key").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    smallest = Window.partitionBy(*check).orderBy("key")
    first = (
        per_key.where(F.col("key").isNotNull())
        .withColumn("_rank", F.row_number().over(smallest))
        .where(F.col("_rank") <= n_keys)
        .groupBy(*check)
        .agg(F.array_sort(F.collect_list("key")).alias("first_keys"))
    )
    return (
        per_key.groupBy(*check)
        .agg(F.sum("n").alias("n_failures"))
        .join(first, on=check, how="left")
        .select(*check, "n_failures", F.coalesce("first_keys", F.array().cast("array<string>")).alias("first_keys"))
    )


def column_faults(found: T.StructType, declared: T.StructType) -> dict[str, str]:
    """Declared columns that are absent ('present') or of another type ('type')."""
    types = {f.name: f.dataType for f in found}
    return {
        f.name: "type" if f.name in types else "present" for f in declared if types.get(f.name) != f.dataType
    }


def with_declared_columns(df: DataFrame, declared: T.StructType) -> DataFrame:
    """The declared columns of ``df``; those it lacks or has with another type are null."""
    faults = column_faults(df.schema, declared)
    return df.select(*[(F.lit(None).cast(f.dataType) if f.name in faults else F.col(f.name)).alias(f.name) for f in declared])


def without_faulty(failures: DataFrame, schema: str, faults: dict[str, str]) -> DataFrame:
    """One failure per faulty column in place of all other checks of that column."""
    if not faults:
        return failures
    rows = failures.sparkSession.createDataFrame(
        [(schema, column, check, None, column) for column, check in sorted(faults.items())], failures.schema
    )
    return failures.where(~F.col("column").isin(list(faults))).unionByName(rows)


def raise_on_failures(failures: DataFrame, lazy: bool = True) -> None:
    """Raise ``ContractError`` when there are failures.

    Lazy mode finds all failures first and names every failed check; otherwise
    the first one found stops.
    """
    report = failure_report(failures if lazy else failures.limit(1)).orderBy("schema", "column", "check").collect()
    if report:
        raise ContractError(report)
