"""Title lookups: keys, ids, namesakes and seed resolution.

Containment ("the key contains the query, or the query contains the key") has
no equality to join on.  A block of texts to look for becomes one automaton that
finds them all in a single pass over a text, so every text is read once per
block, whatever the number of matches.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.numeric import floor_int
from marquee.functions.text import lookup_key
from marquee.operators import blocks
from marquee.operators.blocks import compare_blocks
from marquee.session import work_root
from marquee.sources.shipping import ship_by_value

ship_by_value(sys.modules[__name__])
ship_by_value(blocks)

# Texts that one automaton looks for, and texts that one task reads with it.
WANTED_PER_BLOCK = 20_000
READ_PER_BLOCK = 200_000
HITS_AT_ONCE = 1_000_000
# Requests for one and the same thing that one task answers, about.
REQUESTS_PER_TASK = 50_000


def title_keys(index: DataFrame) -> DataFrame:
    """One row per lookup key: the smallest tconst carrying it and how many do."""
    return index.where(F.col("title_key").isNotNull()).groupBy("title_key").agg(
        F.min("tconst").alias("tconst"), F.count(F.lit(1)).alias("n_titles")
    )


def join_lists(requests: DataFrame, lists: DataFrame, key: str, id_col: str) -> DataFrame:
    """Inner join of requests with the one row of ``lists`` for their ``key``.

    Much of the demand is for few titles and queries.  Requests for these are dealt
    over several tasks by their id, each with its own copy of the list.
    """
    asked = requests.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / REQUESTS_PER_TASK).cast("int").alias("_parts"))
    hot = F.broadcast(asked.where(F.col("_parts") > 1))
    parts = F.coalesce("_parts", F.lit(1))
    dealt = requests.join(hot, on=key, how="left").withColumn("_part", F.pmod(F.xxhash64(id_col), parts).cast("int")).drop("_parts")
    copies = lists.join(hot, on=key, how="left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_parts")
    return dealt.join(copies, on=[key, "_part"], how="inner").drop("_part")


def lookup_by_id(ids: DataFrame, index: DataFrame) -> DataFrame:
    """Index rows whose tconst equals one of the ids exactly."""
    wanted = ids.select("tconst").where(F.col("tconst").isNotNull()).distinct()
    return index.join(wanted, on="tconst", how="left_semi").select("tconst", "title", "title_key")


def same_title(requests: DataFrame, catalogue: DataFrame, request_col: str = "probe_id") -> DataFrame:
    """Every catalogue title whose primaryTitle equals the requested title exactly."""
    req = requests.select(request_col, F.col("title").alias("_want")).where(F.col("_want").isNotNull())
    cat = catalogue.select("tconst", "primaryTitle", floor_int("startYear").alias("year"))
    return req.join(cat, req["_want"] == cat["primaryTitle"], "inner").select(
        request_col, "tconst", "primaryTitle", "year"
    )


def texts_within(wanted: list[str], texts: list[str]) -> Iterator[list[tuple[int, bool, int]]]:
    """For each text, (place in ``wanted``, whether it only comes later, place of the text).

    The flag is false where the text starts with what was looked for.
    """
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for i, text in enumerate(wanted):
        automaton.add_word(text, (i, len(text)))
    automaton.make_automaton()
    for place, text in enumerate(texts):
        first: dict[int, bool] = {}
        for end, (i, length) in automaton.iter(text):
            first.setdefault(i, end >= length)
        yield [(i, later, place) for i, later in first.items()]


def first_hits(hits: np.ndarray, keep: int | None) -> np.ndarray:
    """The first ``keep`` (wanted, later, text) rows of each wanted text, in order."""
    hits = hits[np.lexsort(hits.T[::-1])]
    if keep is None or not len(hits):
        return hits
    starts = np.flatnonzero(np.diff(hits[:, 0], prepend=-1))
    rank = np.arange(len(hits)) - np.repeat(starts, np.diff(np.append(starts, len(hits))))
    return hits[rank < keep]


def contained_pairs(
    queries: DataFrame,
    targets: DataFrame,
    q: str = "q",
    t: str = "t",
    keep: int | None = None,
    order: tuple[str, ...] = (),
    starts_first: bool = False,
) -> DataFrame:
    """Pairs (q, target row) where the target text contains the query text.

    ``queries``: distinct, non-empty texts in column ``q``.  ``targets``: rows
    with a text column ``t`` and any payload columns, which are kept.  With
    ``keep``, each block of targets gives at most that many rows per query, the
    first ones by the columns ``order``; with ``starts_first``, targets that start
    with the query come before all others.
    """

    def compare(wanted: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(list(order)) if order else rows
        found, fresh = np.empty((0, 3), np.int64), []
        for hits in texts_within(wanted[q].tolist(), rows[t].tolist()):
            fresh += [(i, later and starts_first, place) for i, later, place in hits]
            if len(fresh) > HITS_AT_ONCE:
                found, fresh = first_hits(np.concatenate([found, np.array(fresh, np.int64)]), keep), []
        found = first_hits(np.concatenate([found, np.array(fresh, np.int64).reshape(-1, 3)]), keep)
        pairs = rows.iloc[found[:, 2]].reset_index(drop=True)
        pairs.insert(0, q, wanted[q].to_numpy()[found[:, 0]])
        return pairs

    kinds = ", ".join(f"`{name}` {kind}" for name, kind in [(q, "string"), *targets.dtypes])
    return compare_blocks(queries.select(q), targets.where(F.length(t) > 0), compare, kinds, WANTED_PER_BLOCK, READ_PER_BLOCK)


def containing_pairs(
    queries: DataFrame, targets: DataFrame, q: str = "q", t: str = "t", order: tuple[str, ...] = ()
) -> DataFrame:
    """Pairs (q, target row) where the query text contains the target text.

    With ``order``, each block of targets gives one row per query: the first one by
    these columns.
    """

    def compare(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(list(order)).drop_duplicates(t) if order else rows
        wanted, texts = rows[t].drop_duplicates().tolist(), asked[q].tolist()
        found = []
        for hits in texts_within(wanted, texts):
            found += [min(hits)] if order and hits else hits
        pairs = pd.DataFrame({q: [texts[place] for _, _, place in found], t: [wanted[i] for i, _, _ in found]}, dtype=object)
        return pairs.merge(rows, on=t)[[q, *rows.columns]]

    kinds = ", ".join(f"`{name}` {kind}" for name, kind in [(q, "string"), *targets.dtypes])
    return compare_blocks(targets.where(F.length(t) > 0), queries.select(q), compare, kinds, WANTED_PER_BLOCK, READ_PER_BLOCK)


def partial_key_matches(keys_wanted: DataFrame, keys: DataFrame) -> DataFrame:
    """For each wanted key k: the shortest index key containing k or contained in k.

    ``keys_wanted``: distinct non-empty texts in column ``k``.  Ties go to the
    smaller tconst.  Returns (k, seed_tconst).
    """
    # An empty key is contained in every text; being shortest, it wins outright.
    empty = keys.where(F.col("title_key") == "").agg(F.min("tconst").alias("t0")).first()["t0"]
    if empty is not None:
        return keys_wanted.select("k", F.lit(empty).alias("seed_tconst"))
    wanted = keys_wanted.select(F.col("k").alias("q"))
    targets = keys.select(F.col("title_key").alias("t"), F.length("title_key").alias("len"), "tconst").where(F.col("len") > 0)
    best_first = ("len", "tconst")
    inside = containing_pairs(wanted, targets, order=best_first)
    around = contained_pairs(wanted, targets, keep=1, order=best_first)
    best = inside.unionByName(around).groupBy("q").agg(F.min(F.struct("len", "tconst")).alias("_b"))
    return best.select(F.col("q").alias("k"), F.col("_b.tconst").alias("seed_tconst"))


def resolve_seeds(requests: DataFrame, index: DataFrame, keys: DataFrame, id_col: str) -> DataFrame:
    """Resolve each request (id_col, title, tconst) to one seed title.

    A non-empty tconst found in the index wins ('id').  Otherwise the stripped,
    lower-cased title must equal a key ('exact') or, failing that, contain or
    be contained in one ('partial').  Resolution runs once per distinct
    (tconst, key) pair -- a hot title asked a million times is resolved once --
    and the answer is joined back to the requests.  Unresolved requests carry
    the error text ``Title not found: '<title>'``.  Other request columns are
    passed through.
    """
    work_root(requests.sparkSession)
    extra = [c for c in requests.columns if c not in (id_col, "title", "tconst")]
    req = requests.select(
        id_col,
        *extra,
        F.col("title"),
        F.coalesce(F.col("tconst"), F.lit("")).alias("_want_id"),
        lookup_key(F.coalesce(F.col("title"), F.lit(""))).alias("k"),
    )
    # The distinct pairs and the exact lookup feed several branches; they are
    # small (one row per distinct request text), so they are materialized once.
    pairs = req.select("_want_id", "k").distinct().checkpoint()
    ids = index.select(F.col("tconst").alias("_want_id")).where(F.length("_want_id") > 0)
    by_id = pairs.join(ids.withColumn("_id_hit", F.lit(True)), on="_want_id", how="left")

    wanted = pairs.select("k").where(F.length("k") > 0).distinct()
    looked_up = wanted.join(
        keys.select(F.col("title_key").alias("k"), F.col("tconst").alias("_exact")), on="k", how="left"
    ).checkpoint()
    exact = looked_up.where(F.col("_exact").isNotNull()).select(
        "k", F.col("_exact").alias("_key_seed"), F.lit("exact").alias("_key_how")
    )
    misses = looked_up.where(F.col("_exact").isNull()).select("k")
    partial = partial_key_matches(misses, keys).select(
        "k", F.col("seed_tconst").alias("_key_seed"), F.lit("partial").alias("_key_how")
    )
    by_key = exact.unionByName(partial)

    resolved = by_id.join(by_key, on="k", how="left").select(
        "_want_id",
        "k",
        F.when(F.col("_id_hit"), F.col("_want_id")).otherwise(F.col("_key_seed")).alias("seed_tconst"),
        F.when(F.col("_id_hit"), F.lit("id")).otherwise(F.col("_key_how")).alias("matched_by"),
    )
    joined = req.join(resolved, on=["_want_id", "k"], how="left")
    err = F.when(
        F.col("seed_tconst").isNull(),
        F.concat(F.lit("Title not found: '"), F.coalesce(F.col("title"), F.lit("")), F.lit("'")),
    )
    return joined.select(id_col, "title", "seed_tconst", "matched_by", err.alias("error"), *extra)
