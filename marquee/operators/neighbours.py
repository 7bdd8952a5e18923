"""Exact cosine nearest neighbours over the whole index.

Seeds and index rows are hashed into blocks of bounded size.  Every (seed
block, index block) pair meets in one task through ``cogroup``: each seed row
is copied once per index block and each index row once per seed block (a
replicated grid, as in distributed matrix multiplication), never all pairs of
rows.  The task multiplies the two blocks with NumPy and keeps only the best
``k`` candidates per seed under the ranking order; a ranking window with a
literal bound then merges the per-block lists.  The answer is exact: every
index row is scored against every seed, and the per-block cut keeps any row
that can still reach the global top ``k``.

Ranking order: cosine rounded to 9 places descending, then neighbour tconst
ascending.  A seed is never its own neighbour (excluded by id), so a twin
with an identical vector can rank first.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.vectors import report_score
from marquee.sources.shipping import ship_by_value

ship_by_value(sys.modules[__name__])

# Titles that bucket trees are fitted on, at most.
TREE_SAMPLE = 100_000
# Every row is copied once per block of the other side, so blocks are large.
DEFAULT_BLOCK_ROWS = 65_536
MIN_BLOCK_ROWS = 256
BUCKET_ROWS = 4096
SCORES_AT_ONCE = 1 << 20
# Seeds of one group whose bounds are computed together, and rows they are tried on first.
SEEDS_AT_ONCE = 1024
TRIED_FIRST = 256

_BLOCK_SCHEMA = "seed_tconst string, tconst string, title string, score double, rscore double"


def _block_count(n: int, block_rows: int) -> int:
    return max(1, math.ceil(n / block_rows))


def _stack(col: pd.Series) -> np.ndarray:
    return np.vstack([np.asarray(v, dtype=np.float64) for v in col.to_numpy()])


_EMPTY_BLOCK = pd.DataFrame(
    {
        "seed_tconst": pd.Series(["x"], dtype=object),
        "tconst": pd.Series(["x"], dtype=object),
        "title": pd.Series(["x"], dtype=object),
        "score": pd.Series([0.0], dtype="float64"),
        "rscore": pd.Series([0.0], dtype="float64"),
    }
).iloc[:0]


def _top_rows(ranked: np.ndarray, valid: np.ndarray, k: int | None) -> np.ndarray:
    """Mask of the best k entries per row: rounded score descending, column order on ties."""
    n_cand = ranked.shape[1]
    if k is None or k >= n_cand:
        return valid
    # Threshold = k-th largest rounded score per seed; ties at the threshold
    # are taken in tconst order (= column order) until k.
    thr = np.partition(ranked, n_cand - k, axis=1)[:, n_cand - k]
    above = ranked > thr[:, None]
    tied = ranked == thr[:, None]
    room = k - above.sum(axis=1)
    return (above | (tied & (np.cumsum(tied, axis=1) <= room[:, None]))) & valid


class Groups:
    """Rows of a block by their 0/1 columns, with the norm of all other columns."""

    def __init__(self, mat: np.ndarray, flags: np.ndarray):
        self.sets, self.group = np.unique(mat[:, flags], axis=0, return_inverse=True)
        self.group = self.group.ravel()
        self.rest = np.sqrt((mat[:, ~flags] ** 2).sum(axis=1))
        self.order = np.argsort(self.group, kind="stable")
        self.starts = np.searchsorted(self.group[self.order], np.arange(len(self.sets) + 1))
        self.low, self.high = (f.reduceat(self.rest[self.order], self.starts[:-1]) for f in (np.minimum, np.maximum))

    def members(self, groups: np.ndarray) -> np.ndarray:
        return np.concatenate([self.order[self.starts[g] : self.starts[g + 1]] for g in groups])


def cosine_bounds(rest: np.ndarray, flags: np.ndarray, others: Groups) -> np.ndarray:
    """(rows, groups) greatest cosines of rows, which all have ``flags``, with any row of each group.

    With norms a and b outside the flags and c shared flags, the product of two
    rows is at most ab + c.
    """
    shared, theirs = others.sets @ flags, others.sets.sum(axis=1)
    a = rest[:, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        best = np.where(shared > 0, a * theirs / shared, np.inf)  # the b at which the bound is greatest
        b = np.clip(best, others.low, others.high)
        bounds = (a * b + shared) / np.sqrt((a**2 + flags.sum()) * (b**2 + theirs))
    return np.nan_to_num(bounds, nan=0.0)


def reachable(rows: np.ndarray, rest: np.ndarray, flags: np.ndarray, mat: np.ndarray, groups: Groups, k: int) -> np.ndarray:
    """Places in ``mat`` of all rows that can be among the k best of any of ``rows``, in order."""
    bounds = cosine_bounds(rest, flags, groups)
    promising = np.argsort(-bounds.max(axis=0), kind="stable")
    sizes = np.cumsum(np.diff(groups.starts)[promising])
    if sizes[-1] <= TRIED_FIRST + k:
        return np.arange(len(mat))
    tried = mat[groups.members(promising[: np.searchsorted(sizes, TRIED_FIRST + k) + 1])[: TRIED_FIRST + k]]
    with np.errstate(divide="ignore", invalid="ignore"):
        scores = rows @ tried.T / np.outer(np.linalg.norm(rows, axis=1), np.linalg.norm(tried, axis=1))
    # One place more than k, as the seed itself may be among them.
    reached = np.partition(np.nan_to_num(scores, nan=0.0), -(k + 1), axis=1)[:, -(k + 1)]
    needed = (bounds >= reached[:, None] - 1e-8).any(axis=0)
    return np.sort(groups.members(np.flatnonzero(needed)))


def _score_pair_factory(k: int | None, exclude_self: bool):
    def score_pair(seeds: pd.DataFrame, cands: pd.DataFrame) -> pd.DataFrame:
        if seeds.empty or cands.empty:
            return _EMPTY_BLOCK.copy()
        cands = cands.sort_values("tconst", kind="stable").reset_index(drop=True)
        c_mat = _stack(cands["features"])
        c_norm = cands["norm"].to_numpy(dtype=np.float64)
        c_ids = cands["tconst"].to_numpy()
        c_titles = cands["title"].to_numpy()
        pos = pd.Series(np.arange(len(cands)), index=c_ids) if exclude_self else None
        s_all = _stack(seeds["features"])
        if k is None:
            portions = [(np.arange(len(seeds)), np.arange(len(cands)))]
        else:
            flags = ((s_all == 0) | (s_all == 1)).all(axis=0) & ((c_mat == 0) | (c_mat == 1)).all(axis=0)
            own, groups = Groups(s_all, flags), Groups(c_mat, flags)
            members = (
                (g, own.order[i : min(i + SEEDS_AT_ONCE, own.starts[g + 1])])
                for g in range(len(own.sets))
                for i in range(own.starts[g], own.starts[g + 1], SEEDS_AT_ONCE)
            )
            portions = ((m, reachable(s_all[m], own.rest[m], own.sets[g], c_mat, groups, k)) for g, m in members)
        out = []
        # Seeds are scored a chunk at a time, so memory stays the same
        # whatever the block size is.
        chunks = (
            (rows[i : i + size], cols)
            for rows, cols in portions
            for size in [max(1, SCORES_AT_ONCE // len(cols))]
            for i in range(0, len(rows), size)
        )
        for rows, cols in chunks:
            part = seeds.iloc[rows]
            s_norm = part["norm"].to_numpy(dtype=np.float64)
            dots = s_all[rows] @ c_mat[cols].T
            denom = np.outer(s_norm, c_norm[cols])
            with np.errstate(divide="ignore", invalid="ignore"):
                scores = np.where(denom > 0, dots / denom, 0.0)
            rscores = np.round(scores, 9)
            valid = np.ones_like(scores, dtype=bool)
            if exclude_self:
                itself = part["seed_tconst"].map(pos).fillna(-1).to_numpy(np.int64)
                valid &= cols[None, :] != itself[:, None]
            keep = _top_rows(np.where(valid, rscores, -np.inf), valid, k)
            r_idx, c_idx = np.nonzero(keep)
            out.append(
                pd.DataFrame(
                    {
                        "seed_tconst": part["seed_tconst"].to_numpy()[r_idx],
                        "tconst": c_ids[cols[c_idx]],
                        "title": c_titles[cols[c_idx]],
                        "score": scores[r_idx, c_idx],
                        "rscore": rscores[r_idx, c_idx],
                    }
                )
            )
        return pd.concat(out, ignore_index=True) if out else _EMPTY_BLOCK.copy()

    return score_pair


def block_scores(
    seeds: DataFrame,
    index: DataFrame,
    k: int | None,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    exclude_self: bool = True,
    n_seeds: int | None = None,
    n_index: int | None = None,
) -> DataFrame:
    """Per-block candidate lists: at most ``k`` rows per seed per index block.

    ``seeds``: (seed_tconst, features, norm), distinct seed ids.
    ``index``: (tconst, title, features, norm), distinct ids.
    With ``k=None`` every (seed, index row) score is returned.
    """
    spark = seeds.sparkSession
    if n_seeds is None:
        n_seeds = seeds.count()
    if n_index is None:
        n_index = index.count()
    if n_seeds == 0 or n_index == 0:
        return spark.createDataFrame([], _BLOCK_SCHEMA)
    s_blocks = _block_count(n_seeds, block_rows)
    c_blocks = _block_count(n_index, block_rows)
    # Small inputs: split further (down to MIN_BLOCK_ROWS) so every core works.
    target = spark.sparkContext.defaultParallelism
    if s_blocks * c_blocks < target:
        # Both sides split alike: the fewest copies for that many block pairs.
        s_blocks = max(s_blocks, min(math.ceil(math.sqrt(target)), _block_count(n_seeds, MIN_BLOCK_ROWS)))
        c_blocks = max(c_blocks, min(math.ceil(target / s_blocks), _block_count(n_index, MIN_BLOCK_ROWS)))

    # Fresh aliases keep the two sides distinct when seeds come from the index.
    left = seeds.select(
        F.col("seed_tconst").alias("seed_tconst"),
        F.col("features").alias("features"),
        F.col("norm").alias("norm"),
        F.pmod(F.xxhash64("seed_tconst"), F.lit(s_blocks)).cast("int").alias("sb"),
        F.explode(F.sequence(F.lit(0), F.lit(c_blocks - 1))).alias("cb"),
    )
    right = index.select(
        F.col("tconst").alias("tconst"),
        F.col("title").alias("title"),
        F.col("features").alias("features"),
        F.col("norm").alias("norm"),
        F.explode(F.sequence(F.lit(0), F.lit(s_blocks - 1))).alias("sb"),
        F.pmod(F.xxhash64("tconst"), F.lit(c_blocks)).cast("int").alias("cb"),
    )
    fn = _score_pair_factory(k, exclude_self)
    # An explicit partition count keeps adaptive execution from packing all
    # block pairs into one task; both sides use the same one so they co-locate.
    parts = max(1, min(s_blocks * c_blocks, 4 * target))
    left = left.repartition(parts, "sb", "cb")
    right = right.repartition(parts, "sb", "cb")
    return (
        left.groupBy("sb", "cb")
        .cogroup(right.groupBy("sb", "cb"))
        .applyInPandas(lambda a, b: fn(a.drop(columns=["sb", "cb"]), b.drop(columns=["sb", "cb"])), _BLOCK_SCHEMA)
    )


def top_k_neighbours(
    seeds: DataFrame,
    index: DataFrame,
    k: int,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    n_seeds: int | None = None,
    n_index: int | None = None,
) -> DataFrame:
    """(seed_tconst, rank, tconst, title, similarity_score, score) for every seed.

    ``rank`` runs 1..k (fewer when the index holds at most k other titles);
    ``similarity_score`` is the cosine rounded to 4 places, ``score`` the raw
    cosine.
    """
    cands = block_scores(seeds, index, k, block_rows, n_seeds=n_seeds, n_index=n_index)
    w = Window.partitionBy("seed_tconst").orderBy(F.col("rscore").desc(), F.col("tconst").asc())
    ranked = cands.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(k))
    return ranked.select(
        "seed_tconst",
        F.col("rank").cast("int").alias("rank"),
        "tconst",
        "title",
        report_score(F.col("score")).alias("similarity_score"),
        "score",
    )


def seed_vectors(seed_ids: DataFrame, index: DataFrame) -> DataFrame:
    """Index vectors of the distinct seed ids (column ``seed_tconst``)."""
    distinct = seed_ids.select("seed_tconst").where(F.col("seed_tconst").isNotNull()).distinct()
    vec = index.select(F.col("tconst").alias("seed_tconst"), "features", "norm")
    return distinct.join(vec, on="seed_tconst", how="inner")


def grouped_block_scores(
    seeds: DataFrame,
    index: DataFrame,
    k: int,
    group_col: str,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """``block_scores`` inside each group (e.g. a hash bucket) of both sides.

    Block counts are sized per group from a grouped count (one row per group),
    so a crowded group is split into bounded blocks like a whole index would be.
    """
    s_counts = seeds.groupBy(group_col).agg(F.count(F.lit(1)).alias("_sn"))
    c_counts = index.groupBy(group_col).agg(F.count(F.lit(1)).alias("_cn"))
    sizes = s_counts.join(c_counts, on=group_col, how="inner").select(
        group_col,
        F.greatest(F.ceil(F.col("_sn") / F.lit(block_rows)), F.lit(1)).cast("int").alias("_sbk"),
        F.greatest(F.ceil(F.col("_cn") / F.lit(block_rows)), F.lit(1)).cast("int").alias("_cbk"),
    )
    left = seeds.join(sizes, on=group_col, how="inner").select(
        F.col(group_col).alias("g"),
        F.col("seed_tconst").alias("seed_tconst"),
        F.col("features").alias("features"),
        F.col("norm").alias("norm"),
        F.pmod(F.xxhash64("seed_tconst"), F.col("_sbk")).cast("int").alias("sb"),
        F.explode(F.sequence(F.lit(0), F.col("_cbk") - 1)).alias("cb"),
    )
    right = index.join(sizes, on=group_col, how="inner").select(
        F.col(group_col).alias("g"),
        F.col("tconst").alias("tconst"),
        F.col("title").alias("title"),
        F.col("features").alias("features"),
        F.col("norm").alias("norm"),
        F.explode(F.sequence(F.lit(0), F.col("_sbk") - 1)).alias("sb"),
        F.pmod(F.xxhash64("tconst"), F.col("_cbk")).cast("int").alias("cb"),
    )
    fn = _score_pair_factory(k, True)
    keys = ["g", "sb", "cb"]
    return (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInPandas(lambda a, b: fn(a.drop(columns=keys), b.drop(columns=keys)), _BLOCK_SCHEMA)
    )


def split_trees(sample: np.ndarray, tables: int, depth: int, seed: int = 42) -> list[tuple[np.ndarray, list[np.ndarray]]]:
    """Per table, a direction for each level and the median that splits each node there.

    Directions join two sampled vectors, so they follow the spread of the data,
    and medians keep the two halves of every split equally large.
    """
    rng = np.random.default_rng(seed)
    trees = []
    for _ in range(tables):
        ends = sample[rng.integers(0, len(sample), (2, depth))]
        directions = (ends[0] - ends[1] + 1e-3 * rng.standard_normal(ends[0].shape)).T
        node, medians = np.zeros(len(sample), np.int64), []
        for level, values in enumerate((sample @ directions).T):
            order = np.lexsort((values, node))
            found, starts, sizes = np.unique(node[order], return_index=True, return_counts=True)
            split = np.zeros(1 << level)
            split[found] = values[order][starts + (sizes - 1) // 2]
            medians.append(split)
            node = 2 * node + (values > split[node])
        trees.append((directions, medians))
    return trees


def tree_codes(mat: np.ndarray, trees: list[tuple[np.ndarray, list[np.ndarray]]]) -> np.ndarray:
    """Bucket of each vector in every table, numbered apart between tables."""
    codes = np.zeros((len(mat), len(trees)), np.int64)
    for table, (directions, medians) in enumerate(trees):
        node = np.zeros(len(mat), np.int64)
        for values, split in zip((mat @ directions).T, medians):
            node = 2 * node + (values > split[node])
        codes[:, table] = node + (table << len(medians))
    return codes


def tree_buckets(index: DataFrame, tables: int, depth: int) -> DataFrame:
    """Index rows repeated once per table with their bucket in that table.

    The trees are fitted on at most ``TREE_SAMPLE`` titles; every title is placed.
    """
    rows = index.orderBy(F.xxhash64("tconst"), "tconst").limit(TREE_SAMPLE).select("features").toPandas()
    trees = split_trees(_stack(rows["features"]), tables, depth)

    @F.pandas_udf("array<long>")
    def codes(features: pd.Series) -> pd.Series:
        return pd.Series(list(tree_codes(_stack(features), trees)) if len(features) else [], dtype=object)

    return index.select("*", F.explode(codes(F.col("features"))).alias("bucket"))


def approx_top_k_neighbours(
    index: DataFrame,
    k: int,
    tables: int = 16,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Approximate k nearest neighbours of every index title.

    Candidates are titles sharing a bucket in any of ``tables`` trees; every
    candidate's score is its true cosine, and each seed keeps its best k.
    Trees halve the catalogue until buckets hold about ``bucket_rows`` titles,
    so the work grows with n * bucket_rows * tables instead of n^2.  An index
    that fits one bucket needs no second table and gets exact answers.
    """
    n = index.count()
    depth = max(0, math.ceil(math.log2(max(n, 1) / bucket_rows)))
    hashed = tree_buckets(index, tables if depth else 1, depth)
    seeds = hashed.select(F.col("tconst").alias("seed_tconst"), "features", "norm", "bucket")
    cands = grouped_block_scores(seeds, hashed, k, "bucket", bucket_rows)
    unique = cands.dropDuplicates(["seed_tconst", "tconst"])
    w = Window.partitionBy("seed_tconst").orderBy(F.col("rscore").desc(), F.col("tconst").asc())
    ranked = unique.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(k))
    return ranked.select(
        "seed_tconst",
        F.col("rank").cast("int").alias("rank"),
        "tconst",
        "title",
        report_score(F.col("score")).alias("similarity_score"),
        "score",
    )
