"""Approximate nearest neighbours over partitions learned from a neighbour graph.

The neighbour graph of a bounded sample is cut into parts of equal size with as
few cut edges as possible.  A softmax classifier then learns, for a vector, in
which parts its neighbours lie.  Every vector is indexed in its likeliest part,
and a query is compared exactly with the rows of its likeliest parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from marquee.llm.exact_search import distinct_rows, usable_rows
from marquee.llm.texts import settle
from marquee.llm.tiles import ROWS_PER_TILE, merge_lists, pack, search_tiles

SAMPLE = 8192  # vectors that the partitions are learned from
PARTS = 64
PROBED = 3 / 4  # share of the parts that a query is compared with
NEIGHBOURS = 20


def neighbour_graph(rows: np.ndarray, k: int) -> np.ndarray:
    """For each row the places of its k nearest other rows by inner product."""
    found = np.empty((len(rows), k), np.int64)
    for start in range(0, len(rows), 1024):
        scores = rows[start : start + 1024] @ rows.T
        scores[np.arange(len(scores)), np.arange(start, start + len(scores))] = -np.inf
        found[start : start + 1024] = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    return found


def balanced_parts(graph: np.ndarray, rows: np.ndarray, parts: int, rounds: int = 30, seed: int = 42) -> np.ndarray:
    """Part of each node, all of nearly equal size, with most neighbours together.

    Each round, nodes move to the part that holds most of their neighbours, the
    surest first and only while the part has room.
    """
    n, random = len(graph), np.random.default_rng(seed)
    room = -(-n // parts)
    sources, targets = np.repeat(np.arange(n), graph.shape[1]), graph.ravel()
    pull = rows @ rows[random.choice(n, parts, replace=False)].T
    for _ in range(rounds):
        best_first = np.argsort(-pull, axis=None, kind="stable")
        part, left, missing = np.full(n, -1), np.full(parts, room), n
        for place in best_first.tolist():
            node, wanted = divmod(place, parts)
            if part[node] < 0 and left[wanted]:
                part[node] = wanted
                left[wanted] -= 1
                missing -= 1
                if not missing:
                    break
        pull = np.zeros((n, parts))
        np.add.at(pull, (sources, part[targets]), 1)
        np.add.at(pull, (targets, part[sources]), 1)
        pull += 0.5 * np.eye(parts)[part]
    return part


def fit_router(rows: np.ndarray, targets: np.ndarray, steps: int = 300, rate: float = 0.05) -> np.ndarray:
    """Weights (width + 1, parts) of a softmax classifier for the shares ``targets``."""
    inputs = np.hstack([rows, np.ones((len(rows), 1))])
    weights = np.zeros((inputs.shape[1], targets.shape[1]))
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        logits = inputs @ weights
        chances = np.exp(logits - logits.max(axis=1, keepdims=True))
        chances /= chances.sum(axis=1, keepdims=True)
        gradient = inputs.T @ (chances - targets) / len(rows) + 1e-5 * weights
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return weights


def learn_partitions(rows: np.ndarray) -> np.ndarray:
    """Router weights learned from sampled vectors of one length."""
    parts = min(PARTS, len(rows) // PARTS)
    graph = neighbour_graph(rows, NEIGHBOURS)
    part = balanced_parts(graph, rows, parts)
    member = np.eye(parts)[part]
    return fit_router(rows, (member + member[graph].sum(axis=1)) / (NEIGHBOURS + 1))


def learn_routers(rows: DataFrame) -> dict[int, tuple[int, np.ndarray]]:
    """First part number and router weights of every vector length with enough rows for two parts."""
    widths = rows.groupBy(F.size("vector").alias("width")).count().where(F.col("count") >= 2 * PARTS).orderBy("width").collect()
    routers, first = {}, 1
    for width, _ in widths:
        sample = rows.where(F.size("vector") == width).orderBy(F.xxhash64("id"), "id", "mark").limit(SAMPLE).select("vector").toArrow()
        weights = learn_partitions(sample["vector"].combine_chunks().flatten().to_numpy().reshape(-1, width))
        routers[width] = first, weights
        first += weights.shape[1]
    return routers


def route(vectors: DataFrame, routers: dict[int, tuple[int, np.ndarray]]) -> DataFrame:
    """Add ``parts`` to (id, mark, vector, is_query): the likeliest part first, more for queries.

    Vectors of a length that has no router are all in part 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for vector, is_query in zip(batch.column(2), batch.column(3).to_pylist()):
                row = vector.values.to_numpy()
                if len(row) not in routers:
                    parts.append([0])
                    continue
                first, weights = routers[len(row)]
                logits = row @ weights[:-1] + weights[-1]
                wanted = int(np.ceil(PROBED * len(logits))) if is_query else 1
                parts.append(first + np.argsort(-logits, kind="stable")[:wanted])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(parts, pa.list_(pa.int64()))], [*batch.schema.names, "parts"])

    return vectors.mapInArrow(run, StructType([*vectors.schema, StructField("parts", ArrayType(LongType()))]))


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """(query_id, rank, vec_id, score): about the k nearest other rows of every query row.

    Nearness is the inner product in double precision, ties to the smaller id.
    Partitions are learned from SAMPLE vectors of each length and every vector is
    indexed; only vectors of one length are compared.  ``is_query`` is a condition
    on the column ``id``.  Rows without an id and vectors that are null, empty,
    zero or hold a null or non-finite component take no part.  Rows that agree in
    id and vector count once; each other row with a shared id is a query and a
    candidate of its own.  An empty table gives an empty result, and other columns
    are not read.
    """
    rows = distinct_rows(usable_rows(vectors, id_column, vector_column)).where(F.exists("vector", lambda x: x != 0))
    rows = settle(rows.withColumn("is_query", is_query), "vectors")
    routed = settle(route(rows, learn_routers(rows)), "routed")

    homes = routed.select("id", "mark", "vector", F.element_at("parts", 1).alias("part"))
    tiles = homes.groupBy("part").agg(F.ceil(F.count("*") / ROWS_PER_TILE).alias("shares")).collect()  # one row a part
    if not tiles:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    shares = F.create_map(*[F.lit(int(x)) for row in tiles for x in row])
    shards = pack(
        homes.withColumn("share", F.pmod(F.xxhash64("id"), shares[F.col("part")])).repartition("part", "share"), "part long, share long"
    )
    asked = routed.where("is_query").select("id", "mark", "vector", F.explode("parts").alias("part"))
    asked = asked.where(shares[F.col("part")].isNotNull()).repartition("part")  # a part may be nobody's likeliest
    queries = pack(asked, "part long").select(
        F.col("ids").alias("query_ids"),
        F.col("rows").alias("queries"),
        "width",
        "part",
        F.explode(F.sequence(F.lit(0).cast("long"), shares[F.col("part")] - 1)).alias("share"),
    )
    return merge_lists(search_tiles(queries.join(shards, ["part", "share", "width"]), k, integers=False), k)
