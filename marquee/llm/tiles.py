"""Inner products of packed blocks of vectors and the best rows of each query."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_TILE = 4096


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & (F.size(vector) > 0), F.lit(False))


def pack(vectors: DataFrame, keys: str = "") -> DataFrame:
    """(keys, width, ids, rows) tiles of at most ROWS_PER_TILE vectors with equal keys.

    ``vectors`` is (id, mark, vector, keys...), with ``keys`` declared as fields;
    ``ids`` holds pairs of an id and a mark, which tells rows with one id apart.
    Each task packs what it has read, so nothing is shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_tiles: dict[tuple, tuple[list, list]] = {}

        def close(key: tuple) -> pa.RecordBatch:
            ids, rows = open_tiles.pop(key)
            values = [[k] for k in key] + [[np.array(ids, "<i8").tobytes()], [np.array(rows, "<f8").tobytes()]]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], names)

        for batch in batches:
            ids, marks, vectors, *rest = batch.columns
            names = [*batch.schema.names[3:], "width", "ids", "rows"]
            types = [*batch.schema.types[3:], pa.int32(), pa.binary(), pa.binary()]
            for i, vector, *key in zip(zip(ids.to_pylist(), marks.to_pylist()), vectors, *(c.to_pylist() for c in rest)):
                row = vector.values.to_numpy()
                tile = open_tiles.setdefault((*key, len(row)), ([], []))
                tile[0].append(i)
                tile[1].append(row)
                if len(tile[0]) == ROWS_PER_TILE:
                    yield close((*key, len(row)))
        for key in list(open_tiles):
            yield close(key)

    return vectors.mapInArrow(run, f"{keys}{', ' if keys else ''}width int, ids binary, rows binary")


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    places = np.arange(len(ids))
    if len(ids) > k:
        places = np.flatnonzero(scores >= np.partition(scores, len(ids) - k)[len(ids) - k])
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


def exact_integers(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers as 64-bit integers."""
    largest = np.abs(queries).max() * np.abs(rows).max() * queries.shape[1]
    if largest < 2**53:  # every partial sum is then exact in double precision
        return (queries @ rows.T).astype(np.int64)
    return queries.astype(np.int64) @ rows.astype(np.int64).T


def search_tiles(pairs: DataFrame, k: int, integers: bool) -> DataFrame:
    """(query_id, mark, vec_id, score) of the k best rows of each query in each tile pair.

    ``pairs`` is (query_ids, queries, ids, rows, width).  A query never finds its
    own row.
    """
    kind = "long" if integers else "double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, left, other, right, width in zip(*(c.to_pylist() for c in batch.columns)):
                query_ids, names = (np.frombuffer(x, "<i8").reshape(-1, 2) for x in (own, other))
                ids = names[:, 0]
                queries, rows = (np.frombuffer(x, "<f8").reshape(-1, width) for x in (left, right))
                for start in range(0, len(query_ids), 512):
                    found = []
                    part = queries[start : start + 512]
                    scores = exact_integers(part, rows) if integers else part @ rows.T
                    for query_id, query, line in zip(query_ids[start : start + 512], part, scores):
                        places = np.flatnonzero((names != query_id).any(axis=1))
                        line = line[places]
                        if not integers:
                            # A matrix product may round equal rows differently: take all that
                            # could belong to the best and sum these alike.
                            if len(line) > k:
                                slack = 1e-12 * (1 + np.abs(query).sum() * np.abs(rows).max())
                                near = line >= np.partition(line, len(line) - k)[len(line) - k] - slack
                                places = places[near]
                            line = (rows[places] * query).sum(axis=1)
                        top = best(line, ids[places], k)
                        found.append((*np.tile(query_id[:, None], len(top)), ids[places[top]], line[top]))
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "mark", "vec_id", "score"])

    columns = pairs.select("query_ids", "queries", "ids", "rows", "width")
    return columns.mapInArrow(run, f"query_id long, mark long, vec_id long, score {kind}")


def merge_lists(found: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best of all lists of a query.

    Spark keeps k rows a query in each task before the shuffle, so lists shrink
    from tile to task to query.
    """
    order = Window.partitionBy("query_id", "mark").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
