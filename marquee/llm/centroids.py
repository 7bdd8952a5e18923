"""Centroid clustering of integer vectors with 64 components, by bit planes.

Bit b of all 64 components is one 64-bit word, the vector's plane b.  The inner
product of two vectors is then a sum over pairs of planes: the number of bits
that both have, times the weights of the two planes.  Distances are exact
integers, so ties and results do not depend on how the rows are dealt out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.texts import settle
from marquee.llm.tiles import usable

WIDTH = 64
LARGEST = 1 << 27  # sums of 64 squared differences of smaller components fit 64 bits
VECTORS_AT_ONCE = 1024


def planes(vectors: np.ndarray, bits: int) -> np.ndarray:
    """(n, bits) planes of (n, 64) integers in two's complement."""
    of_bits = (vectors[:, None, :] >> np.arange(bits)[:, None] & 1).astype(np.uint8)
    return np.packbits(of_bits, axis=2, bitorder="little").view("<u8")[:, :, 0]


def plane_weights(bits: int) -> np.ndarray:
    """What a bit of each plane counts; the last plane holds the signs."""
    weights = 1 << np.arange(bits)
    weights[-1] *= -1
    return weights


def unpack(packed: np.ndarray) -> np.ndarray:
    """(n, 64) integers from their planes."""
    bits = np.unpackbits(np.ascontiguousarray(packed)[:, :, None].view(np.uint8), axis=2, bitorder="little")
    return np.einsum("nbi,b->ni", bits, plane_weights(packed.shape[1]))


def inner_products(packed: np.ndarray, others: np.ndarray) -> np.ndarray:
    """(n, m) exact inner products of vectors given by their planes."""
    weights = plane_weights(packed.shape[1])
    total = np.zeros((len(packed), len(others)), np.int64)
    for own, weight in zip(packed.T, weights):
        for other, second in zip(others.T, weights):
            total += np.bitwise_count(own[:, None] & other[None, :]) * (weight * second)
    return total


def nearest(packed: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of each vector, ties to the first, and the squared distance."""
    others = planes(centroids, packed.shape[1])
    own = (unpack(packed) ** 2).sum(axis=1)
    distances = own[:, None] - 2 * inner_products(packed, others) + (centroids**2).sum(axis=1)
    cluster = distances.argmin(axis=1)
    return cluster, distances[np.arange(len(cluster)), cluster]


def batches_of_planes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Portions of (id, planes) rows with their planes as a matrix."""
    for batch in batches:
        for start in range(0, batch.num_rows, VECTORS_AT_ONCE):
            rows = batch.slice(start, VECTORS_AT_ONCE)
            yield rows, np.frombuffer(b"".join(rows.column(1).to_pylist()), "<u8").reshape(rows.num_rows, -1)


def next_centroids(packed: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Floored means of the vectors nearest to each centroid; one without vectors stays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for _, rows in batches_of_planes(batches):
            cluster, _ = nearest(rows, centroids)
            np.add.at(sums, cluster, unpack(rows))
            sizes += np.bincount(cluster, minlength=len(sizes))
        cells = np.column_stack([sizes, sums]).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], ["cell", "value"])

    found = packed.mapInArrow(run, "cell long, value long").groupBy("cell").agg(F.sum("value").alias("value"))
    cells = found.orderBy("cell").toArrow()["value"].to_numpy().reshape(len(centroids), WIDTH + 1)
    sizes, sums = cells[:, :1], cells[:, 1:]
    return np.where(sizes > 0, sums // np.maximum(sizes, 1), centroids)


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 40,
    rounds: int = 5,
    scale: int = 256,
    seed: str = "2",
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """(id, cluster, distance, centroid) of every vector with 64 finite components.

    Components become floor(scale * x).  The vectors with the smallest SHA-256
    of ``<seed>:<id>`` are the first centroids, and each round replaces those
    that have vectors by their floored mean.  ``distance`` is squared.  Other
    vectors take no part; repeated rows count each time, a missing id is hashed
    as an empty text, with fewer vectors than clusters each starts one, an empty
    table gives an empty result, and other columns are not read.  Components
    whose distances could pass 64 bits (LARGEST) raise an error.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    rows = rows.where(usable(F.col("vector")) & (F.size("vector") == WIDTH))
    fits = F.forall("vector", lambda x: F.abs(x * scale) < LARGEST)
    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("long"))
    rows = rows.select("id", F.when(fits, whole).otherwise(F.raise_error(F.lit("a component is too large for exact distances"))).alias("vector"))
    largest = rows.agg(F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")))).first()[0]
    if largest is None:
        return rows.select(F.col("id").alias(id_column), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"), F.col("vector").alias("centroid"))
    bits = int(largest).bit_length() + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = batch.column(1).flatten().to_numpy().reshape(-1, WIDTH)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([p.tobytes() for p in planes(matrix, bits)])], ["id", "planes"])

    kind = rows.schema["id"].dataType.simpleString()
    packed = settle(rows.mapInArrow(pack, f"id {kind}, planes binary"), "planes")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = packed.orderBy(order, "planes").limit(clusters).select("planes").toArrow()["planes"].to_pylist()
    centroids = unpack(np.frombuffer(b"".join(first), "<u8").reshape(len(first), bits))
    for _ in range(rounds):
        centroids = next_centroids(packed, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, matrix in batches_of_planes(batches):
            cluster, distance = nearest(matrix, centroids)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster.astype("i4")), pa.array(distance)], ["id", "cluster", "distance"])

    assigned = settle(packed.mapInArrow(assign, f"id {kind}, cluster int, distance long"), "clusters")
    named = spark.createDataFrame([(i, row) for i, row in enumerate(centroids.tolist())], "cluster int, centroid array<long>")
    return assigned.join(F.broadcast(named), "cluster").select(F.col("id").alias(id_column), "cluster", "distance", "centroid")
