"""Clusters of vectors by exact nearest centroids.

Vectors become whole numbers, and all distances are exact. A Walsh-Hadamard transform keeps
distances up to a constant factor and gathers the coarse shape of a vector in its first
coefficients. Their differences add up to a lower bound that rules most centroids out early;
only those that remain are compared on all coefficients.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

SIZE = 64
SCALE = 64
CENTROIDS = 16
ROUNDS = 3
SEED = 1
#: Where each stage of a comparison ends, in coefficients.
STAGES = (4, 16, SIZE)
#: Squared distances of larger components wouldn't fit 64 bits once transformed.
LARGEST = 1 << 24


def walsh_matrix() -> np.ndarray:
    """The Walsh-Hadamard matrix, columns by their number of sign changes."""
    matrix = np.ones((1, 1))
    while len(matrix) < SIZE:
        matrix = np.kron(matrix, [[1, 1], [1, -1]])
    return matrix[:, np.argsort((np.diff(matrix, axis=0) != 0).sum(axis=0))]


WALSH = walsh_matrix()


def transformed(vectors: np.ndarray) -> np.ndarray:
    """Coefficients of each vector; exact, as no sum reaches 2**53."""
    return (vectors.astype(np.float64) @ WALSH).astype(np.int64)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid (the smaller on a tie) and the squared
    distance to it."""
    own, others = transformed(vectors), transformed(centroids)

    def apart(rows: np.ndarray, columns: np.ndarray, start: int, stop: int) -> np.ndarray:
        return ((own[rows, start:stop] - others[columns, start:stop]) ** 2).sum(axis=-1)

    every = np.arange(len(own))
    so_far = apart(every[:, None], np.arange(len(others)), 0, STAGES[0])
    within = apart(every, so_far.argmin(axis=1), 0, SIZE)
    for start, stop in zip(STAGES, STAGES[1:]):
        rows, columns = np.nonzero(so_far <= within[:, None])
        so_far[rows, columns] += apart(rows, columns, start, stop)
    best = so_far.argmin(axis=1)
    return best, so_far[every, best] // SIZE


def whole_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and whole-number components of the vectors without null or non-finite ones."""
    for batch in batches:
        values = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
        values = values.astype(np.float64).reshape(-1, SIZE)
        kept = np.isfinite(values).all(axis=1)
        whole = np.floor(SCALE * values[kept])
        if (np.abs(whole) > LARGEST).any():
            raise OverflowError(f"a vector has a component beyond {LARGEST // SCALE}")
        if kept.any():
            yield batch.column("id").filter(pa.array(kept)), whole.astype(np.int64)


def first_centroids(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, whole in whole_vectors(batches):
            yield pa.RecordBatch.from_pydict({"id": ids, "whole": [*whole]})

    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
                   .cast("binary"), 256)
    kind = vectors.schema["id"].dataType.simpleString()
    chosen = (vectors.mapInArrow(read, f"id {kind}, whole array<bigint>")
              .orderBy(order, "whole").limit(count).collect())
    return np.array([row["whole"] for row in chosen], np.int64).reshape(-1, SIZE)


def cluster_totals(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """One row a centroid: its vectors' component sums, their number and summed distance."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(centroids), SIZE + 2), np.int64)
        for _, whole in whole_vectors(batches):
            cluster, distance = nearest(whole, centroids)
            parts = np.column_stack((whole, np.ones_like(distance), distance))
            for k in np.unique(cluster):
                totals[k] += parts[cluster == k].sum(axis=0)
        cluster, part = np.nonzero(totals)
        yield pa.RecordBatch.from_pydict(
            {"cluster": cluster, "part": part, "total": totals[cluster, part]})

    totals = np.zeros((len(centroids), SIZE + 2), np.int64)
    for cluster, part, total in (vectors.mapInArrow(add, "cluster bigint, part bigint, total bigint")
                                 .groupBy("cluster", "part").agg(F.sum("total")).collect()):
        totals[cluster, part] = total
    return totals


def cluster_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    count: int = CENTROIDS, rounds: int = ROUNDS,
                    seed: int = SEED) -> DataFrame:
    """Deal vectors of 64 components out to ``count`` clusters.

    Each component x counts as floor(64 * x). The first centroids are the vectors with the
    smallest SHA-256 of ``seed``:id. Every round moves each centroid to the mean of its
    vectors, rounded down; one without vectors stays.

    Returns one row per vector: the id, ``cluster``, ``distance`` (squared),
    ``cluster_inertia`` and ``inertia`` (distances summed over its cluster and over all), and
    ``centroid_sha256`` (of its centroid's components, joined by commas). Vectors that are
    null, have another length, or hold a null or non-finite component are left out; an empty
    table gives no rows. Repeated rows each count, and null ids are kept. With fewer vectors
    than ``count`` each starts a cluster. Components beyond 262,144 raise an error. Other
    columns are ignored.
    """
    vectors = (table.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
               .where(F.size("vector") == SIZE))
    centroids = first_centroids(vectors, count, seed)
    for _ in range(rounds):
        totals = cluster_totals(vectors, centroids)
        sums, members = totals[:, :SIZE], totals[:, SIZE:SIZE + 1]
        centroids = np.where(members > 0, sums // np.maximum(members, 1), centroids)
    inertias = cluster_totals(vectors, centroids)[:, -1]
    digests = np.array([sha256(",".join(map(str, c)).encode()).hexdigest()
                        for c in centroids.tolist()], object)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, whole in whole_vectors(batches):
            cluster, distance = nearest(whole, centroids)
            yield pa.RecordBatch.from_pydict({
                "id": ids, "cluster": cluster.astype(np.int32), "distance": distance,
                "cluster_inertia": inertias[cluster],
                "inertia": np.full(len(ids), inertias.sum()),
                "centroid_sha256": digests[cluster]})

    kind = table.schema[id_col].dataType.simpleString()
    return (vectors.mapInArrow(assign, f"id {kind}, cluster int, distance bigint, "
                                       "cluster_inertia bigint, inertia bigint, "
                                       "centroid_sha256 string")
            .withColumnRenamed("id", id_col))
