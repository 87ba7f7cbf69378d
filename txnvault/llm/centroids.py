"""K-means in whole numbers: the same clusters on every run, however the rows are dealt.

Each vector keeps its dot product with every centroid. When a centroid moves, the
products change only by the components that moved, so a round reads those
components alone, and all arithmetic is exact: no rounding depends on the order of
the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnvault.llm.store import StepTable, stored

#: Scaled components stay below this, so that every product and distance fits 64 bits.
LARGEST = 2**27

STATE = "vec_id long, x array<int>, dots array<long>, cluster int, distance long"


@dataclass
class Clustering:
    """``vectors`` has ``vec_id``, ``cluster`` and ``distance`` (squared) of each clustered vector."""

    vectors: DataFrame
    centroids: list[list[int]]


def whole_vectors(vectors: DataFrame, column: str, width: int, scale: int) -> DataFrame:
    """``vec_id`` and ``x``, the components times ``scale`` rounded down, of the vectors that can be compared."""
    values = F.col(column).cast("array<double>")
    usable = (F.size(values) == width) & F.forall(values, lambda v: F.coalesce(F.abs(v) < LARGEST / scale, F.lit(False)))
    whole = vectors.where(F.coalesce(usable, F.lit(False)))
    return whole.select(F.col("vec_id").cast("long"), F.transform(values, lambda v: F.floor(v * scale).cast("int")).alias("x"))


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    return np.asarray(lists.flatten()).astype(np.int64, copy=False).reshape(-1, width)


def _rows(values: np.ndarray) -> pa.Array:
    n, width = values.shape
    return pa.ListArray.from_arrays(np.arange(0, n * width + 1, width, dtype=np.int32), pa.array(values.reshape(-1)))


def _moved(old: np.ndarray, new: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Bring each vector's products up to date after the centroids went from ``old`` to ``new``, and assign it."""
    change = new - old
    moved = [np.flatnonzero(row) for row in change]
    lengths = (new * new).sum(axis=1)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), new.shape[1])
            dots = _matrix(batch.column("dots"), len(new)).copy()
            for k, components in enumerate(moved):
                if len(components):
                    dots[:, k] += x[:, components] @ change[k, components]
            beyond_own_length = lengths - 2 * dots
            cluster = beyond_own_length.argmin(axis=1)
            distance = (x * x).sum(axis=1) + beyond_own_length[np.arange(len(x)), cluster]
            columns = [batch.column("vec_id"), batch.column("x"), _rows(dots), pa.array(cluster, pa.int32()), pa.array(distance)]
            yield pa.record_batch(columns, ["vec_id", "x", "dots", "cluster", "distance"])

    return assign


def _means(assigned: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each cluster's mean, rounded down; an empty cluster keeps its centroid."""
    sums = [F.sum(F.col("x")[i]).alias(f"s{i}") for i in range(centroids.shape[1])]
    means = centroids.copy()
    for row in assigned.groupBy("cluster").agg(F.count("*").alias("n"), *sums).collect():
        means[row.cluster] = [row[f"s{i}"] // row.n for i in range(centroids.shape[1])]
    return means


def cluster_vectors(
    vectors: DataFrame, column: str = "embedding", width: int = 64, clusters: int = 8, rounds: int = 10, scale: int = 1024, seed: int = 3
) -> Clustering:
    """Cluster the vectors in ``column`` around ``clusters`` centroids, in ``rounds`` rounds and a last assignment.

    A component counts as the whole number below ``scale`` times its value. The
    first centroids are the vectors whose ``<seed>:<vec_id>`` has the smallest
    SHA-256 digests. A vector as near to two centroids belongs to the earlier one.
    Once no centroid moves, further rounds would change nothing and are left out.

    Left out are vectors that are null or not ``width`` long, and those with a
    component that is null, not finite, or too large for exact 64-bit distances
    (``2**27 / scale`` and more). Rows that repeat a ``vec_id`` are vectors of their
    own. A row without one is clustered, and starts a centroid only if there are too
    few others. With fewer vectors than ``clusters`` each starts one; without any,
    the result is empty. Columns other than ``vec_id`` and ``column`` are ignored.
    """
    whole = whole_vectors(vectors, column, width, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = whole.orderBy(order.asc_nulls_last(), "x").limit(clusters).collect()
    centroids = np.array([row.x for row in first], np.int64).reshape(len(first), width)
    if not first:
        return Clustering(whole.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), [])

    no_products = F.array_repeat(F.lit(0).cast("long"), len(first))
    state = StepTable(whole.withColumn("dots", no_products), "vectors")
    before = np.zeros_like(centroids)
    for _ in range(rounds):
        after = StepTable(state.rows.mapInArrow(_moved(before, centroids), STATE), "vectors")
        state.remove()
        state = after
        before, centroids = centroids, _means(state.rows, centroids)
        if (before == centroids).all():
            break
    last = state.rows.mapInArrow(_moved(before, centroids), STATE).select("vec_id", "cluster", "distance")
    assigned = stored(last, "clusters")
    state.remove()
    return Clustering(assigned, centroids.tolist())


def with_inertia(clustering: Clustering) -> DataFrame:
    """Each clustered vector with the distances summed over its cluster and over all, and a digest of its centroid.

    The digest is the SHA-256 of the centroid's components as decimal numbers
    with commas between them.
    """
    vectors, spark = clustering.vectors, clustering.vectors.sparkSession
    sums = {row.cluster: row.inertia for row in vectors.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in clustering.centroids]
    facts = [(k, inertia, sum(sums.values()), digests[k]) for k, inertia in sums.items()]
    table = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return vectors.join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", *table.columns[1:])
