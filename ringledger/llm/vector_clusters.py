"""Cluster integer vectors around moving centroids, measuring only those whose cluster can have changed.

Every vector remembers a lower bound of its distance to all centroids but its own. When centroids move, the
bound is loosened by no more than that move can matter inside the sphere that holds the vector's cluster:
plane geometry on the sphere's centre and the centroid's old and new place gives less than the whole way it
moved. A vector nearer to its own centroid than its bound keeps its cluster; the others are measured
against all centroids. Distances are exact integers, so the result is that of measuring everything.

Spark holds the vectors in blocks, one row each, with their bounds. A round reads one stored table and writes
the next; only sums and radii of clusters reach the driver.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.llm.components import discard
from ringledger.session import scratch_path

#: Shares by which bounds give way to the rounding of floating-point distances and angles.
ROUNDING, ANGLE_ROUNDING = 1e-9, 1e-6
BLOCK = "vectors binary, cluster binary, others binary, totals array<long>"


class Clusters(NamedTuple):
    """A clustering: its centroids, and a row (id, cluster, distance) for each vector; distances are squared."""

    centroids: np.ndarray
    members: DataFrame


def greatest_component(size: int) -> int:
    """The largest absolute component for which squared distances between vectors of ``size`` fit a long."""
    return int((2 ** 61 / max(size, 1)) ** 0.5)


def approach(centre: np.ndarray, radius: float, old: np.ndarray, new: np.ndarray) -> float:
    """How much nearer a centroid that moved from ``old`` to ``new`` can be to a point of a sphere, at most.

    Seen from the middle of the way, a point at an angle to the direction of the move gains less than the
    way times the angle's cosine, and less than twice its distance ahead of the middle.
    """
    way = float(np.linalg.norm(new - old))
    if not way:
        return 0.0
    offset = centre - (old + new) / 2
    ahead, distance = float(offset @ (new - old)) / way, float(np.linalg.norm(offset))
    gain = min(way, 2 * max(0.0, ahead + radius))
    if distance > radius:
        angle = np.arccos(np.clip(ahead / distance, -1, 1)) - np.arcsin(radius / distance)
        gain = min(gain, way * max(0.0, float(np.cos(max(angle, 0.0)))))
    return min(way, gain + ANGLE_ROUNDING * way)


def _squares(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def _measure(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest centroid (the first of equal ones), its squared distance, and the distance to the next."""
    squares = _squares(vectors, centroids)
    nearest = squares.argmin(axis=1).astype(np.int32)
    rows = np.arange(len(vectors))
    own = squares[rows, nearest]
    if len(centroids) == 1:
        return nearest, own, np.full(len(vectors), np.inf)
    squares[rows, nearest] = np.iinfo(np.int64).max
    return nearest, own, np.sqrt(squares.min(axis=1))


def _update(vectors, cluster, others, centroids, loosening):
    """Clusters, squared distances and bounds after the centroids moved."""
    others = others * (1 - ROUNDING) - loosening[cluster]
    own = ((vectors - centroids[cluster]) ** 2).sum(axis=1)
    doubtful = np.flatnonzero(np.sqrt(own) * (1 + ROUNDING) >= others)
    cluster = cluster.copy()
    cluster[doubtful], own[doubtful], others[doubtful] = _measure(vectors[doubtful], centroids)
    return cluster, own, others


def _blocks(batches, centroids: np.ndarray, loosening: np.ndarray | None, ids: pa.Field):
    """Assign the vectors of each row (a vector at first, then a block of them) and add up their clusters."""
    size = centroids.shape[1]
    for batch in batches:
        if loosening is None:
            if batch.num_rows:
                vectors = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
                yield _block(pa.array([batch.column("id").to_pylist()], ids.type), vectors, centroids,
                             *_measure(vectors.astype(np.int64), centroids), ids)
            continue
        for i in range(batch.num_rows):
            read = lambda name, dtype: np.frombuffer(batch.column(name)[i].as_buffer(), dtype)
            vectors = read("vectors", np.int32).reshape(-1, size)
            found = _update(vectors.astype(np.int64), read("cluster", np.int32), read("others", np.float64), centroids, loosening)
            yield _block(batch.column("ids").slice(i, 1), vectors, centroids, *found, ids)


def _block(numbers, vectors, centroids, cluster, own, others, ids) -> pa.RecordBatch:
    """One row for a block. totals: each cluster's size, sums of components, then largest squared distances."""
    totals = [np.bincount(cluster, minlength=len(centroids))]
    totals += [vectors[cluster == c].sum(axis=0, dtype=np.int64) for c in range(len(centroids))]
    totals.append([own[cluster == c].max(initial=0) for c in range(len(centroids))])
    data = [pa.array([a.tobytes()], pa.binary()) for a in (vectors.astype(np.int32), cluster, others)]
    return pa.RecordBatch.from_arrays([numbers.cast(ids.type), *data, pa.array([np.concatenate(totals)], pa.list_(pa.int64()))],
                                      ["ids", "vectors", "cluster", "others", "totals"])


def _rows(batches, centroids: np.ndarray, ids: pa.Field):
    """Unfold blocks into a row for each vector."""
    for batch in batches:
        for i in range(batch.num_rows):
            vectors = np.frombuffer(batch.column("vectors")[i].as_buffer(), np.int32).reshape(-1, centroids.shape[1])
            cluster = np.frombuffer(batch.column("cluster")[i].as_buffer(), np.int32)
            distance = ((vectors - centroids[cluster]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("ids").slice(i, 1).flatten(), pa.array(cluster), pa.array(distance)],
                                             ["id", "cluster", "distance"])


def _moved(blocks: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The centroids' new places (the floor of each cluster's mean; an empty one stays) and how far to loosen bounds."""
    k, size = centroids.shape
    exact = F.sum(F.col("col").cast("decimal(38,0)"))
    found = {r[0]: r[1:] for r in blocks.select(F.posexplode("totals")).groupBy("pos").agg(exact, F.max("col")).collect()}
    if not found:
        return centroids, np.zeros(k)
    new = centroids.copy()
    for c in range(k):
        if members := int(found[c][0]):
            new[c] = [int(found[k + c * size + i][0]) // members for i in range(size)]
    radii = [float(found[k + k * size + c][1]) ** 0.5 * (1 + ROUNDING) for c in range(k)]
    old, to = centroids.astype(float), new.astype(float)
    return new, np.array([max((approach(old[c], radii[c], old[o], to[o]) for o in range(k) if o != c), default=0.0) for c in range(k)])


def cluster_vectors(vectors: DataFrame, start: list[list[int]], rounds: int = 10) -> Clusters:
    """Move centroids to the means of their nearest vectors ``rounds`` times, then assign every vector.

    ``vectors``: id (any type, may be null or repeat) and vector, an array of as many integers as the ``start``
    centroids have, none null. Of equally near centroids the first wins. Other columns are left out; without
    vectors the result is empty. A component beyond ``greatest_component`` is an error.
    """
    spark = vectors.sparkSession
    centroids = np.array(start, np.int64)
    id_type = dict(vectors.dtypes)["id"]
    result = f"id {id_type}, cluster int, distance long"
    if not len(centroids):
        return Clusters(centroids, spark.createDataFrame([], result))
    limit = greatest_component(centroids.shape[1])
    fits = F.forall("vector", lambda x: x.between(-limit, limit)) & (F.size("vector") == centroids.shape[1])
    checked = F.when(fits, F.col("vector").cast("array<int>")).otherwise(
        F.raise_error(F.lit(f"a vector needs {centroids.shape[1]} components of {limit} at most")))
    ids = pa.field("ids", pa.list_(vectors.select("id").limit(0).toArrow().schema.field("id").type))
    blocks, loosening, path = vectors.select("id", checked.alias("vector")), None, None
    for left in range(rounds, -1, -1):
        step = partial(_blocks, centroids=centroids, loosening=loosening, ids=ids)
        previous, path = path, scratch_path(spark, "vector-blocks")
        schema = f"ids array<{id_type}>, {BLOCK}"
        blocks.mapInArrow(step, schema).write.parquet(path)
        blocks = spark.read.schema(schema).parquet(path)
        if previous:
            discard(spark, previous)
        if left:
            centroids, loosening = _moved(blocks, centroids)
    return Clusters(centroids, blocks.select("ids", "vectors", "cluster").mapInArrow(partial(_rows, centroids=centroids, ids=ids), result))
