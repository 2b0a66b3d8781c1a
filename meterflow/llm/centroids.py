"""Centroid clustering in whole numbers, with distances skipped by Ptolemy's inequality.

For points x and c and pivots p and q, Ptolemy's inequality gives

    |x c| * |p q| >= ||x p| * |c q| - |x q| * |c p||

so the distances from x to the pivots, which are kept beside each vector, bound
its distance to any centroid from below. Bounds are rounded down by more than
their rounding error, and every centroid that they do not rule out is measured
exactly, in 64-bit integers. The result is thus that of measuring all distances.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.storage import saved

# Squared distances of vectors up to this length with components up to this size fit 64 bits.
LARGEST = 1 << 26
LONGEST = 256


def clustered_vectors(
    vectors: DataFrame, clusters: int = 8, rounds: int = 10, size: int = 64, scale: int = 1024, seed: int = 3
) -> DataFrame:
    """Cluster of every vector after ``rounds`` rounds of k-means, in exact arithmetic.

    Reads ``vec_id`` and ``embedding``. Keeps vectors of ``size`` components, none
    null or non-finite, and takes each component x as floor(scale * x); a scaled
    component above 2^26 is an error. The first centroids are the vectors with the
    smallest SHA-256 of ``seed:vec_id`` (of repeated ids, the smaller vector first);
    with fewer vectors than ``clusters`` there are as many centroids as vectors. Ties
    go to the centroid of the smaller number, and a centroid without vectors stays.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``,
    ``inertia`` and ``centroid_sha256``, one row per kept vector and repeated rows
    included; other columns are ignored, and an empty table gives no rows.
    """
    if size > LONGEST:
        raise ValueError(f"vectors of more than {LONGEST} components do not fit exact 64-bit distances")
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    kept = vectors.where((F.size("embedding") == size) & finite).select("vec_id", scaled.alias("point"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(order, "point").limit(clusters).collect()
    centroids = np.array([row.point for row in first], np.int64).reshape(-1, size)
    pivots = centroids
    points = saved(_with_pivot_distances(kept, pivots), "points")
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(points, centroids, pivots)
    return _assigned(points, centroids, pivots)


def _matrix(column: pa.Array, dtype: type) -> np.ndarray:
    return column.flatten().to_numpy().astype(dtype, copy=False).reshape(len(column), -1)


def squared_distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    apart = points - centre
    return np.einsum("ij,ij->i", apart, apart)


def _with_pivot_distances(kept: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Keep each vector's distance to every pivot beside it."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points = _matrix(batch["point"], np.int64)
            if np.abs(points).max() > LARGEST:
                raise ValueError(f"a scaled component exceeds {LARGEST}, so distances would not be exact")
            away = np.sqrt(np.stack([squared_distances(points, pivot) for pivot in pivots], axis=1))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(away.ravel()), len(pivots)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["point"], lists], ["vec_id", "point", "away"])

    id_type = kept.schema["vec_id"].dataType.simpleString()
    return kept.mapInArrow(measured, f"vec_id {id_type}, point array<long>, away array<double>")


def lower_bounds(away: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """What the squared distance of each vector to each centroid is at least, by the best pair of pivots.

    The products carry a relative error of a few times 2^-53; 1e-13 of their sum covers it.
    """
    bounds = np.zeros((len(away), len(centroids)))
    from_pivots = np.sqrt(np.stack([squared_distances(centroids, pivot) for pivot in pivots], axis=1))
    for p in range(len(pivots)):
        for q in range(p):
            between = np.sqrt(squared_distances(pivots[p : p + 1], pivots[q])[0])
            if between:
                left = away[:, p, None] * from_pivots[:, q]
                right = away[:, q, None] * from_pivots[:, p]
                np.maximum(bounds, (np.abs(left - right) - 1e-13 * (left + right)) / between, out=bounds)
    return (bounds * (1 - 1e-13)) ** 2 * (1 - 1e-13)


def nearest(
    points: np.ndarray, away: np.ndarray, centroids: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Nearest centroid of each vector, its squared distance, and how many distances were measured.

    The centroid of the least bound is measured first; others only where their
    bound does not exceed the distance found so far.
    """
    bounds = lower_bounds(away, centroids, pivots)
    cluster = bounds.argmin(axis=1)
    apart = points - centroids[cluster]
    distance = np.einsum("ij,ij->i", apart, apart)
    guess, measured = cluster.copy(), len(points)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero((bounds[:, number] <= distance) & (guess != number))
        found = squared_distances(points[rows], centroid)
        measured += len(rows)
        better = (found < distance[rows]) | ((found == distance[rows]) & (number < cluster[rows]))
        cluster[rows[better]], distance[rows[better]] = number, found[better]
    return cluster, distance, measured


def _moved(points: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Centroids after one round; a task returns one sum per centroid and batch."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = _matrix(batch["point"], np.int64)
            cluster, _, _ = nearest(values, _matrix(batch["away"], np.float64), centroids, pivots)
            rows = []
            for number in np.unique(cluster):
                mine = values[cluster == number]
                rows.append({"cluster": int(number), "n": len(mine), "sums": mine.sum(axis=0).tolist()})
            yield pa.RecordBatch.from_pylist(rows)

    sums = points.select("point", "away").mapInArrow(summed, "cluster long, n long, sums array<long>")
    totals = (
        sums.select("cluster", "n", F.posexplode("sums").alias("place", "part"))
        .groupBy("cluster", "place")
        .agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
    )
    centroids = centroids.copy()
    for row in totals.collect():
        centroids[row.cluster, row.place] = int(row.total) // row.n
    return centroids


def _assigned(points: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> DataFrame:
    names = [sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest() for centroid in centroids]

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            away = _matrix(batch["away"], np.float64)
            cluster, distance, _ = nearest(_matrix(batch["point"], np.int64), away, centroids, pivots)
            arrays = [batch["vec_id"], pa.array(cluster.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(arrays, ["vec_id", "cluster", "distance"])

    id_type = points.schema["vec_id"].dataType.simpleString()
    found = saved(points.mapInArrow(placed, f"vec_id {id_type}, cluster int, distance long"), "clusters")
    spark = points.sparkSession
    sums = {row.cluster: row.total for row in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    rows = [(number, total, sum(sums.values()), names[number]) for number, total in sums.items()]
    schema = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    return found.join(F.broadcast(spark.createDataFrame(rows, schema)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
