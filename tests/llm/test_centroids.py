"""Centroid clustering against plain k-means in whole numbers."""

import hashlib
import math

import numpy as np
import pytest

from meterflow.llm import centroids as module
from meterflow.llm.centroids import clustered_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def made_up_vectors():
    """Clusters, exact copies, ties and vectors that are left out."""
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(6, 4))
    vectors = [(centres[i % 6] + rng.normal(size=4) * 0.2).astype("f4").tolist() for i in range(400)]
    vectors += [vectors[0]] * 100 + [[0.0] * 4, [0.0] * 4, [1.0] * 4, [-1.0] * 4]
    vectors += [None, [], [1.0] * 3, [None, 1.0, 1.0, 1.0], [float("nan")] * 4, [float("inf")] * 4]
    return [(i, vector, "x") for i, vector in enumerate(vectors)]


def plain_k_means(rows, k, rounds):
    points = {
        i: [math.floor(1024 * x) for x in vector]
        for i, vector, _ in rows
        if vector and len(vector) == 4 and all(x is not None and math.isfinite(x) for x in vector)
    }
    order = sorted(points, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    centroids = [points[i] for i in order[:k]]

    def place(point):
        return min((sum((a - b) ** 2 for a, b in zip(point, c)), number) for number, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for point in points.values():
            groups.setdefault(place(point)[1], []).append(point)
        for number, group in groups.items():
            centroids[number] = [sum(column) // len(group) for column in zip(*group)]
    placed = {i: place(point) for i, point in points.items()}
    total = sum(distance for distance, _ in placed.values())
    out = []
    for i, (distance, number) in placed.items():
        inside = sum(d for d, other in placed.values() if other == number)
        digest = hashlib.sha256(",".join(map(str, centroids[number])).encode()).hexdigest()
        out.append((i, number, distance, inside, total, digest))
    return sorted(out)


@pytest.mark.parametrize("k", [1, 8])
def test_matches_plain_k_means(spark, k):
    rows = made_up_vectors()
    # float32 components, as the table stores them
    rows = [(i, v and [x if x is None else float(np.float32(x)) for x in v], c) for i, v, c in rows]
    got = clustered_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), k, rounds=5, size=4)
    assert sorted(map(tuple, got.collect())) == plain_k_means(rows, k, 5)


def test_few_and_no_vectors(spark):
    rows = made_up_vectors()[:3]
    got = clustered_vectors(spark.createDataFrame(rows, SCHEMA), rounds=2, size=4).collect()
    assert sorted(map(tuple, got)) == plain_k_means(rows, 8, 2)
    assert clustered_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_bounds_hold_and_skip_work():
    rng = np.random.default_rng(1)
    centres = rng.integers(-5000, 5000, (8, 16))
    points = centres[rng.integers(8, size=2000)] + rng.integers(-300, 300, (2000, 16))
    away = np.sqrt(np.stack([module.squared_distances(points, p) for p in centres], axis=1))
    exact = np.stack([module.squared_distances(points, c) for c in centres + 7], axis=1)
    assert (module.lower_bounds(away, centres + 7, centres) <= exact).all()
    cluster, distance, measured = module.nearest(points, away, centres + 7, centres)
    assert (cluster == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()
    assert measured < exact.size / 4


def test_distances_that_would_overflow_are_an_error(spark):
    huge = spark.createDataFrame([(1, [1e30] * 4, "x")], SCHEMA)
    with pytest.raises(Exception, match="exact|overflow|OVERFLOW"):
        clustered_vectors(huge, size=4).collect()
