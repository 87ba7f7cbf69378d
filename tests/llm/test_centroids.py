"""Clustering in whole numbers against a plain version in Python."""

from __future__ import annotations

import hashlib
import math
import random

from txnvault.llm.centroids import cluster_vectors, with_inertia


def plain_clusters(vectors: dict[int, list[float]], k: int, rounds: int) -> tuple[dict[int, tuple[int, int]], list[list[int]]]:
    whole = {i: [math.floor(1024 * v) for v in x] for i, x in vectors.items()}
    centroids = [whole[i] for i in sorted(whole, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:k]]

    def nearest(x):
        return min((sum((a - b) ** 2 for a, b in zip(x, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for x in whole.values():
            members.setdefault(nearest(x)[1], []).append(x)
        for n, xs in members.items():
            centroids[n] = [sum(column) // len(xs) for column in zip(*xs)]
    return {i: nearest(x)[::-1] for i, x in whole.items()}, centroids


def made_up_vectors(n: int, width: int) -> dict[int, list[float]]:
    """Made-up vectors around a few centres, with repeats, zeros and negative components."""
    rng = random.Random(5)
    centres = [[rng.uniform(-1, 1) for _ in range(width)] for _ in range(5)]
    found = {i: [c + rng.gauss(0, 0.4) for c in rng.choice(centres)] for i in range(n)}
    found |= {n: [0.0] * width, n + 1: [0.0] * width, n + 2: list(found[0]), n + 3: [-0.0001] * width}
    return found


def test_equals_plain_version(spark):
    vectors = made_up_vectors(300, 6)
    rows = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>").repartition(5)
    for rounds in (0, 1, 10):
        expected, centroids = plain_clusters(vectors, 8, rounds)
        found = cluster_vectors(rows, width=6, rounds=rounds)
        assert {r.vec_id: (r.cluster, r.distance) for r in found.vectors.collect()} == expected
        assert found.centroids == centroids
    facts = with_inertia(found).collect()
    assert {r.inertia for r in facts} == {sum(d for _, d in expected.values())}
    for r in facts:
        assert r.cluster_inertia == sum(d for c, d in expected.values() if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, None), (3, []), (4, [1.0]), (5, [1.0, 2.0, 3.0]), (6, [nan, 1.0]), (7, [1.0, -inf])]
    rows += [(8, [None, 1.0]), (9, [1e30, 0.0]), (None, [5.0, 5.0])]
    table = spark.createDataFrame([(i, v, 7) for i, v in rows], "vec_id long, embedding array<double>, cluster int")
    found = with_inertia(cluster_vectors(table, width=2)).collect()
    assert sorted((r.vec_id or 0, r.cluster, r.distance) for r in found) == [(0, 2, 0), (1, 0, 0), (1, 0, 0)]
    assert with_inertia(cluster_vectors(table.limit(0), width=2)).count() == 0
