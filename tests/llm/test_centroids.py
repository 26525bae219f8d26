"""Clusters against a plain computation, on made-up vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglens.llm import centroids


def plain(vectors, places, rounds):
    """Clusters, squared distances and last places, by comparing all with all."""
    rows = [[math.floor(1024 * x) for x in v] for v in vectors]
    for left in range(rounds, -1, -1):
        far = [[sum((a - b) ** 2 for a, b in zip(r, p)) for p in places] for r in rows]
        number = [min(range(len(places)), key=lambda c: (d[c], c)) for d in far]
        if not left:
            return number, [d[c] for d, c in zip(far, number)], places
        for c in set(number):
            own = [r for r, n in zip(rows, number) if n == c]
            places = [*places[:c], [sum(x) // len(own) for x in zip(*own)], *places[c + 1:]]


@pytest.mark.parametrize("scale", [1, 1e7])
def test_clusters(spark, scale):
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(200, 6)) * scale).tolist()
    vectors[10:20] = [vectors[0]] * 10
    odd = [None, [], [1.0] * 5, [None] + [1.0] * 5, [float("nan")] * 6, [float("inf")] * 6]
    table = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<double>, cluster string").repartition(5)
    start = centroids.first_by(table, F.col("vec_id"), 12, "embedding", 6)
    assert start[10] == start[11] == [math.floor(1024 * x) for x in vectors[0]]
    found, places = centroids.cluster(table, start, 4, "vec_id", "embedding")
    number, distance, expected_places = plain(vectors, start, 4)
    assert places == expected_places
    fits = [d if d < 1 << 63 else None for d in distance]
    assert {r.id: (r.cluster, r.distance) for r in found.collect()} == dict(enumerate(zip(number, fits)))


def test_no_vectors(spark):
    table = spark.createDataFrame([(1, None)], "vec_id long, embedding array<double>")
    assert centroids.first_by(table, F.col("vec_id"), 8, "embedding", 64) == []
    assert centroids.cluster(table, [], 3, "vec_id", "embedding")[0].count() == 0
    assert centroids.cluster(table, [[1, 2]], 3, "vec_id", "embedding")[1] == [[1, 2]]
