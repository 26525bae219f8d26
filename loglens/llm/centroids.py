"""Cluster vectors around centroids, in whole numbers.

A vector's nearest centroid is found by the threshold algorithm: for each dimension the
centroids lie in a list sorted by their value there, and the search walks all lists
outward from the vector's own values at once. Each centroid that it meets gets its exact
distance. A centroid not met yet is at least as far away as the squared steps of the
frontier add up to, so the search ends when that sum exceeds the best exact distance.

Sums are exact, so the result doesn't depend on how Spark deals out the vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 1024
#: Scaled components below this leave room for squared distances in 64 bits; larger ones are computed as Python's integers.
SMALL = 1 << 27
#: Decimals hold sums of components up to this.
LARGEST = 2.0**60
#: Distances and flags that a search holds at once.
AT_ONCE = 1 << 21


def usable(vector: Column, dims: int) -> Column:
    """Whether a vector has ``dims`` components, none of them null, not finite or beyond LARGEST."""
    return F.coalesce((F.size(vector) == dims) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST)), F.lit(False))


def whole_numbers(vectors: pa.Array, scale: int) -> np.ndarray:
    """floor(scale * x) of all components, a row for each vector."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
    scaled = np.floor(scale * values)
    return scaled.astype("i8") if (np.abs(scaled) < SMALL).all() else np.array([[math.floor(x) for x in row] for row in scaled.tolist()], object)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; of equally near
    ones the smallest number."""
    (n, dims), k = vectors.shape, len(centroids)
    order = np.argsort(centroids, axis=0, kind="stable")
    lists, every = np.take_along_axis(centroids, order, 0), np.arange(dims)
    above = np.stack([np.searchsorted(lists[:, d], vectors[:, d]) for d in every], 1)
    below = above - 1
    seen, number = np.zeros((n, k), bool), np.full(n, k)
    best = np.full(n, -1, vectors.dtype)  # below 0: none yet
    active = np.arange(n)
    while len(active):
        own, a, b = vectors[active], above[active], below[active]
        up, down = lists[np.minimum(a, k - 1), every] - own, own - lists[np.maximum(b, 0), every]
        upward = (b < 0) | (a < k) & (up < down)
        met = order[np.where(upward, a, b), every]
        above[active], below[active] = a + upward, b - ~upward
        new = np.zeros((len(active), k), bool)
        new[np.arange(len(active))[:, None], met] = True
        row, centroid = np.nonzero(new & ~seen[active])
        seen[active] |= new
        if len(row):
            exact = ((own[row] - centroids[centroid]) ** 2).sum(1)
            first = np.flatnonzero(np.diff(row, prepend=-1))
            least = np.repeat(np.minimum.reduceat(exact, first), np.diff(first, append=len(row)))
            at = np.flatnonzero(exact == least)
            at = at[np.diff(row[at], prepend=-1) > 0]
            who, distance, centroid = active[row[at]], exact[at], centroid[at]
            better = (best[who] < 0) | (distance < best[who]) | (distance == best[who]) & (centroid < number[who])
            best[who[better]], number[who[better]] = distance[better], centroid[better]
        frontier = (np.where(upward, up, down) ** 2).sum(1)
        active = active[(frontier <= best[active]) & ~seen[active].all(1)]
    return number, best


def assigned(vectors: pa.Array, centroids: list[list[int]], scale: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of the vectors, their whole numbers, and number and distance of their centroids."""
    size = max(1, AT_ONCE // max(len(centroids), len(centroids[0])))
    for at in range(0, len(vectors), size):
        rows = whole_numbers(vectors[at:at + size], scale)
        small = rows.dtype != object and all(abs(x) < SMALL for c in centroids for x in c)
        kind = "i8" if small else object
        yield slice(at, at + size), rows, *nearest(rows.astype(kind), np.array(centroids, kind))


def moved(vectors: DataFrame, centroids: list[list[int]], scale: int) -> list[list[int]]:
    """Each centroid's new place: the mean of its vectors, rounded down. Those without
    vectors stay."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = [0] * len(centroids), np.zeros((len(centroids), len(centroids[0])), object)
        for batch in batches:
            for _, rows, number, _ in assigned(batch.column(0), centroids, scale):
                for c in np.unique(number).tolist():
                    own = rows[number == c]
                    n[c] += len(own)
                    total[c] += own.sum(0).astype(object)
        for c, count in enumerate(n):
            if count:
                yield pa.RecordBatch.from_arrays([pa.array([c], pa.int32()), pa.array([count]), pa.array([[Decimal(int(x)) for x in total[c]]], pa.list_(pa.decimal128(38)))], ["cluster", "n", "total"])

    parts = vectors.select("vector").mapInArrow(sums, "cluster int, n long, total array<decimal(38,0)>").select("cluster", "n", F.posexplode("total").alias("at", "total"))
    found, centroids = parts.groupBy("cluster", "at").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect(), [list(c) for c in centroids]
    for r in found:  # one row for each centroid and dimension
        centroids[r.cluster][r["at"]] = int(r.total) // r.n
    return centroids


def first_by(vectors: DataFrame, order: Column, k: int, vector_col: str, dims: int, scale: int = SCALE) -> list[list[int]]:
    """The first ``k`` usable vectors in ``order``, as whole numbers, to start from."""
    vector = F.col(vector_col).cast("array<double>")
    rows = vectors.where(usable(vector, dims)).select(vector.alias("vector"), order.alias("order")).orderBy(F.asc_nulls_last("order"), "vector").limit(k).collect()
    return [[math.floor(scale * x) for x in r.vector] for r in rows]


def cluster(vectors: DataFrame, centroids: list[list[int]], rounds: int, id_col: str, vector_col: str, scale: int = SCALE) -> tuple[DataFrame, list[list[int]]]:
    """Move ``centroids`` (whole numbers) ``rounds`` times to the means of the vectors
    nearest to them. Returns rows (id, cluster, distance) and the last centroids.

    Components x count as floor(scale * x). Vectors take part if they have as many
    components as the centroids, none of them null, not finite or over 2^60 in size.
    Squared distances that exceed a long are null. Repeated rows all count. Without
    centroids there are no rows.
    """
    schema = f"id {vectors.schema[id_col].dataType.simpleString()}, cluster int, distance long"
    if not centroids:
        return vectors.sparkSession.createDataFrame([], schema), []
    vector = F.col(vector_col).cast("array<double>")
    rows = vectors.where(usable(vector, len(centroids[0]))).select(F.col(id_col).alias("id"), vector.alias("vector"))
    for _ in range(rounds):
        centroids = moved(rows, centroids, scale)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _, number, distance in assigned(batch.column(1), centroids, scale):
                fits = [int(x) if x < 1 << 63 else None for x in distance.tolist()]
                yield pa.RecordBatch.from_arrays([batch.column(0)[part], pa.array(number.astype("i4")), pa.array(fits, pa.int64())], ["id", "cluster", "distance"])

    return rows.mapInArrow(assign, schema), centroids
