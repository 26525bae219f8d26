"""Near-duplicate vectors by cosine similarity.

Vectors are turned by pseudo-random rotations (sign flips and fast Hadamard
transforms) and hashed to the nearest corner of the cross-polytope: the largest
coordinate and its sign. Two hashes make a bucket; each vector also probes the
buckets that it missed most narrowly. Candidates that meet are compared exactly.
Links are then counted inside each connected component, so that a vector's count
doesn't depend on the bucket in which a pair happened to meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.llm.grouping import components, into_cells, merge_labels, pair_slices, whole_cells
from loglens.workspace import checkpoint_root

#: With these, vectors of 64 dimensions at cosine 0.9 meet in at least one bucket with probability 0.9998 (simulated), closer ones more surely.
TABLES, PROBES = 6, 4
RUNNERS_UP = 3


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; its length is a power of two."""
    half = 1
    while half < rows.shape[1]:
        pairs = rows.reshape(len(rows), -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(rows), -1)
        half *= 2
    return rows / np.sqrt(rows.shape[1])


def corners(unit: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest corners of the rotated cross-polytope and the coordinates that
    led to them, best first."""
    width = max(2, 1 << (unit.shape[1] - 1).bit_length())
    turned = np.zeros((len(unit), width), "f4")
    turned[:, :unit.shape[1]] = unit
    signs = np.random.default_rng(seed)
    for _ in range(3):
        turned = hadamard(turned * signs.choice(np.array([-1, 1], "f4"), width))
    best = np.argsort(-np.abs(turned), 1, kind="stable")[:, :RUNNERS_UP]
    value = np.take_along_axis(turned, best, 1)
    return 2 * best + (value > 0), np.abs(value)


def probes(unit: np.ndarray, table: int) -> np.ndarray:
    """The buckets of one table that each vector visits."""
    first, a = corners(unit, 2 * table)
    second, b = corners(unit, 2 * table + 1)
    missed_by = ((a[:, :1] - a) ** 2)[:, :, None] + ((b[:, :1] - b) ** 2)[:, None, :]
    code = (first[:, :, None] << 32) + second[:, None, :]
    order = np.argsort(missed_by.reshape(len(unit), -1), 1, kind="stable")[:, :PROBES]
    return np.take_along_axis(code.reshape(len(unit), -1), order, 1)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of unit length, in double precision, of a column of equally long
    lists."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).astype("f8").reshape(len(column), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def links_between(unit: np.ndarray, short: np.ndarray, i: np.ndarray, j: np.ndarray, least: float) -> np.ndarray:
    """Which pairs reach the cosine: single precision rules out most, double
    decides."""
    near = np.flatnonzero(np.einsum("ij,ij->i", short[i], short[j]) >= least - 1e-4)
    near = near[np.einsum("ij,ij->i", unit[i[near]], unit[j[near]]) >= least]
    return near


def near_duplicates(vectors: DataFrame, min_cosine: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Rows (id, n_links, component_id, kept), one for each id in ``vectors``.

    ``n_links`` counts the other vectors with a cosine of ``min_cosine`` or more,
    ``component_id`` is the smallest id that links reach, ``kept`` marks it.
    Vectors that are null, empty or all zero or hold null or non-finite parts
    link with nothing; vectors of different lengths don't link. Of rows that
    repeat an id the greatest vector counts. Rows without an id are left out.
    """
    checkpoint_root(vectors.sparkSession)
    kind = vectors.schema[vector_col].dataType
    column = F.col(vector_col) if isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.FloatType) else F.col(vector_col).cast("array<double>")
    every = vectors.select(F.col(id_col).cast("long").alias("id"), column.alias("vector")).where("id is not null").groupBy("id").agg(F.max("vector").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = every.where(F.size("vector") > 0).where(finite & F.exists("vector", lambda x: x != 0)).withColumn("width", F.size("vector"))
    item = sound.schema["vector"].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column("width").to_numpy()
            for width in np.unique(widths):
                part = batch.filter(pa.array(widths == width))
                unit = matrix(part.column("vector")).astype("f4")
                for table in range(TABLES):
                    found = probes(unit, table)
                    rows = part.take(pa.array(np.repeat(np.arange(len(unit)), found.shape[1])))
                    yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(np.full(len(rows), table, "i4")), pa.array(found.ravel())], ["id", "vector", "width", "table", "bucket"])

    def by_width(table: pa.Table) -> Iterator[pa.Table]:
        widths = table.column("width").to_numpy()
        for width in np.unique(widths):
            yield table.filter(pa.array(widths == width))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells in whole_cells(batches):
            for table in by_width(cells):
                unit, ids = matrix(table.column("vector")), table.column("id").to_numpy()
                short, labels = unit.astype("f4"), np.arange(len(unit))
                for i, j in pair_slices(table.column("cell").to_numpy(), 1 << 17):
                    apart = labels[i] != labels[j]
                    i, j = i[apart], j[apart]
                    near = links_between(unit, short, i, j, min_cosine)
                    merge_labels(labels, i[near], j[near])
                own = np.flatnonzero(ids != ids[labels])
                yield pa.RecordBatch.from_arrays([pa.array(ids[own]), pa.array(ids[labels[own]])], ["a", "b"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells in whole_cells(batches):
            for table in by_width(cells):
                unit, ids, block, alone = matrix(table.column("vector")), *(table.column(c).to_numpy(zero_copy_only=False) for c in ("id", "block", "alone"))
                short, n = unit.astype("f4"), np.zeros(len(unit), "i8")
                for i, j in pair_slices(table.column("cell").to_numpy(), 1 << 17):
                    once = (block[i] != block[j]) | alone[i] & alone[j]
                    i, j = i[once], j[once]
                    near = links_between(unit, short, i, j, min_cosine)
                    n += np.bincount(i[near], minlength=len(n)) + np.bincount(j[near], minlength=len(n))
                yield pa.RecordBatch.from_arrays([pa.array(ids[n > 0]), pa.array(n[n > 0])], ["id", "n"])

    rows = sound.mapInArrow(hashed, f"id long, vector {item}, width int, table int, bucket long")
    cells = into_cells(rows, ["table", "bucket", "width"], "id").select("cell", "id", "vector", "width")
    found = components(cells.mapInArrow(linked, "a long, b long"))
    cells = into_cells(sound.join(found, "id"), ["component_id"], "id").select("cell", "id", "vector", "width", "block", "alone")
    links = cells.mapInArrow(counted, "id long, n long").groupBy("id").agg(F.sum("n").alias("n_links"))
    return (every.select("id").join(found, "id", "left").join(links, "id", "left")
            .select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col("id") == F.col("component_id")))
