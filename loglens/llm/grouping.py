"""Shared steps of the near-duplicate operators.

Candidates meet in buckets. A bucket of any size is cut into blocks, and each
pair of blocks is a cell of its own, so that no task holds more than two blocks
of one bucket. Tasks report the links they verify as stars (every item of a
connected set to its smallest one), not as all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.workspace import checkpoint_root

BLOCK_ROWS = 2048


def into_cells(rows: DataFrame, bucket: list[str], item: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Give each row the cells it takes part in: columns ``cell`` (long) and
    ``block`` (int), sorted by cell inside each partition.

    Two rows of one bucket share at least one cell. Rows of different blocks
    share exactly one; rows of the same block share the cell whose ``alone``
    is true and may also meet in others.
    """
    large = (rows.groupBy(*bucket).count().where(F.col("count") > block_rows)
             .select(*(F.col(c).alias(f"_{c}") for c in bucket), F.ceil(F.col("count") / block_rows).cast("int").alias("_blocks")))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in bucket]
    blocks = F.coalesce("_blocks", F.lit(1))
    return (rows.join(large, same, "left")
            .withColumn("block", F.pmod(F.xxhash64(item), blocks).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("alone", F.col("block") == F.col("_other"))
            .withColumn("cell", F.xxhash64(*bucket, F.least("block", "_other"), F.greatest("block", "_other")))
            .drop("_blocks", "_other", *(f"_{c}" for c in bucket))
            .repartition("cell").sortWithinPartitions("cell"))


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no cell is cut."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        cells = batch.column("cell").to_numpy()
        last = int(np.searchsorted(cells, cells[-1]))
        if last == 0 and held and held[-1].column("cell")[-1].as_py() == cells[0]:
            held.append(batch)
        else:
            if held or last:
                yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = [batch.slice(last)]
    if held:
        yield pa.Table.from_batches(held)


def pair_slices(cells: np.ndarray, at_once: int = 1 << 19) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j), i < j, of all rows that share a cell, a bounded slice at
    a time. ``cells`` is sorted."""
    n = len(cells)
    partners = np.searchsorted(cells, cells, "right") - np.arange(n) - 1
    upto = np.concatenate([[0], np.cumsum(partners)])
    row = 0
    while row < n:
        last = max(row + 1, int(np.searchsorted(upto, upto[row] + at_once, "right")) - 1)
        counts = partners[row:last]
        left = np.repeat(np.arange(row, last), counts)
        right = left + 1 + np.arange(len(left)) - np.repeat(upto[row:last] - upto[row], counts)
        if len(left):
            yield left, right
        row = last


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the sets of linked positions in place; a set's label is its smallest
    position."""
    while len(left):
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels != labels[labels]).any():
            labels[:] = labels[labels]


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (a, b: long): rows (id, component_id) for
    every id in a link, ``component_id`` the smallest id of its component.

    Alternates two steps that point each neighbour at the smallest id known
    nearby, until nothing changes. Rows only shrink in number, minima are
    combined before the shuffle, and every round is checkpointed.
    """
    checkpoint_root(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy(F.col("a").alias("at")).agg(F.min("b").alias("low")).select("at", F.least("at", "low").alias("low"))
        links = both.where("b > a").join(least, F.col("a") == F.col("at")).select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = links.groupBy(F.col("a").alias("at")).agg(F.min("b").alias("low"))
        near = links.join(least, F.col("a") == F.col("at"))
        links = near.select("a", F.col("low").alias("b")).union(near.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))).distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(
        links.select("b", "b").distinct().toDF("id", "component_id"))
