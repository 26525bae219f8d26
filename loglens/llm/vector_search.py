"""Exact top-k search by inner product over a bit-sliced index.

Vectors are quantised to integers. A block of the index keeps one bitmap over its
rows for each bit of each component. A query adds the bitmaps with binary weights,
as carry-save adders do, which gives the bits of all rows' scores at once. Going
down from the most significant bit, rows are taken or left until k are decided;
rows that tie at the end are resolved by their ids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 1 << 14
QUERIES = 1 << 13
#: Quantised components are smaller than this in size. The index adds bits of any number; only
#: the scores it ends with may need more than the 64 bits of a long.
LIMIT = 1 << 59
#: Scores travel in two parts, so that those too large for a long are ranked as well.
LOW_BITS = 62


class BitSlices:
    """One block of rows: ``values`` has a row of integers for each vector."""

    def __init__(self, values: np.ndarray) -> None:
        self.rows, self.low = len(values), values.min(0)
        raised = values - self.low  # from zero, so that no bit has a negative weight
        self.bits = max(1, int(raised.max()).bit_length())
        padded = np.zeros((-len(values) % 64 + len(values), values.shape[1]), "i8")
        padded[:len(values)] = raised
        planes = [np.packbits((padded >> b & 1).astype("u1").T, axis=1, bitorder="little") for b in range(self.bits)]
        self.slices = np.ascontiguousarray(np.stack(planes, 1)).view("u8")  # component, bit, 64 rows each
        valid = np.zeros(len(padded), "u1")
        valid[:len(values)] = 1
        self.valid = np.packbits(valid, bitorder="little").view("u8")

    def scores(self, query: np.ndarray) -> list[np.ndarray]:
        """Bitmaps of the scores' bits, the lowest first, up to a constant."""
        waiting: dict[int, list[np.ndarray]] = {}
        size = np.abs(query)
        for b in range(int(size.max()).bit_length()):
            for negative in (False, True):
                of = np.flatnonzero((size >> b & 1 > 0) & ((query < 0) == negative))
                if len(of):
                    for s in range(self.bits):
                        # Subtracting a bit is adding its complement and a constant.
                        waiting.setdefault(b + s, []).append(~self.slices[of, s] if negative else self.slices[of, s])
        found, weight = [], 0
        while waiting:
            rows = waiting.pop(weight, None)
            if rows is None:
                found.append(np.zeros_like(self.valid))
                weight += 1
                continue
            row, carries = np.concatenate(rows), []
            while len(row) > 1:
                if len(row) == 2:
                    carries.append((row[0] & row[1])[None])
                    row = (row[0] ^ row[1])[None]
                else:
                    third = len(row) // 3
                    a, b, c = row[:third], row[third:2 * third], row[2 * third:3 * third]
                    either = a ^ b
                    carries.append(a & b | either & c)
                    row = np.concatenate([either ^ c, row[3 * third:]])
            found.append(row[0])
            if carries:
                waiting.setdefault(weight + 1, []).extend(carries)
            weight += 1
        return found

    def top(self, query: np.ndarray, k: int, but: int = -1) -> np.ndarray:
        """Positions of the k highest scores, ties to smaller positions; without
        the row ``but``."""
        open_rows = self.valid.copy()
        if but >= 0:
            open_rows[but >> 6] &= ~(np.uint64(1) << np.uint64(but & 63))
        taken = np.zeros_like(open_rows)
        for bits in reversed(self.scores(query)):
            high = taken | open_rows & bits
            n = int(np.bitwise_count(high).sum())
            if n > k:
                open_rows &= bits
            else:
                taken, open_rows = high, open_rows & ~bits
                if n == k:
                    return positions(taken)
        sure = positions(taken)
        return np.concatenate([sure, positions(open_rows)[:k - len(sure)]])


def positions(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view("u1"), bitorder="little"))


def integers(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def top_by_inner_product(vectors: DataFrame, is_query, k: int = 20, scale: int = 64, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Rows (query_id, rank, vec_id, score): for each id that fulfils the condition
    ``is_query``, the ``k`` other ids with the highest inner product of
    floor(scale * x), ties to smaller ids.

    Vectors that are null or empty, hold null or non-finite parts or parts of a
    quantised size over 2^59 take no part, nor do rows without an id. Scores that
    exceed a long are ranked, and given as null. Vectors are compared with those of the
    same length. Of rows that repeat an id the greatest vector counts.
    """
    value = F.col(vector_col).cast("array<double>")
    usable = F.forall(value, lambda x: x.isNotNull() & (F.abs(x) * scale < LIMIT))
    rows = (vectors.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & usable)
            .select(F.col(id_col).cast("long").alias("id"), F.transform(value, lambda x: F.floor(x * scale)).alias("v"))
            .groupBy("id").agg(F.max("v").alias("v")).withColumn("width", F.size("v")))
    queries = rows.where(is_query(F.col("id")))
    n, n_queries = (x.count() for x in (rows, queries))
    blocks, parts = (max(1, -(-a // b)) for a, b in ((n, BLOCK_ROWS), (n_queries, QUERIES)))
    # Each block of the index meets each part of the queries in one group.
    held = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    asked = queries.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)))
    columns = ["width", F.col("block").cast("int").alias("block"), F.col("part").cast("int").alias("part"), "id", "v"]
    meeting = held.select(*columns, F.lit(False).alias("asks")).union(asked.select(*columns, F.lit(True).alias("asks")))

    def search(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        index, asked = table.filter(pa.array(~asks)).sort_by("id"), table.filter(pa.array(asks))
        found: list[list[np.ndarray]] = [[], [], [], []]
        if len(index) and len(asked):
            ids, values = index.column("id").to_numpy(), integers(index.column("v"))
            slices, largest = BitSlices(values), int(np.abs(values).max()) * values.shape[1]
            for query_id, query in zip(asked.column("id").to_numpy(), integers(asked.column("v"))):
                at = int(np.searchsorted(ids, query_id))
                top = slices.top(query, k, at if at < len(ids) and ids[at] == query_id else -1)
                kind = "i8" if largest * int(np.abs(query).max()) < 1 << 63 else object
                score = values[top].astype(kind) @ query.astype(kind)
                for column, x in zip(found, (np.full(len(top), query_id), ids[top], score >> LOW_BITS, score & (1 << LOW_BITS) - 1)):
                    column.append(x.astype("i8"))
        return pa.table({c: pa.array(np.concatenate(x) if x else [], pa.int64()) for c, x in zip(("query_id", "vec_id", "high", "low"), found)})

    best = meeting.groupBy("width", "block", "part").applyInArrow(search, "query_id long, vec_id long, high long, low long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("high"), F.desc("low"), "vec_id"))
    score = F.when(F.col("high").between(-2, 1), F.col("high") * (1 << LOW_BITS) + F.col("low"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", score.alias("score"))
